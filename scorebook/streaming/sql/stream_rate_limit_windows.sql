-- Attempts and their outcomes per UTC hour and resource.
SELECT
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
    resource,
    count(*) AS attempts,
    count(*) FILTER (status = 200) AS answered,
    count(*) FILTER (status = 999) AS rate_limited,
    count(*) FILTER (status >= 500 AND status <> 999) AS server_errors,
    avg(if(status = 999, 1, 0)) AS limited_share
FROM (SELECT DISTINCT response_id, fetched_at, resource, status FROM api_responses)
GROUP BY ALL
