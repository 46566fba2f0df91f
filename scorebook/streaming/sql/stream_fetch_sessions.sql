-- Each league's runs of attempts with no pause of more than 30 minutes.
WITH attempts AS (
    SELECT
        *, fetched_at - lag(fetched_at) OVER (PARTITION BY league_key ORDER BY fetched_at) AS pause
    FROM (SELECT DISTINCT response_id, fetched_at, league_key, status FROM api_responses)
    WHERE league_key IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY league_key ORDER BY fetched_at)
            AS session
    FROM attempts
)
SELECT
    league_key,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at,
    count(*) AS attempts,
    count(*) FILTER (status = 999) AS rate_limited,
    arg_max(status IS NOT DISTINCT FROM 999, response_id) AS stalled
FROM numbered
GROUP BY league_key, session
