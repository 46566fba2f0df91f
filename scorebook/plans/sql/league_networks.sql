-- Accounts that are connected by any chain of shared leagues.
WITH RECURSIVE reachable(account_id, other_id) AS (
    SELECT account_id, account_id FROM league_registry
    UNION
    SELECT r.account_id, b.account_id
    FROM reachable r
    JOIN league_registry a ON a.account_id = r.other_id
    JOIN league_registry b ON b.leagueid = a.leagueid
)
SELECT
    r.account_id,
    min(other_id) AS network_id,
    count(DISTINCT other_id) AS accounts,
    count(DISTINCT leagueid) AS leagues
FROM reachable r JOIN league_registry e ON e.account_id = r.other_id
GROUP BY r.account_id
