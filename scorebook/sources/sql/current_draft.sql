-- The newest row of every pick.
SELECT
    league_key,
    pick,
    TRY_CAST(regexp_extract(trim(round), '^[+-]?\d{1,9}$') AS INTEGER) AS round,
    team_key,
    player_key
FROM draft_results
QUALIFY row_number() OVER (
    PARTITION BY league_key, pick ORDER BY pull_id DESC
) = 1
