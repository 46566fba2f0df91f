-- Per stored table and league: rows read, exact repeats, superseded rows and rows kept.
WITH stored AS (
    SELECT 'teams' AS table_name, league_key, pull_id, [team_key] AS row_key FROM teams
    UNION ALL
    SELECT 'standings', league_key, pull_id, [team_key] FROM standings
    UNION ALL
    SELECT 'scores', league_key, pull_id, [week::TEXT, matchup_pos::TEXT] FROM scores
    UNION ALL
    SELECT 'rosters', league_key, pull_id, [week::TEXT, manager_key, player_key] FROM rosters
    UNION ALL
    SELECT 'draft_results', league_key, pull_id, [pick::TEXT] FROM draft_results
    UNION ALL
    SELECT 'stat_categories', league_key, pull_id, [stat_id] FROM stat_categories
    UNION ALL
    SELECT 'player_weeks', league_key, pull_id, [week::TEXT, player_key] FROM player_weeks
)
SELECT
    table_name, league_key,
    count(*) AS rows_in,
    count(*) - count(DISTINCT (row_key, pull_id)) AS repeats,
    count(DISTINCT (row_key, pull_id)) - count(DISTINCT row_key) AS superseded,
    count(DISTINCT row_key) AS rows_out,
    max(pull_id) AS last_pull_id
FROM stored
GROUP BY ALL
