-- Versions of a player-week whose points or stats differ from the version before.
-- uses: pulled_player_weeks, pulled_stat_entries
WITH steps AS (
    SELECT
        league_key, week, player_key, pull_id,
        lag(pull_id) OVER versions AS previous_pull_id,
        lag(coalesce(points, 0)) OVER versions::DOUBLE AS old_points,
        coalesce(points, 0)::DOUBLE AS new_points
    FROM pulled_player_weeks
    WINDOW versions AS (PARTITION BY league_key, week, player_key ORDER BY pull_id)
    QUALIFY previous_pull_id IS NOT NULL
), last_values AS (
    SELECT * REPLACE (coalesce(value, 0) AS value)
    FROM pulled_stat_entries
    WHERE stat_id IS NOT NULL
    QUALIFY stat_pos
        = max(stat_pos) OVER (PARTITION BY league_key, week, player_key, pull_id, stat_id)
), changes AS (
    SELECT league_key, week, player_key, s.pull_id, stat_id
    FROM steps s JOIN last_values v USING (league_key, week, player_key)
    WHERE v.pull_id IN (s.pull_id, s.previous_pull_id)
    GROUP BY league_key, week, player_key, s.pull_id, stat_id
    HAVING sum(if(v.pull_id = s.pull_id, value, -value)) <> 0
)
SELECT s.*, list_sort(list_distinct(list(stat_id))) AS changed_stats
FROM steps s LEFT JOIN changes USING (league_key, week, player_key, pull_id)
WHERE old_points <> new_points OR stat_id IS NOT NULL
GROUP BY ALL
