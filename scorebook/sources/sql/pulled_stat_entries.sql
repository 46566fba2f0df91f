-- Every entry of every pulled stat list, with its position and its value as an exact number.
-- uses: pulled_player_weeks
SELECT
    league_key, week, player_key, pull_id, stat_pos, stat.stat_id,
    TRY_CAST(regexp_extract(trim(stat.value), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(28, 10))
        AS value
FROM (
    SELECT *, unnest(stats) AS stat, (generate_subscripts(stats, 1) - 1)::INTEGER AS stat_pos
    FROM pulled_player_weeks
)
