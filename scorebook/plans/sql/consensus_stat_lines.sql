-- The value that most leagues give for each player, week and stat.
-- uses: current_stat_entries
WITH last_values AS (
    SELECT * FROM current_stat_entries
    QUALIFY stat_pos = max(stat_pos) OVER (PARTITION BY league_key, week, player_key, stat_id)
), tally AS (
    SELECT player_key, week, stat_id, value AS candidate, count(*) AS votes
    FROM last_values
    WHERE stat_id IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT
    player_key, week, stat_id,
    first(candidate ORDER BY votes DESC, candidate)::DOUBLE AS value,
    sum(votes)::BIGINT AS leagues,
    max(votes) AS agreeing,
    count(*) AS variants
FROM tally
GROUP BY ALL
