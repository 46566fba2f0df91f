-- Each player's earliest pick per league, summed up over a season's leagues.
-- uses: current_draft
WITH drafted AS (
    SELECT split_part(league_key, '.l.', 1) AS game_id, league_key, player_key, min(pick) AS pick
    FROM current_draft
    WHERE player_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    game_id, player_key,
    count(*) AS leagues,
    count(*) / (SELECT count(DISTINCT league_key) FROM drafted s WHERE s.game_id = d.game_id)
        AS draft_rate,
    avg(pick) AS mean_pick,
    min(pick) AS first_pick,
    max(pick) AS last_pick,
    rank() OVER (PARTITION BY game_id ORDER BY avg(pick))::INTEGER AS draft_rank
FROM drafted d
GROUP BY game_id, player_key
