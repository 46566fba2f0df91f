-- Each league's five top scorers per position, against the median there.
-- uses: current_rosters, current_player_weeks
WITH positions AS (
    SELECT league_key, player_key, eligible_pos[1] AS position
    FROM current_rosters
    WHERE eligible_pos[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_key, player_key ORDER BY week DESC, team_key) = 1
), totals AS (
    SELECT league_key, player_key, position, coalesce(sum(points), 0) AS total
    FROM positions LEFT JOIN current_player_weeks USING (league_key, player_key)
    GROUP BY ALL
)
SELECT
    league_key, position,
    row_number() OVER (peers ORDER BY total DESC, player_key)::INTEGER AS place,
    player_key,
    total::DOUBLE AS season_points,
    (total - median(total) OVER peers)::DOUBLE AS above_median
FROM totals
WINDOW peers AS (PARTITION BY league_key, position)
QUALIFY place <= 5
