-- Each league's three picks furthest above their slot, and the three furthest below.
-- uses: pick_totals
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY league_key ORDER BY season_points DESC, pick) AS points_rank
    FROM pick_totals
), gains AS (
    SELECT *, pick - points_rank AS gain, if(pick > points_rank, 'steal', 'bust') AS kind
    FROM ranked
    WHERE pick <> points_rank
)
SELECT
    league_key, kind,
    row_number() OVER (PARTITION BY league_key, kind ORDER BY abs(gain) DESC, pick)::INTEGER
        AS place,
    pick, player_key, season_points::DOUBLE AS season_points,
    points_rank::INTEGER AS points_rank, gain
FROM gains
QUALIFY place <= 3
