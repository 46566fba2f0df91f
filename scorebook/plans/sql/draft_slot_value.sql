-- The spread of season points at each pick number, over a season's leagues.
-- uses: pick_totals
SELECT
    split_part(league_key, '.l.', 1) AS game_id,
    pick,
    count(*) AS leagues,
    avg(season_points) AS mean_points,
    median(season_points::DOUBLE) AS median_points,
    stddev_samp(season_points) AS stddev_points
FROM pick_totals
WHERE round IS NOT NULL
GROUP BY ALL
