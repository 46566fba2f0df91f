-- Master totals for every subset of season, lineup slot and week.
-- uses: master_table
SELECT
    grouping(league_year, pos, week)::INTEGER AS level,
    league_year, pos, week,
    count(*) AS row_count,
    count(DISTINCT player_key) AS players,
    count(DISTINCT league_key) AS leagues,
    sum(points::DECIMAL(28, 10))::DOUBLE AS total_points,
    avg(points::DECIMAL(28, 10)) AS mean_points
FROM master_table
WHERE player_key IS NOT NULL
GROUP BY CUBE (league_year, pos, week)
HAVING count(*) > 0
