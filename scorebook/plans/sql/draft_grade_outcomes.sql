-- How the teams with each draft grade did.
-- uses: current_standings
SELECT
    draft_grade,
    count(*) AS teams,
    avg(percentage) AS mean_percentage,
    avg(points_for) AS mean_points_for,
    avg(moves) AS mean_moves,
    avg(if(playoff_seed IS NOT NULL, 1, 0)) AS playoff_rate,
    avg(if(rank = 1, 1, 0)) AS first_rate
FROM current_standings
GROUP BY draft_grade
