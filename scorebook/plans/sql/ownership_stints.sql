-- Unbroken runs of weeks of one player on one team.
-- uses: scored_rosters, current_standings
WITH marked AS (
    SELECT *, if(lag(week) OVER holding = week - 1, NULL, week) AS opening_week
    FROM scored_rosters
    WINDOW holding AS (PARTITION BY league_key, team_key, player_key ORDER BY week)
), dated AS (
    SELECT *, max(opening_week) OVER holding AS first_week
    FROM marked
    WINDOW holding AS (PARTITION BY league_key, team_key, player_key ORDER BY week)
)
SELECT
    league_key, team_key, player_key, first_week,
    max(week) AS last_week,
    count(*) AS weeks,
    owner,
    count(*) FILTER (starter) AS starts,
    sum(if(starter, points, 0))::DOUBLE AS starter_points
FROM dated LEFT JOIN current_standings USING (league_key, team_key)
GROUP BY ALL
