-- The starters of every pulled lineup that have points from the same pull.
-- uses: pulled_player_weeks
SELECT
    league_key, pull_id, manager_key AS team_key, week,
    count(*) AS matched_starters,
    sum(coalesce(points, 0))::DOUBLE AS starter_points
FROM (SELECT DISTINCT * FROM rosters WHERE pos NOT IN ('BN', 'IR'))
JOIN pulled_player_weeks USING (league_key, pull_id, week, player_key)
GROUP BY ALL
