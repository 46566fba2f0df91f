-- Every reported team score against the sum of its starters.
-- uses: team_games, scored_rosters
WITH compared AS (
    SELECT
        league_key, game_reference, side, week, team_key, actual_points,
        count(player_key) AS starters,
        count(reported_points) AS scored,
        sum(reported_points) AS lineup,
        actual_points::DECIMAL(28, 10) - sum(reported_points) AS gap
    FROM team_games LEFT JOIN (FROM scored_rosters WHERE starter) USING (league_key, team_key, week)
    GROUP BY league_key, game_reference, side, week, team_key, actual_points
)
SELECT
    league_key, game_reference, side, week, team_key,
    actual_points AS reported_points,
    lineup::DOUBLE AS lineup_points,
    gap::DOUBLE AS difference,
    CASE
        WHEN actual_points IS NULL THEN 'no_score'
        WHEN starters = 0 THEN 'no_lineup'
        WHEN scored < starters THEN 'missing_points'
        WHEN abs(gap) <= 0.01 THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM compared
