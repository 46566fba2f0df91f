-- Roster rows with the game and opponent of their team, if it is in the standings.
-- uses: current_rosters, current_standings, team_games, game_opponents
WITH games AS (
    SELECT * FROM team_games
    JOIN current_standings USING (league_key, team_key)
    LEFT JOIN game_opponents USING (league_key, game_reference, week, owner)
)
SELECT
    league_key, week, player_key, team_key,
    game_reference, actual_points, proj_points, owner_opponent
FROM current_rosters LEFT JOIN games USING (league_key, team_key, week)
