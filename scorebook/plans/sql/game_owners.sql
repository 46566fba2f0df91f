-- The distinct owners who had a roster in each game.
-- uses: team_games, current_standings, current_rosters
SELECT DISTINCT league_key, game_reference, owner
FROM team_games
JOIN current_standings USING (league_key, team_key)
JOIN current_rosters USING (league_key, team_key, week)
WHERE owner IS NOT NULL
