-- Roster rows and player-weeks, matched or not.
-- uses: current_rosters, current_player_weeks
SELECT league_key, week, player_key, team_key, pos, w.player_name, points::DOUBLE AS points
FROM current_rosters FULL JOIN current_player_weeks w USING (league_key, week, player_key)
