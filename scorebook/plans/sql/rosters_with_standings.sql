-- Roster rows and standings, matched or not.
-- uses: current_rosters, typed_standings
SELECT league_key, week, player_key, team_key, owner, rank, percentage
FROM current_rosters FULL JOIN typed_standings USING (league_key, team_key)
