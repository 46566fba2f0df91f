-- Every pick with the owner of the drafting team.
-- uses: current_draft, current_standings
SELECT league_key, team_key, pick, round, player_key, owner AS drafted_by
FROM current_draft LEFT JOIN current_standings USING (league_key, team_key)
