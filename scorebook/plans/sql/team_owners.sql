-- Every team with its owner.
-- uses: current_standings
SELECT league_key, team_key, owner FROM current_standings
