-- The current roster rows of weeks 1 to 16.
-- uses: current_rosters
SELECT * EXCLUDE (team_key) FROM current_rosters WHERE week BETWEEN 1 AND 16
