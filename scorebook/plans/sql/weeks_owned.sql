-- Roster rows with a known owner, counted per player name.
-- uses: current_rosters, current_standings
SELECT
    league_key, player_name,
    count(owner) AS total_weeks_owned,
    count(DISTINCT player_key) AS players
FROM current_rosters LEFT JOIN current_standings USING (league_key, team_key)
WHERE player_name IS NOT NULL
GROUP BY ALL
