-- Standings whose owner can be followed through the seasons of a league.
-- uses: current_standings
SELECT * REPLACE (lower(owner) AS owner), string_split(league_key, '.l.')[-1] AS league_id
FROM current_standings
WHERE lower(owner) <> '(hidden)'
