-- Players in just one of two consecutive rosters of a team.
WITH now AS (
    SELECT DISTINCT league_key, week, manager_key AS team_key, player_key FROM rosters
), earlier AS (
    SELECT * REPLACE (week + 1 AS week) FROM now
), arrivals AS (
    SELECT * FROM (FROM now EXCEPT FROM earlier)
    SEMI JOIN earlier USING (league_key, week, team_key)
), departures AS (
    SELECT * FROM (FROM earlier EXCEPT FROM now) SEMI JOIN now USING (league_key, week, team_key)
)
SELECT m.*, 'in' AS direction, min(other.team_key) AS other_team_key
FROM arrivals m LEFT JOIN earlier other USING (league_key, week, player_key)
GROUP BY ALL
UNION ALL
SELECT m.*, 'out', min(other.team_key)
FROM departures m LEFT JOIN now other USING (league_key, week, player_key)
GROUP BY ALL
