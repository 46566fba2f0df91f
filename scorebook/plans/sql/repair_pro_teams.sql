-- Roster rows whose professional team is not the earliest one reported for that week.
-- uses: current_rosters
WITH earliest AS (
    SELECT player_key, week, team_name AS repaired_team, pulled_at AS evidence_at
    FROM rosters
    WHERE team_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_key, week ORDER BY pulled_at, team_name) = 1
)
SELECT
    league_key, week, manager_key, player_key,
    team_name AS reported_team, repaired_team, evidence_at
FROM current_rosters JOIN earliest USING (player_key, week)
WHERE team_name IS DISTINCT FROM repaired_team
