-- The newest row of every team, week and player.
SELECT * EXCLUDE (pull_id, pulled_at), manager_key AS team_key
FROM rosters
QUALIFY row_number() OVER (
    PARTITION BY league_key, week, manager_key, player_key ORDER BY pull_id DESC
) = 1
