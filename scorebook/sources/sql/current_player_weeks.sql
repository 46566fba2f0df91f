-- The newest version of every player-week.
-- uses: pulled_player_weeks
SELECT *
FROM pulled_player_weeks
QUALIFY row_number() OVER (
    PARTITION BY league_key, week, player_key ORDER BY pull_id DESC
) = 1
