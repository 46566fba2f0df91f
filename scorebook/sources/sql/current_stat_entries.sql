-- The entries of the newest stat lists.
-- uses: pulled_stat_entries, current_player_weeks
SELECT * EXCLUDE (pull_id)
FROM pulled_stat_entries
SEMI JOIN current_player_weeks USING (league_key, week, player_key, pull_id)
