-- Every current stat value with its league's name for it.
-- uses: current_stat_entries, current_categories
SELECT league_key, week, player_key, stat_pos, stat_id, name, value::DOUBLE AS value
FROM current_stat_entries LEFT JOIN current_categories USING (league_key, stat_id)
