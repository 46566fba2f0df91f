-- The wide stat table with zero for missing points and stats.
-- uses: unfilled_player_stats
SELECT league_key, player_key, week, player_name, coalesce(COLUMNS('^(points|stat_.*)$'), 0)
FROM unfilled_player_stats
