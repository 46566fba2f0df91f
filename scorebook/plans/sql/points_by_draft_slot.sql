-- The weekly points of every fully placed pick.
-- uses: slotted_picks, current_player_weeks
SELECT league_key, round, pick, week, coalesce(points, 0)::DOUBLE AS points, player_name
FROM slotted_picks JOIN current_player_weeks USING (league_key, player_key)
ORDER BY league_key, round, pick, week
