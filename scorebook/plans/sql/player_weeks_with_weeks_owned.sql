-- Every player-week with the owned weeks counted under its name.
-- uses: current_player_weeks, weeks_owned
SELECT league_key, player_name, week, player_key, points::DOUBLE AS points, total_weeks_owned
FROM current_player_weeks LEFT JOIN weeks_owned USING (league_key, player_name)
