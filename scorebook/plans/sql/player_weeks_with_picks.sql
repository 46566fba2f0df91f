-- Every player-week with each pick of its player.
-- uses: current_player_weeks, picks_with_owners
SELECT league_key, player_key, week, player_name, points::DOUBLE AS points, pick, round, drafted_by
FROM current_player_weeks LEFT JOIN picks_with_owners USING (league_key, player_key)
