-- Roster rows with that week's points, both as reported and with zero for none.
-- uses: current_rosters, current_player_weeks
SELECT
    r.*,
    coalesce(r.pos NOT IN ('BN', 'IR'), false) AS starter,
    w.points AS reported_points,
    coalesce(w.points, 0) AS points
FROM current_rosters r LEFT JOIN current_player_weeks w USING (league_key, week, player_key)
