-- The season points of every pick whose player has weekly rows.
-- uses: current_draft, current_player_weeks
SELECT league_key, pick, round, player_key, sum(coalesce(points, 0)) AS season_points
FROM current_draft JOIN current_player_weeks USING (league_key, player_key)
GROUP BY ALL
