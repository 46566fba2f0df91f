-- Each week's three top scorers who are on no roster of their league.
-- uses: current_player_weeks
SELECT
    league_key, week,
    row_number() OVER (PARTITION BY league_key, week ORDER BY w.points DESC, player_key)::INTEGER
        AS place,
    player_key, player_name, w.points::DOUBLE AS points,
    (
        SELECT min(r.week) FROM rosters r
        WHERE r.league_key = w.league_key AND r.player_key = w.player_key AND r.week > w.week
    ) AS next_rostered_week
FROM current_player_weeks w
SEMI JOIN rosters anyone USING (league_key, week)
ANTI JOIN rosters holder USING (league_key, week, player_key)
WHERE w.points IS NOT NULL
QUALIFY place <= 3
