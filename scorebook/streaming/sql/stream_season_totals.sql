-- Each player's season total and best week, from the newest version of every week.
-- uses: current_player_weeks
SELECT
    league_key, player_key,
    count(*) AS weeks,
    sum(scored)::DOUBLE AS season_points,
    first(week ORDER BY scored DESC, week) AS best_week,
    max(scored)::DOUBLE AS best_points
FROM (SELECT *, coalesce(points, 0) AS scored FROM current_player_weeks)
GROUP BY ALL
