-- Running total, three-week mean and weekly change of each player's points.
-- uses: current_player_weeks
SELECT
    league_key, player_key, week,
    scored::DOUBLE AS points,
    sum(scored) OVER season::DOUBLE AS season_to_date,
    avg(scored) OVER (season RANGE 2 PRECEDING) AS mean_last_3,
    (scored - sum(scored) OVER (season RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING))::DOUBLE AS change
FROM (SELECT *, coalesce(points, 0) AS scored FROM current_player_weeks)
WINDOW season AS (PARTITION BY league_key, player_key ORDER BY week)
