-- Points started and benched in every team-week, and the best benched player.
-- uses: scored_rosters
SELECT
    league_key, team_key, week,
    count(*) FILTER (starter) AS starters,
    count(*) FILTER (starter AND bye_week) AS bye_starters,
    sum(if(starter, points, 0))::DOUBLE AS starter_points,
    sum(if(starter, 0, points))::DOUBLE AS bench_points,
    first(player_key ORDER BY points DESC, player_key) FILTER (NOT starter) AS best_bench_key,
    max(points::DOUBLE) FILTER (NOT starter) AS best_bench_points
FROM scored_rosters
GROUP BY ALL
