-- Two-way moves between two teams in one week, with the starter points that followed.
-- uses: roster_moves, scored_rosters
WITH received AS (
    SELECT
        m.league_key, m.week, m.team_key, m.other_team_key,
        list_sort(list(DISTINCT m.player_key)) AS players,
        coalesce(sum(r.points), 0) AS points
    FROM roster_moves m
    LEFT JOIN scored_rosters r
        ON r.league_key = m.league_key AND r.team_key = m.team_key AND r.player_key = m.player_key
        AND r.week >= m.week AND r.starter
    WHERE direction = 'in'
    GROUP BY ALL
)
SELECT
    a.league_key, a.week, a.team_key AS team_a, b.team_key AS team_b,
    a.players AS players_to_a, b.players AS players_to_b,
    a.points::DOUBLE AS points_a, b.points::DOUBLE AS points_b,
    CASE sign(a.points - b.points) WHEN 1 THEN a.team_key WHEN -1 THEN b.team_key END AS winner_key
FROM received a
JOIN received b
    ON b.league_key = a.league_key AND b.week = a.week
    AND b.team_key = a.other_team_key AND b.other_team_key = a.team_key
WHERE a.team_key < b.team_key
