-- The errors of projected scores, and the favourites' share of wins, per season and week.
-- uses: finished_matchups
WITH projected AS (
    SELECT
        *,
        unnest([team_1_act - team_1_proj, team_2_act - team_2_proj]) AS error,
        CASE sign(team_1_proj - team_2_proj) WHEN 1 THEN team_1_key WHEN -1 THEN team_2_key END
            AS favourite
    FROM finished_matchups
    WHERE team_1_proj IS NOT NULL AND team_2_proj IS NOT NULL
)
SELECT
    split_part(league_key, '.l.', 1) AS game_id,
    week,
    count(*) // 2 AS matchups,
    avg(error) AS bias,
    avg(abs(error)) AS mae,
    sqrt(avg(error ** 2)) AS rmse,
    avg((favourite = winner)::INTEGER) AS favourite_win_rate
FROM projected
GROUP BY ALL
