-- Two rows per matchup, one for each team.
-- uses: numbered_games
SELECT *, CASE WHEN team_key = winner_key THEN 'W' ELSE 'L' END AS game_result
FROM (
    SELECT
        league_key, game_reference, 1 AS side, week, team_1_key AS team_key,
        team_1_name AS team_name, team_1_act AS actual_points, team_1_proj AS proj_points,
        is_playoffs, is_consolation, is_tied, winner_key
    FROM numbered_games
    UNION ALL
    SELECT
        league_key, game_reference, 2, week, team_2_key, team_2_name, team_2_act, team_2_proj,
        is_playoffs, is_consolation, is_tied, winner_key
    FROM numbered_games
)
ORDER BY league_key, game_reference, side
