-- Every finished matchup from the side of each of its teams.
-- uses: finished_matchups
SELECT *, CASE WHEN winner IS NULL THEN 'T' WHEN winner = team_key THEN 'W' ELSE 'L' END AS result
FROM (
    SELECT
        league_key, week, matchup_pos, regular, winner, team_1_key AS team_key,
        team_2_key AS opponent_key, team_1_act AS scored, team_2_act AS conceded
    FROM finished_matchups
    UNION ALL
    SELECT
        league_key, week, matchup_pos, regular, winner,
        team_2_key, team_1_key, team_2_act, team_1_act
    FROM finished_matchups
)
