-- Every matchup's scores, with the higher actual and the higher projected one.
-- uses: numbered_games
SELECT
    league_key, game_reference, week, matchup_pos, team_1_act, team_2_act, team_1_proj, team_2_proj,
    greatest(team_1_act, team_2_act) AS max_act,
    greatest(team_1_proj, team_2_proj) AS max_proj
FROM numbered_games
