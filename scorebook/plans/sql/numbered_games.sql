-- Every matchup, numbered from 0 within its league.
-- uses: current_scores
SELECT
    * REPLACE (
        team_1_proj::DOUBLE AS team_1_proj, team_1_act::DOUBLE AS team_1_act,
        team_2_proj::DOUBLE AS team_2_proj, team_2_act::DOUBLE AS team_2_act
    ),
    row_number() OVER (PARTITION BY league_key ORDER BY week, matchup_pos) - 1 AS game_reference
FROM current_scores
