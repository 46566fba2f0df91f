-- Matchups of two different teams with both scores and a winner or a tie. Ties have no winner.
-- uses: current_scores
SELECT
    *,
    CASE WHEN winner_key IN (team_1_key, team_2_key) THEN winner_key END AS winner,
    is_playoffs IS NOT TRUE AS regular
FROM current_scores
WHERE team_1_key <> team_2_key AND team_1_act IS NOT NULL AND team_2_act IS NOT NULL
    AND (winner_key IN (team_1_key, team_2_key) OR is_tied)
