-- Every pick with its owner and the player's latest name.
-- uses: picks_with_owners, current_player_weeks
SELECT
    league_key, pick, round, team_key, drafted_by, player_key,
    (
        SELECT player_name FROM current_player_weeks w
        WHERE w.league_key = d.league_key AND w.player_key = d.player_key
            AND player_name IS NOT NULL
        ORDER BY week DESC
        LIMIT 1
    ) AS player_name
FROM picks_with_owners d
