-- Pairs of players who start together in at least a hundredth of a season's lineups.
-- uses: current_rosters
WITH starters AS (
    SELECT split_part(league_key, '.l.', 1) AS game_id, league_key, team_key, week, player_key
    FROM current_rosters
    WHERE pos NOT IN ('BN', 'IR')
), seasons AS (
    SELECT game_id, count(DISTINCT (league_key, team_key, week)) AS lineups
    FROM starters
    GROUP BY ALL
)
SELECT game_id, a.player_key AS player_a, b.player_key AS player_b, count(*) AS together, lineups
FROM starters a
JOIN starters b USING (game_id, league_key, team_key, week)
JOIN seasons USING (game_id)
WHERE a.player_key < b.player_key
GROUP BY game_id, player_a, player_b, lineups
HAVING together * 100 >= lineups
