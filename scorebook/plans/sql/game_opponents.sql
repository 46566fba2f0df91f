-- Each owner of a game paired with the other one.
-- uses: game_owners, numbered_games
SELECT league_key, game_reference, week, own.owner, other.owner AS owner_opponent
FROM game_owners own
JOIN game_owners other USING (league_key, game_reference)
JOIN numbered_games USING (league_key, game_reference)
WHERE own.owner <> other.owner
