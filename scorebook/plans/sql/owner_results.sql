-- Finished matchups of two different known owners, from the side of each.
-- uses: team_results, known_owners
SELECT r.*, own.league_id, own.owner, other.owner AS opponent
FROM team_results r
JOIN known_owners own ON own.league_key = r.league_key AND own.team_key = r.team_key
JOIN known_owners other ON other.league_key = r.league_key AND other.team_key = r.opponent_key
WHERE own.owner <> other.owner
