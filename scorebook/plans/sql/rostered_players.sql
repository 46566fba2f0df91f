-- Every player who was ever on a roster, once per league.
SELECT DISTINCT league_key, player_key FROM rosters
