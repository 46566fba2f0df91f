-- The size of each league's master table, and how many rows lack each kind of match.
-- uses: master_table
SELECT
    league_key,
    count(*) AS row_count,
    65 AS column_count,
    count(*) FILTER (player_key IS NULL) AS no_player,
    count(*) FILTER (team_key IS NULL) AS unrostered,
    count(player_key) FILTER (points IS NULL) AS no_stats,
    count(player_key) FILTER (owner IS NOT NULL AND game_reference IS NULL) AS no_game,
    count(game_reference) FILTER (owner_opponent IS NULL) AS no_opponent,
    count(player_key) FILTER (pick IS NULL) AS undrafted
FROM master_table
GROUP BY league_key
