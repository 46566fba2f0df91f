-- Each league's rostered players in key order, 24 to a batch.
-- uses: rostered_players
SELECT
    league_key,
    (place // 24)::INTEGER AS batch_no,
    count(*)::INTEGER AS players,
    string_agg(player_key, ',' ORDER BY player_key) AS player_keys
FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY player_key) - 1 AS place
    FROM rostered_players
)
GROUP BY ALL
