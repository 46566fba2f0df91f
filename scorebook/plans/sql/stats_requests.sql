-- Every batch of players in each of weeks 1 to 16.
-- uses: player_request_batches
SELECT *, unnest(generate_series(1, 16))::INTEGER AS week FROM player_request_batches
