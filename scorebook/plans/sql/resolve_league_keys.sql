-- The first complete registry entry of each account and year.
SELECT
    account_id, year, entry_id, gameid || '.l.' || leagueid AS league_key,
    count(*) OVER (PARTITION BY account_id, year) AS entries
FROM league_registry
WHERE year IS NOT NULL AND leagueid IS NOT NULL AND gameid IS NOT NULL
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY account_id, year)
