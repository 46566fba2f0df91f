-- The newest name of every stat id in every league.
SELECT league_key, stat_id, name
FROM stat_categories
QUALIFY row_number() OVER (
    PARTITION BY league_key, stat_id ORDER BY pull_id DESC
) = 1
