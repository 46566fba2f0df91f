-- The newest row of every team, with figures as exact numbers.
SELECT
    league_key,
    team_key,
    name,
    owner,
    TRY_CAST(regexp_extract(trim(trades), '^[+-]?\d{1,9}$') AS INTEGER) AS trades,
    TRY_CAST(regexp_extract(trim(moves), '^[+-]?\d{1,9}$') AS INTEGER) AS moves,
    draft_grade,
    TRY_CAST(regexp_extract(trim(points_for), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(28, 10))
        AS points_for,
    TRY_CAST(regexp_extract(trim(points_against), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(28, 10))
        AS points_against,
    TRY_CAST(regexp_extract(trim(percentage), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(28, 10))
        AS percentage,
    TRY_CAST(regexp_extract(trim(rank), '^[+-]?\d{1,9}$') AS INTEGER) AS rank,
    TRY_CAST(regexp_extract(trim(playoff_seed), '^[+-]?\d{1,9}$') AS INTEGER) AS playoff_seed
FROM standings
QUALIFY row_number() OVER (
    PARTITION BY league_key, team_key ORDER BY pull_id DESC
) = 1
