-- Every pull's version of every player-week, once, with points as an exact number.
SELECT DISTINCT * REPLACE (
    TRY_CAST(regexp_extract(trim(points), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(28, 10))
        AS points
)
FROM player_weeks
