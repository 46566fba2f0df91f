-- The newest row of every matchup, with flags as booleans and scores as exact numbers.
SELECT * EXCLUDE (pull_id, pulled_at) REPLACE (
    CASE is_playoffs WHEN '1' THEN true WHEN '0' THEN false END AS is_playoffs,
    CASE is_consolation WHEN '1' THEN true WHEN '0' THEN false END AS is_consolation,
    CASE is_tied WHEN '1' THEN true WHEN '0' THEN false END AS is_tied,
    TRY_CAST(regexp_extract(trim(team_1_proj), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(28, 10))
        AS team_1_proj,
    TRY_CAST(regexp_extract(trim(team_1_act), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(28, 10))
        AS team_1_act,
    TRY_CAST(regexp_extract(trim(team_2_proj), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(28, 10))
        AS team_2_proj,
    TRY_CAST(regexp_extract(trim(team_2_act), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(28, 10))
        AS team_2_act
)
FROM scores
QUALIFY row_number() OVER (
    PARTITION BY league_key, week, matchup_pos ORDER BY pull_id DESC
) = 1
