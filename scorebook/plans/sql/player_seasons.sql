-- The game id and year of every rostered player's key.
SELECT DISTINCT
    player_key,
    split_part(player_key, '.p.', 1) AS game_id,
    CASE game_id
        WHEN '348' THEN '2015' WHEN '359' THEN '2016' WHEN '371' THEN '2017'
        WHEN '380' THEN '2018' WHEN '390' THEN '2019' WHEN '399' THEN '2020'
        ELSE game_id
    END AS league_year
FROM rosters
