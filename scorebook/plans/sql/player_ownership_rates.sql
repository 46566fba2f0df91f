-- The leagues that roster and start each player in each week, and their share.
-- uses: current_rosters
WITH held AS (
    SELECT *, split_part(league_key, '.l.', 1) AS game_id FROM current_rosters
), active AS (
    SELECT game_id, week, count(DISTINCT league_key) AS leagues FROM held GROUP BY ALL
), players AS (
    SELECT
        game_id, week, player_key,
        count(DISTINCT league_key) AS leagues_rostered,
        count(DISTINCT league_key) FILTER (pos NOT IN ('BN', 'IR')) AS leagues_started
    FROM held
    GROUP BY ALL
)
SELECT
    p.*,
    p.leagues_rostered / now.leagues AS rostered_rate,
    p.leagues_started / now.leagues AS started_rate,
    if(earlier.leagues > 0, p.leagues_rostered - coalesce(q.leagues_rostered, 0), NULL)
        AS leagues_change
FROM players p
JOIN active now USING (game_id, week)
LEFT JOIN active earlier ON earlier.game_id = p.game_id AND earlier.week = p.week - 1
LEFT JOIN players q ON q.game_id = p.game_id AND q.week = p.week - 1 AND q.player_key = p.player_key
