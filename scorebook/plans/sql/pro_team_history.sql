-- The periods in which pulls reported the same professional team for a player.
WITH sightings AS (
    SELECT string_split(player_key, '.p.')[-1] AS player_id, pulled_at, min(team_name) AS team_name
    FROM rosters
    WHERE team_name IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM sightings
    QUALIFY team_name
        IS DISTINCT FROM lag(team_name) OVER (PARTITION BY player_id ORDER BY pulled_at)
), periods AS (
    SELECT
        player_id, team_name,
        pulled_at AS valid_from,
        lead(pulled_at) OVER (PARTITION BY player_id ORDER BY pulled_at) AS valid_to
    FROM changes
)
SELECT
    player_id, valid_from, valid_to, max(pulled_at) AS last_seen, team_name,
    count(*) AS observations
FROM periods JOIN sightings USING (player_id, team_name)
WHERE pulled_at >= valid_from AND (valid_to IS NULL OR pulled_at < valid_to)
GROUP BY ALL
