-- Each team's starter points by who drafted the player.
-- uses: scored_rosters, current_draft
WITH starts AS (
    SELECT
        *,
        (
            SELECT CASE
                WHEN bool_or(d.team_key = r.team_key) THEN 'own_pick'
                WHEN count(*) > 0 THEN 'other_pick'
                ELSE 'undrafted'
            END
            FROM current_draft d
            WHERE d.league_key = r.league_key AND d.player_key = r.player_key
        ) AS source
    FROM scored_rosters r
    WHERE starter
)
SELECT
    league_key, team_key, source,
    count(DISTINCT player_key) AS players,
    count(*) AS starts,
    sum(points)::DOUBLE AS points,
    sum(points) / nullif(sum(sum(points)) OVER (PARTITION BY league_key, team_key), 0) AS share
FROM starts
GROUP BY league_key, team_key, source
