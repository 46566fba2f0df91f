-- Each owner's record against each opponent, over all seasons of a league.
-- uses: owner_results
SELECT
    league_id, owner, opponent,
    count(DISTINCT league_key) AS seasons,
    count(*) FILTER (result = 'W') AS wins,
    count(*) FILTER (result = 'L') AS losses,
    count(*) FILTER (result = 'T') AS ties,
    sum(scored)::DOUBLE AS points_for,
    sum(conceded)::DOUBLE AS points_against
FROM owner_results
GROUP BY ALL
