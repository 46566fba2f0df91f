-- Each known owner's totals over all seasons of a league.
-- uses: known_owners
SELECT
    league_id, owner,
    count(DISTINCT league_key) AS seasons,
    count(*) AS teams,
    count(*) FILTER (rank = 1) AS first_places,
    count(playoff_seed) AS playoff_places,
    sum(points_for)::DOUBLE AS points_for,
    sum(moves)::BIGINT AS moves,
    sum(trades)::BIGINT AS trades,
    avg(percentage) AS mean_percentage,
    list_sort(list_distinct(list(name))) AS team_names
FROM known_owners
GROUP BY league_id, owner
