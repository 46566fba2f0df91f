-- Every team's reported points against those of its regular-season matchups.
-- uses: current_standings, team_results
WITH compared AS (
    SELECT
        league_key, team_key,
        points_for AS reported_for,
        points_against AS reported_against,
        count(week) AS games,
        coalesce(sum(scored), 0) AS counted_for,
        coalesce(sum(conceded), 0) AS counted_against
    FROM current_standings LEFT JOIN (FROM team_results WHERE regular) USING (league_key, team_key)
    GROUP BY ALL
)
SELECT
    league_key, team_key, games,
    counted_for::DOUBLE AS scored,
    counted_against::DOUBLE AS conceded,
    reported_for::DOUBLE AS points_for,
    reported_against::DOUBLE AS points_against,
    CASE
        WHEN reported_for IS NULL OR reported_against IS NULL THEN 'no_figures'
        WHEN abs(reported_for - counted_for) <= 0.01
            AND abs(reported_against - counted_against) <= 0.01 THEN 'match'
        WHEN reported_for - counted_for > 0.01
            AND reported_against - counted_against > 0.01 THEN 'scores_behind'
        ELSE 'mismatch'
    END AS verdict
FROM compared
