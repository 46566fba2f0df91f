-- Every team's regular season as reported, and with half a point more for each reception.
-- uses: team_results, scored_rosters, player_week_stats
WITH extras AS (
    SELECT league_key, team_key, week, sum(0.5 * stat_receptions::DECIMAL(28, 10)) AS extra
    FROM scored_rosters JOIN player_week_stats USING (league_key, player_key, week)
    WHERE starter
    GROUP BY ALL
), games AS (
    SELECT
        g.*,
        coalesce(own.extra, 0) AS gain,
        coalesce(other.extra, 0) AS other_gain,
        CASE result WHEN 'W' THEN 1 WHEN 'T' THEN 0.5 ELSE 0 END AS outcome,
        CASE
            WHEN gain = other_gain THEN outcome
            WHEN scored + gain > conceded + other_gain THEN 1
            WHEN scored + gain = conceded + other_gain THEN 0.5
            ELSE 0
        END AS new_outcome
    FROM team_results g
    LEFT JOIN extras own USING (league_key, team_key, week)
    LEFT JOIN extras other
        ON (other.league_key, other.team_key, other.week) = (g.league_key, g.opponent_key, g.week)
    WHERE regular
)
SELECT
    league_key,
    team_key,
    sum(outcome)::DOUBLE AS wins,
    sum(scored)::DOUBLE AS points_for,
    row_number() OVER (
        PARTITION BY league_key ORDER BY sum(outcome) DESC, sum(scored) DESC, team_key
    )::INTEGER AS rank,
    sum(new_outcome)::DOUBLE AS new_wins,
    sum(scored + gain)::DOUBLE AS new_points_for,
    row_number() OVER (
        PARTITION BY league_key ORDER BY sum(new_outcome) DESC, sum(scored + gain) DESC, team_key
    )::INTEGER AS new_rank,
    count(*) FILTER (outcome <> new_outcome) AS changed_games
FROM games
GROUP BY league_key, team_key
