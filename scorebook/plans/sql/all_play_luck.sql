-- Every regular-season score against all other scores of its league and week.
-- uses: team_results
WITH compared AS (
    SELECT
        league_key, week, own.matchup_pos, own.team_key, own.result,
        count(*) FILTER (other.scored < own.scored) AS lower,
        count(*) FILTER (other.scored = own.scored) - 1 AS equal,
        count(*) FILTER (other.scored > own.scored) AS higher
    FROM team_results own JOIN team_results other USING (league_key, week)
    WHERE own.regular AND other.regular
    GROUP BY ALL
)
SELECT
    league_key, team_key,
    count(*) AS games,
    sum(lower)::BIGINT AS all_play_wins,
    sum(equal)::BIGINT AS all_play_ties,
    sum(higher)::BIGINT AS all_play_losses,
    sum((lower + equal / 2) / (lower + equal + higher)) AS expected_wins,
    sum(CASE result WHEN 'W' THEN 1 WHEN 'T' THEN 0.5 ELSE 0 END)::DOUBLE AS actual_wins,
    round(actual_wins - expected_wins, 6) + 0 AS luck
FROM compared
GROUP BY league_key, team_key
