-- Every team's regular-season totals and rank after each week that its league played.
-- uses: team_results
WITH games AS (
    SELECT * FROM team_results WHERE regular
), totals AS (
    SELECT
        league_key, w.week, team_key,
        count(*) FILTER (g.week <= w.week AND result = 'W') AS wins,
        count(*) FILTER (g.week <= w.week AND result = 'L') AS losses,
        count(*) FILTER (g.week <= w.week AND result = 'T') AS ties,
        sum(if(g.week <= w.week, scored, 0)) AS scored,
        sum(if(g.week <= w.week, conceded, 0)) AS conceded
    FROM (SELECT DISTINCT league_key, week FROM games) w JOIN games g USING (league_key)
    GROUP BY ALL
)
SELECT
    league_key, week, team_key, wins, losses, ties,
    scored::DOUBLE AS points_for,
    conceded::DOUBLE AS points_against,
    row_number() OVER (
        PARTITION BY league_key, week ORDER BY wins + ties / 2 DESC, scored DESC, team_key
    )::INTEGER AS rank
FROM totals
