-- Each team's longest runs of wins and of losses, and its final run.
-- uses: team_results
WITH games AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY league_key, team_key ORDER BY week, matchup_pos) AS game,
        row_number() OVER (PARTITION BY league_key, team_key, result ORDER BY week, matchup_pos)
            AS game_of_kind
    FROM team_results
), streaks AS (
    SELECT league_key, team_key, result, count(*) AS length, min(week) AS week, min(game) AS opener
    FROM games
    GROUP BY league_key, team_key, result, game - game_of_kind
)
SELECT
    league_key, team_key,
    max(if(result = 'W', length, 0)) AS longest_wins,
    first(week ORDER BY length DESC, opener) FILTER (result = 'W') AS longest_wins_from,
    max(if(result = 'L', length, 0)) AS longest_losses,
    last(result ORDER BY opener) AS last_result,
    last(length ORDER BY opener) AS last_length
FROM streaks
GROUP BY ALL
