-- Per league, the number of each kind of gap or conflict between the stored tables.
-- uses: current_rosters, current_standings, current_draft, current_categories
-- uses: current_player_weeks, current_stat_entries
SELECT league_key, 'roster_without_stats' AS problem, count(*) AS cases
FROM current_rosters ANTI JOIN current_player_weeks USING (league_key, week, player_key)
GROUP BY ALL
UNION ALL
SELECT league_key, 'stats_never_rostered', count(DISTINCT player_key)
FROM current_player_weeks ANTI JOIN current_rosters USING (league_key, player_key)
GROUP BY ALL
UNION ALL
SELECT league_key, 'team_without_roster', count(*)
FROM current_standings ANTI JOIN current_rosters USING (league_key, team_key)
GROUP BY ALL
UNION ALL
SELECT league_key, 'roster_without_standings', count(DISTINCT team_key)
FROM current_rosters ANTI JOIN current_standings USING (league_key, team_key)
GROUP BY ALL
UNION ALL
SELECT league_key, 'player_on_several_teams', count(*)
FROM (
    SELECT league_key FROM current_rosters GROUP BY league_key, week, player_key HAVING count(*) > 1
)
GROUP BY ALL
UNION ALL
SELECT league_key, 'incomplete_pick', count(*)
FROM current_draft
WHERE team_key IS NULL OR player_key IS NULL OR round IS NULL
GROUP BY ALL
UNION ALL
SELECT league_key, 'drafted_never_rostered', count(*)
FROM current_draft ANTI JOIN current_rosters USING (league_key, player_key)
WHERE player_key IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT league_key, 'bad_points', count(*)
FROM current_player_weeks
WHERE points IS NULL
GROUP BY ALL
UNION ALL
SELECT league_key, 'unknown_stat', count(*)
FROM current_stat_entries ANTI JOIN current_categories USING (league_key, stat_id)
GROUP BY ALL
