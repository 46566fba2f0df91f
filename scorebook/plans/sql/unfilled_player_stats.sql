-- One column per master stat, from the last list entry with that name.
-- uses: current_player_weeks, named_stat_values
WITH last_values AS (
    SELECT * FROM named_stat_values
    WHERE name IS NOT NULL
    QUALIFY stat_pos = max(stat_pos) OVER (PARTITION BY league_key, week, player_key, name)
), by_name AS (
    SELECT league_key, week, player_key, map_from_entries(list((name, value))) AS stat
    FROM last_values
    GROUP BY ALL
)
SELECT
    league_key, player_key, week, player_name, points::DOUBLE AS points,
    stat['2-Point Conversions'] AS stat_2_point_conversions,
    stat['Block Kick'] AS stat_block_kick,
    stat['Extra Point Returned'] AS stat_extra_point_returned,
    stat['Field Goals 0-19 Yards'] AS stat_field_goals_0_19_yards,
    stat['Field Goals 20-29 Yards'] AS stat_field_goals_20_29_yards,
    stat['Field Goals 30-39 Yards'] AS stat_field_goals_30_39_yards,
    stat['Field Goals 40-49 Yards'] AS stat_field_goals_40_49_yards,
    stat['Field Goals 50+ Yards'] AS stat_field_goals_50_plus_yards,
    stat['Fumble Recovery'] AS stat_fumble_recovery,
    stat['Fumbles Lost'] AS stat_fumbles_lost,
    stat['Interception'] AS stat_interception,
    stat['Interceptions'] AS stat_interceptions,
    stat['Kickoff and Punt Return Touchdowns'] AS stat_kickoff_and_punt_return_touchdowns,
    stat['Offensive Fumble Return TD'] AS stat_offensive_fumble_return_td,
    stat['Passing Touchdowns'] AS stat_passing_touchdowns,
    stat['Passing Yards'] AS stat_passing_yards,
    stat['Point After Attempt Made'] AS stat_point_after_attempt_made,
    stat['Points Allowed'] AS stat_points_allowed,
    stat['Points Allowed 0 points'] AS stat_points_allowed_0_points,
    stat['Points Allowed 1-6 points'] AS stat_points_allowed_1_6_points,
    stat['Points Allowed 14-20 points'] AS stat_points_allowed_14_20_points,
    stat['Points Allowed 21-27 points'] AS stat_points_allowed_21_27_points,
    stat['Points Allowed 28-34 points'] AS stat_points_allowed_28_34_points,
    stat['Points Allowed 35+ points'] AS stat_points_allowed_35_plus_points,
    stat['Points Allowed 7-13 points'] AS stat_points_allowed_7_13_points,
    stat['Receiving Touchdowns'] AS stat_receiving_touchdowns,
    stat['Receiving Yards'] AS stat_receiving_yards,
    stat['Receptions'] AS stat_receptions,
    stat['Return Touchdowns'] AS stat_return_touchdowns,
    stat['Rushing Attempts'] AS stat_rushing_attempts,
    stat['Rushing Touchdowns'] AS stat_rushing_touchdowns,
    stat['Rushing Yards'] AS stat_rushing_yards,
    stat['Sack'] AS stat_sack,
    stat['Safety'] AS stat_safety,
    stat['Targets'] AS stat_targets,
    stat['Touchdown'] AS stat_touchdown
FROM current_player_weeks LEFT JOIN by_name USING (league_key, week, player_key)
