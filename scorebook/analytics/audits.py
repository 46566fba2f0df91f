"""Cross-table consistency and reconciliation checks for league data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.lineups import is_starter
from scorebook.functions.lookups import build_league_lookups, look_up
from scorebook.functions.numbers import exact_minus, exact_sum, or_zero
from scorebook.operators.matchups import (
    finished_matchups,
    build_team_results,
    explode_team_games,
)
from scorebook.operators.players import rostered_players
from scorebook.operators.rosters import normalize_team_key, scored_rosters
from scorebook.operators.rows import union_by_name
from scorebook.sources.schemas import (
    PLAYER_KEY,
    PLAYER_WEEK_KEY,
    TEAM_KEY,
    TEAM_WEEK_KEY,
)

# Reported totals are rounded to two decimals, so they may differ from computed sums by this much.
_TOLERANCE = 0.01


def findings(
    standings: DataFrame,
    rosters: DataFrame,
    draft: DataFrame,
    categories: DataFrame,
    player_weeks: DataFrame,
) -> DataFrame:
    """Return one row per missing or conflicting record that the master table would not surface.

    Each row has a `problem` type and the key columns that identify it; other columns are null.
    """
    players = rostered_players(rosters)
    roster_teams = normalize_team_key(rosters).select(TEAM_KEY).distinct()
    teams = standings.select(TEAM_KEY)
    picks = draft.select(*TEAM_KEY, "player_key", "pick", "round")
    scored_players = player_weeks.select(PLAYER_KEY).distinct()
    drafted_players = picks.dropna(subset="player_key")
    rows_by_problem = {
        "stats_never_rostered": scored_players.join(players, PLAYER_KEY, "left_anti"),
        "team_without_roster": teams.join(roster_teams, TEAM_KEY, "left_anti"),
        "roster_without_standings": roster_teams.join(teams, TEAM_KEY, "left_anti"),
        "incomplete_pick": picks.where(
            "team_key IS NULL OR player_key IS NULL OR round IS NULL"
        ),
        "drafted_never_rostered": drafted_players.join(
            players, PLAYER_KEY, "left_anti"
        ),
    }
    finding_dfs = [
        df.withColumn("problem", F.lit(name)) for name, df in rows_by_problem.items()
    ]
    return union_by_name(
        [_audit_player_weeks(rosters, categories, player_weeks), *finding_dfs]
    ).select(
        "league_key",
        "problem",
        "week",
        "team_key",
        "player_key",
        "pick",
        "stat_pos",
        "stat_id",
    )


def _audit_player_weeks(
    rosters: DataFrame, categories: DataFrame, player_weeks: DataFrame
) -> DataFrame:
    """Run all player-week checks using a single join of the two large tables."""

    def build_finding(
        problem: str, team_key=None, stat_pos=None, stat_id=None
    ) -> Column:
        fields = dict(
            problem=problem, team_key=team_key, stat_pos=stat_pos, stat_id=stat_id
        )
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def flag_unknown_stat(stat_id: Column, position: Column) -> Column:
        is_unknown = look_up("stat_ids", stat_id).isNull()
        return F.when(
            is_unknown,
            build_finding("unknown_stat", stat_pos=position, stat_id=stat_id),
        )

    roster_teams = rosters.groupBy(PLAYER_WEEK_KEY).agg(
        F.collect_set("manager_key").alias("teams")
    )
    joined = (
        player_weeks.withColumn("has_stats", F.lit(True))
        .join(roster_teams, PLAYER_WEEK_KEY, "full")
        .join(
            build_league_lookups(categories, "stat_id", "stat_id", "stat_ids"),
            "league_key",
            "left",
        )
    )
    checks = {
        "has_stats IS NULL": F.transform(
            "teams", lambda key: build_finding("roster_without_stats", key)
        ),
        "size(teams) > 1": F.array(build_finding("player_on_several_teams")),
        "has_stats AND points IS NULL": F.array(build_finding("bad_points")),
        "stats IS NOT NULL": F.array_compact(
            F.transform("stats.stat_id", flag_unknown_stat)
        ),
    }
    finding_arrays = [
        F.when(F.expr(condition), problems).otherwise(F.array())
        for condition, problems in checks.items()
    ]
    return joined.select(*PLAYER_WEEK_KEY, F.inline(F.concat(*finding_arrays)))


def reconcile_scores(
    scores: DataFrame, rosters: DataFrame, player_weeks: DataFrame
) -> DataFrame:
    """Compare each reported team score with the total points of that team's starters."""
    lineup_totals = (
        scored_rosters(rosters.where(is_starter()), player_weeks)
        .groupBy(TEAM_WEEK_KEY)
        .agg(
            exact_sum("points").alias("lineup_points"),
            F.count_if(F.col("points").isNull()).alias("unscored"),
        )
    )
    difference = exact_minus("actual_points", "lineup_points")
    verdict = (
        F.when(F.col("actual_points").isNull(), "no_score")
        .when(F.col("unscored").isNull(), "no_lineup")
        .when(F.col("unscored") > 0, "missing_points")
        .when(F.abs(difference) <= _TOLERANCE, "match")
        .otherwise("mismatch")
    )
    return (
        explode_team_games(scores)
        .join(lineup_totals, TEAM_WEEK_KEY, "left")
        .select(
            "league_key",
            "game_reference",
            "side",
            "week",
            "team_key",
            F.col("actual_points").alias("reported_points"),
            "lineup_points",
            difference.alias("difference"),
            verdict.alias("verdict"),
        )
    )


def reconcile_standings(standings: DataFrame, scores: DataFrame) -> DataFrame:
    """Compare each team's reported points for and against with its regular-season matchups."""
    matchup_totals = (
        build_team_results(finished_matchups(scores, regular_only=True))
        .groupBy(TEAM_KEY)
        .agg(
            F.count("*").alias("games"),
            exact_sum("scored").alias("scored"),
            exact_sum("conceded").alias("conceded"),
        )
    )
    joined = standings.join(matchup_totals, TEAM_KEY, "left").withColumns(
        {name: or_zero(name) for name in ("games", "scored", "conceded")}
    )
    differences = exact_minus("points_for", "scored"), exact_minus(
        "points_against", "conceded"
    )
    verdict = (
        F.when(
            F.col("points_for").isNull() | F.col("points_against").isNull(),
            "no_figures",
        )
        .when(F.greatest(*map(F.abs, differences)) <= _TOLERANCE, "match")
        .when(F.least(*differences) > _TOLERANCE, "scores_behind")
        .otherwise("mismatch")
    )
    return joined.select(
        *TEAM_KEY,
        "games",
        "scored",
        "conceded",
        "points_for",
        "points_against",
        verdict.alias("verdict"),
    )
