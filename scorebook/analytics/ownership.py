"""Player ownership reports derived from consecutive weekly rosters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.keys import game_id
from scorebook.functions.lineups import is_starter
from scorebook.functions.numbers import exact_sum, or_zero, total
from scorebook.operators.matchups import get_team_owners
from scorebook.operators.rosters import (
    get_rostered_team_weeks,
    normalize_team_key,
    scored_rosters,
)
from scorebook.sources.schemas import (
    PLAYER_KEY,
    PLAYER_WEEK_KEY,
    TEAM_KEY,
    TEAM_WEEK_KEY,
)

_TEAM_PLAYER_KEY = [*TEAM_KEY, "player_key"]

# 2^14 registers keep an HLL sketch near 8 KB and its standard error under one percent.
_SKETCH_BITS = 14


def compute_roster_stints(
    rosters: DataFrame, standings: DataFrame, player_weeks: DataFrame
) -> DataFrame:
    """Return each run of consecutive weeks a player spent on one team, with starts and points."""
    # Gaps and islands: week minus row number is constant within a run of consecutive weeks.
    stint_id = F.col("week").cast("bigint") - F.row_number().over(
        Window.partitionBy(_TEAM_PLAYER_KEY).orderBy("week")
    )
    stints = (
        scored_rosters(rosters, player_weeks)
        .withColumn("stint", stint_id)
        .groupBy(*_TEAM_PLAYER_KEY, "stint")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").alias("weeks"),
            F.count_if("starter").alias("starts"),
            total(F.when(F.col("starter"), F.col("points"))).alias("starter_points"),
        )
    )
    return stints.join(get_team_owners(standings), TEAM_KEY, "left").select(
        *_TEAM_PLAYER_KEY,
        "first_week",
        "last_week",
        "weeks",
        "owner",
        "starts",
        "starter_points",
    )


def moves(rosters: DataFrame) -> DataFrame:
    """Return roster additions (`in`) and removals (`out`), with the other team involved, if any.

    A week is compared with the previous week only if the team has a roster in both, so first weeks
    and gaps in the data are not mistaken for moves. Rows are aggregated into one set of weeks per
    team and player, so the shuffle moves about a tenth as many rows as the roster table contains.
    """
    rostered_weeks = (
        normalize_team_key(rosters)
        .groupBy(_TEAM_PLAYER_KEY)
        .agg(F.collect_set("week").alias("held"))
    )
    next_weeks = F.transform("held", lambda week: F.try_add(week, F.lit(1)))
    is_rostered = F.col("now")
    was_rostered = F.col("before")

    def min_team_key(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("team_key"))).over(
            Window.partitionBy(PLAYER_WEEK_KEY)
        )

    changes = (
        rostered_weeks.repartition(*PLAYER_KEY)
        .withColumn("after", next_weeks)
        .withColumn("week", F.explode(F.array_union("held", "after")))
        .select(
            *_TEAM_PLAYER_KEY,
            "week",
            F.expr("array_contains(held, week) AS now"),
            F.expr("array_contains(after, week) AS before"),
        )
        .withColumn(
            "other_team_key",
            F.when(is_rostered, min_team_key(was_rostered)).otherwise(
                min_team_key(is_rostered)
            ),
        )
        .where(is_rostered != was_rostered)
        .withColumn("direction", F.when(is_rostered, "in").otherwise("out"))
    )
    previous_week = F.lag("week").over(Window.partitionBy(TEAM_KEY).orderBy("week"))
    comparable_weeks = (
        get_rostered_team_weeks(rosters)
        .withColumn("follows", previous_week + 1 == F.col("week"))
        .where("follows")
    )
    return changes.join(comparable_weeks, TEAM_WEEK_KEY).select(
        "league_key", "week", "team_key", "player_key", "direction", "other_team_key"
    )


def compute_trade_outcomes(rosters: DataFrame, player_weeks: DataFrame) -> DataFrame:
    """Infer trades from two teams exchanging players in the same week, and determine the winner.

    Each side is credited with the points its acquired players scored as its starters from the
    trade week onward.
    """
    trade_key = ["league_key", "week", "team_a", "team_b"]
    trade_window = Window.partitionBy(trade_key)
    traded_players = (
        moves(rosters)
        .where("direction = 'in' AND other_team_key IS NOT NULL")
        .withColumn("team_a", F.least("team_key", "other_team_key"))
        .withColumn("team_b", F.greatest("team_key", "other_team_key"))
        .withColumn(
            "two_way",
            F.min("team_key").over(trade_window)
            != F.max("team_key").over(trade_window),
        )
        .where("two_way")
    )
    starts = (
        normalize_team_key(rosters)
        .where(is_starter())
        .selectExpr(*_TEAM_PLAYER_KEY, "week AS start_week")
    )
    points = player_weeks.selectExpr(*PLAYER_KEY, "week AS start_week", "points")
    points_since_trade = F.when(F.col("start_week") >= F.col("week"), F.col("points"))

    def when_received_by(side: str, value: Column) -> Column:
        return F.when(F.col("team_key") == F.col(f"team_{side}"), value)

    totals = (
        traded_players.join(starts.hint("merge"), _TEAM_PLAYER_KEY, "left")
        .join(points.hint("merge"), [*PLAYER_KEY, "start_week"], "left")
        .groupBy(trade_key)
        .agg(
            *(
                F.sort_array(
                    F.collect_set(when_received_by(side, F.col("player_key")))
                ).alias(f"players_to_{side}")
                for side in "ab"
            ),
            *(
                total(when_received_by(side, points_since_trade)).alias(
                    f"points_{side}"
                )
                for side in "ab"
            ),
        )
    )
    winner_sql = "CASE WHEN points_a > points_b THEN team_a WHEN points_b > points_a THEN team_b END"
    return totals.withColumn("winner_key", F.expr(winner_sql))


def sum_points_by_acquisition(
    rosters: DataFrame, draft: DataFrame, player_weeks: DataFrame
) -> DataFrame:
    """Sum each team's starter points by source: `own_pick`, `other_pick` or `undrafted`."""
    starter_totals = (
        scored_rosters(rosters.where(is_starter()), player_weeks)
        .groupBy(_TEAM_PLAYER_KEY)
        .agg(F.count("*").alias("starts"), total("points").alias("points"))
    )
    team_picks = (
        draft.select(_TEAM_PLAYER_KEY)
        .distinct()
        .withColumn("by_team", F.lit("own_pick"))
    )
    league_picks = (
        draft.select(PLAYER_KEY).distinct().withColumn("by_anyone", F.lit("other_pick"))
    )
    source_totals = (
        starter_totals.join(team_picks, _TEAM_PLAYER_KEY, "left")
        .join(league_picks, PLAYER_KEY, "left")
        .groupBy(
            *TEAM_KEY,
            F.coalesce("by_team", "by_anyone", F.lit("undrafted")).alias("source"),
        )
        .agg(
            F.count("*").alias("players"),
            F.sum("starts").alias("starts"),
            total("points").alias("points"),
        )
    )
    team_points = exact_sum("points", Window.partitionBy(TEAM_KEY))
    return source_totals.withColumn("share", F.try_divide("points", team_points))


def compute_ownership_rates(rosters: DataFrame) -> DataFrame:
    """Compute the weekly share of a season's leagues that roster and start each player."""
    season_week_key = ["game_id", "week"]
    league_player_weeks = (
        rosters.groupBy(PLAYER_WEEK_KEY)
        .agg(F.max(is_starter()).alias("started"))
        .withColumn("game_id", game_id())
    )
    ownership_counts = league_player_weeks.groupBy(*season_week_key, "player_key").agg(
        F.count("*").alias("leagues_rostered"),
        F.count_if("started").alias("leagues_started"),
    )
    league_counts = (
        rosters.select("league_key", "week")
        .distinct()
        .groupBy(game_id().alias("game_id"), "week")
        .agg(F.count("*").alias("leagues"))
    )

    def lag_one_week(col_name: str, *partition_cols: str) -> Column:
        week_window = Window.partitionBy(*partition_cols).orderBy(
            F.col("week").cast("bigint")
        )
        return F.max(col_name).over(week_window.rangeBetween(-1, -1))

    ownership_counts = ownership_counts.withColumn(
        "rostered_before",
        or_zero(lag_one_week("leagues_rostered", "game_id", "player_key")),
    )
    league_counts = league_counts.withColumn(
        "leagues_before", lag_one_week("leagues", "game_id")
    )
    return ownership_counts.join(league_counts, season_week_key).selectExpr(
        *season_week_key,
        "player_key",
        "leagues_rostered",
        "leagues_started",
        "leagues_rostered / leagues AS rostered_rate",
        "leagues_started / leagues AS started_rate",
        "if(leagues_before > 0, leagues_rostered - rostered_before, NULL) AS leagues_change",
    )


def build_weekly_reach_sketches(rosters: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of teams per player and week. Duplicate rows have no effect."""
    return rosters.groupBy("player_key", "week").agg(
        F.hll_sketch_agg(F.xxhash64("league_key", "manager_key"), _SKETCH_BITS).alias(
            "teams"
        )
    )


def estimate_player_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct teams per player using only the output of `build_weekly_reach_sketches`."""
    return sketches.groupBy("player_key").agg(
        F.count("*").alias("weeks"),
        F.hll_sketch_estimate(F.hll_union_agg("teams")).alias("teams"),
    )
