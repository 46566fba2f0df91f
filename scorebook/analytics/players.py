"""Player scoring reports: form, leaders, free agents, quantiles and cross-league consensus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.windows import with_median
from scorebook.functions.keys import game_id
from scorebook.functions.lineups import own_position
from scorebook.functions.numbers import exact_minus, exact_sum, or_zero
from scorebook.operators.players import season_points
from scorebook.operators.rosters import scored_rosters
from scorebook.operators.rows import explode_last_by_key, top_n_per_group
from scorebook.sources.schemas import PLAYER_KEY

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def player_form(player_weeks: DataFrame) -> DataFrame:
    """Compute each player's running total, three-week rolling average and week-over-week change."""
    week = F.col("week").cast("bigint")
    week_window = Window.partitionBy(PLAYER_KEY).orderBy(week)
    rolling_window = week_window.rangeBetween(-2, 0)
    weekly_points = player_weeks.withColumn("points", or_zero("points"))
    previous_points = F.when(
        F.lag(week).over(week_window) == week - 1, F.lag("points").over(week_window)
    )
    rolling_mean = exact_sum("points", rolling_window) / F.count("*").over(
        rolling_window
    )
    return weekly_points.withColumn("previous", previous_points).select(
        *PLAYER_KEY,
        "week",
        "points",
        exact_sum("points", week_window).alias("season_to_date"),
        rolling_mean.alias("mean_last_3"),
        exact_minus("points", "previous").alias("change"),
    )


def get_latest_player_positions(rosters: DataFrame) -> DataFrame:
    """Return each player's latest non-null `position` in each league."""
    sort_key = F.struct(-F.col("week").cast("bigint"), "manager_key")
    return (
        rosters.where(own_position().isNotNull())
        .groupBy(PLAYER_KEY)
        .agg(F.min_by(own_position(), sort_key).alias("position"))
    )


def find_position_leaders(
    rosters: DataFrame, player_weeks: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top scorers per league and position, with their points above the group median."""
    position_key = ["league_key", "position"]
    players = (
        get_latest_player_positions(rosters)
        .join(season_points(player_weeks), PLAYER_KEY, "left")
        .withColumn("season_points", or_zero("season_points"))
    )
    players_with_median = with_median(players, position_key, "season_points")
    return top_n_per_group(
        players_with_median,
        position_key,
        [F.desc("season_points"), "player_key"],
        top_n,
    ).select(
        *position_key,
        "place",
        "player_key",
        "season_points",
        exact_minus("season_points", "median").alias("above_median"),
    )


def find_best_free_agents(
    rosters: DataFrame, player_weeks: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top-scoring free agents per league and week, with their next rostered week.

    Weeks without roster data are skipped, since every player would appear to be a free agent.
    """
    league_week_key = ["league_key", "week"]
    rostered_weeks = rosters.groupBy(PLAYER_KEY).agg(
        F.collect_set("week").alias("held_weeks")
    )
    free_agents = (
        player_weeks.where(F.col("points").isNotNull())
        .join(rostered_weeks, PLAYER_KEY, "left")
        .where("array_contains(held_weeks, week) IS NOT TRUE")
    )
    later_weeks = F.filter(
        "held_weeks", lambda rostered_week: rostered_week > F.col("week")
    )
    return (
        top_n_per_group(
            free_agents, league_week_key, [F.desc("points"), "player_key"], top_n
        )
        .join(rosters.select(league_week_key).distinct(), league_week_key)
        .withColumn("next_rostered_week", F.array_min(later_weeks))
        .select(
            *league_week_key,
            "place",
            "player_key",
            "player_name",
            "points",
            "next_rostered_week",
        )
    )


def compute_points_quantiles(
    rosters: DataFrame,
    player_weeks: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of rostered players' weekly points, per season and position."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        scored_rosters(rosters.withColumn("position", own_position()), player_weeks)
        .dropna(subset=["position", "points"])
        .groupBy(game_id().alias("game_id"), "position")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("points", fractions, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    percentile_cols = {
        f"p{percentile}": F.col("values")[i] for i, percentile in enumerate(percentiles)
    }
    return summaries.withColumns(percentile_cols).drop("values")


def consensus_stat_lines(player_weeks: DataFrame) -> DataFrame:
    """Return the most frequently reported value across leagues for each player, week and stat.

    Counts are partially aggregated before the shuffle, so even a player rostered in every league
    contributes only one row per task and distinct value.
    """
    stat_key = ["player_key", "week", "stat_id"]
    stat_entries = explode_last_by_key(
        player_weeks, F.col("stats"), F.col("stats.stat_id"), "stat"
    )
    value_counts = (
        stat_entries.select("player_key", "week", "stat.*")
        .where(F.col("value").isNotNull())
        .groupBy(*stat_key, "value")
        .agg(F.count("*").alias("votes"))
    )
    return value_counts.groupBy(stat_key).agg(
        F.min_by("value", F.struct(-F.col("votes"), "value")).alias("value"),
        F.sum("votes").alias("leagues"),
        F.max("votes").alias("agreeing"),
        F.count("*").alias("variants"),
    )
