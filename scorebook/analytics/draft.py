"""Draft pick value reports, within and across leagues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.windows import with_median
from scorebook.functions.keys import game_id
from scorebook.functions.numbers import exact_minus, mean, total
from scorebook.operators.draft import filter_slotted_picks
from scorebook.operators.players import season_points
from scorebook.operators.rows import top_n_per_group
from scorebook.sources.schemas import PLAYER_KEY


def compute_draft_slot_value(draft: DataFrame, player_weeks: DataFrame) -> DataFrame:
    """Compute mean, exact median and sample stddev of season points per pick across leagues."""
    slot_key = ["game_id", "pick"]
    value_counts = (
        filter_slotted_picks(draft)
        .join(season_points(player_weeks), PLAYER_KEY)
        .groupBy(game_id().alias("game_id"), "pick", "season_points")
        .agg(F.count("*").alias("leagues"))
    )
    # Center on the median to keep the sums of squares small and the variance numerically stable.
    deviation = exact_minus("season_points", "median")
    sums = (
        with_median(value_counts, slot_key, "season_points", weight="leagues")
        .groupBy(*slot_key, F.col("median").alias("median_points"))
        .agg(
            F.sum("leagues").alias("leagues"),
            total(F.col("season_points") * F.col("leagues")).alias("points"),
            F.sum(deviation * F.col("leagues")).alias("offsets"),
            F.sum(deviation * deviation * F.col("leagues")).alias("squares"),
        )
    )
    return sums.selectExpr(
        *slot_key,
        "leagues",
        "points / leagues AS mean_points",
        "median_points",
        "sqrt(try_divide(squares - offsets * offsets / leagues, leagues - 1)) AS stddev_points",
    )


def compute_average_draft_position(draft: DataFrame) -> DataFrame:
    """Compute average draft position per player and season, using the earliest pick per league."""
    earliest_picks = (
        draft.where(F.col("player_key").isNotNull())
        .groupBy(PLAYER_KEY)
        .agg(F.min("pick").alias("pick"))
        .withColumn("game_id", game_id())
    )
    league_counts = earliest_picks.groupBy("game_id").agg(
        F.count_distinct("league_key").alias("drafting")
    )
    pick_stats = earliest_picks.groupBy("game_id", "player_key").agg(
        F.count("*").alias("leagues"),
        F.avg("pick").alias("mean_pick"),
        F.min("pick").alias("first_pick"),
        F.max("pick").alias("last_pick"),
    )
    # Each season's window partition has one row per player, regardless of the number of leagues.
    return pick_stats.join(league_counts, "game_id").select(
        "game_id",
        "player_key",
        "leagues",
        (F.col("leagues") / F.col("drafting")).alias("draft_rate"),
        "mean_pick",
        "first_pick",
        "last_pick",
        F.rank()
        .over(Window.partitionBy("game_id").orderBy("mean_pick"))
        .alias("draft_rank"),
    )


def find_steals_and_busts(
    draft: DataFrame, player_weeks: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each league's picks that rank furthest above and below their slot by season points."""
    # The window ranks one row per pick; weeks and repeated pulls are already aggregated.
    rank_window = Window.partitionBy("league_key").orderBy(
        F.desc("season_points"), "pick"
    )
    ranked_picks = (
        draft.join(season_points(player_weeks), PLAYER_KEY)
        .withColumn("points_rank", F.row_number().over(rank_window))
        .withColumn("gain", F.col("pick").cast("bigint") - F.col("points_rank"))
        .where("gain != 0")
        .withColumn("kind", F.when(F.col("gain") > 0, "steal").otherwise("bust"))
    )
    steals_and_busts = top_n_per_group(
        ranked_picks, ["league_key", "kind"], [F.abs("gain").desc(), "pick"], top_n
    )
    return steals_and_busts.select(
        "league_key",
        "kind",
        "place",
        "pick",
        "player_key",
        "season_points",
        "points_rank",
        "gain",
    )


def summarize_draft_grade_outcomes(standings: DataFrame) -> DataFrame:
    """Aggregate team season results by draft grade."""
    return standings.groupBy("draft_grade").agg(
        F.count("*").alias("teams"),
        mean("percentage").alias("mean_percentage"),
        mean("points_for").alias("mean_points_for"),
        F.avg("moves").alias("mean_moves"),
        (F.count("playoff_seed") / F.count("*")).alias("playoff_rate"),
        (F.count_if(F.col("rank") == 1) / F.count("*")).alias("first_rate"),
    )
