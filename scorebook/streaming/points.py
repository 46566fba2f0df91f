"""Streaming jobs that incrementally aggregate points from the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.lineups import is_starter
from scorebook.functions.numbers import number, or_zero, total
from scorebook.operators.rosters import normalize_team_key
from scorebook.operators.rows import latest_rows
from scorebook.session import cached
from scorebook.sources.folders import resolve_output_folder
from scorebook.sources.schemas import PLAYER_KEY, PLAYER_WEEK_KEY
from scorebook.sources.store import LeagueStore
from scorebook.sources.written import LayeredTable
from scorebook.streaming.runner import TriggerConfig, run_stream

_PLAYER_PULL_KEY = [*PLAYER_WEEK_KEY, "pull_id"]
_LINEUP_PULL_KEY = ["league_key", "pull_id", "team_key", "week"]


def _read_points_stream(store: LeagueStore, trigger: TriggerConfig) -> DataFrame:
    player_weeks = trigger.read(store, "player_weeks")
    return player_weeks.select(
        *_PLAYER_PULL_KEY, or_zero(number("points")).alias("points")
    )


def stream_season_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the `season_totals` table of each player's week count, season points and best week.

    Each total stores its weekly points and their pull IDs, so a correction replaces exactly one
    week and an older pull has no effect.
    """
    store = LeagueStore(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "season-totals") / "season_totals"
    table = LayeredTable(folder)

    def aggregate_totals(player_weeks: DataFrame) -> DataFrame:
        return (
            latest_rows(player_weeks, PLAYER_WEEK_KEY, "pull_id")
            .groupBy(PLAYER_KEY)
            .agg(
                F.count("*").alias("weeks"),
                total("points").alias("season_points"),
                F.min_by("week", F.struct(-F.col("points"), "week")).alias("best_week"),
                F.max("points").alias("best_points"),
                F.collect_list(F.struct("week", "pull_id", "points")).alias("by_week"),
            )
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if not table.exists:
            table.replace(aggregate_totals(batch_df))
            return
        with cached(batch_df):
            affected_players = batch_df.select(PLAYER_KEY).distinct()
            existing_df = table.read_groups(affected_players).select(
                *PLAYER_KEY, F.inline("by_week")
            )
            table.replace_groups(
                affected_players, aggregate_totals(batch_df.unionByName(existing_df))
            )

    run_stream(_read_points_stream(store, trigger), process_batch, table, trigger)
    return table.read().drop("by_week")


def stream_lineup_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the `lineup_points` table of starter points per lineup and pull.

    The two streams are joined by aggregating their union. This keeps one small state row per player
    and pull, waits indefinitely for either side, and collapses duplicates before the shuffle,
    whereas a stream-stream join would multiply them.
    """
    store = LeagueStore(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "lineup-points") / "lineup_points"
    table = LayeredTable(folder)
    starters = normalize_team_key(trigger.read(store, "rosters")).where(is_starter())
    starter_points = (
        starters.select(*_PLAYER_PULL_KEY, "team_key")
        .unionByName(_read_points_stream(store, trigger), allowMissingColumns=True)
        .groupBy(_PLAYER_PULL_KEY)
        .agg(F.collect_set("team_key").alias("teams"), F.max("points").alias("points"))
        .where(F.col("points").isNotNull())
        .withColumn("team_key", F.explode("teams"))
        .select(*_LINEUP_PULL_KEY, "player_key", "points")
    )

    def aggregate_lineups(df: DataFrame) -> DataFrame:
        return df.groupBy(_LINEUP_PULL_KEY).agg(
            F.count("*").alias("matched_starters"),
            total("points").alias("starter_points"),
            F.collect_list(F.struct("player_key", "points")).alias("starters"),
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if not table.exists:
            table.replace(aggregate_lineups(batch_df))
            return
        with cached(batch_df):
            affected_lineups = batch_df.select(_LINEUP_PULL_KEY).distinct()
            existing_df = table.read_groups(affected_lineups).select(
                *_LINEUP_PULL_KEY, F.inline("starters")
            )
            table.replace_groups(
                affected_lineups,
                aggregate_lineups(batch_df.unionByName(existing_df).distinct()),
            )

    run_stream(starter_points, process_batch, table, trigger)
    return table.read().drop("starters")
