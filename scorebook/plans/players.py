"""Jobs that build player stat tables and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.analytics import history
from scorebook.analytics import players as analytics
from scorebook.defaults import MASTER_STATS
from scorebook.functions.stat_lists import stat_column_names
from scorebook.models import archetypes, missing_points, predictions, scoring_rules
from scorebook.operators import players
from scorebook.sources.folders import Scratch, resolve_output_folder
from scorebook.sources.schemas import PLAYER_WEEK_KEY
from scorebook.sources.store import LeagueStore
from scorebook.sources.written import LayeredTable, WrittenTable


def named_stat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stat values in long format, each with its league-specific stat name."""
    store = LeagueStore(spark, data_dir)
    return players.named_stat_values(store.player_weeks, store.stat_categories)


def player_week_stats(
    spark: SparkSession, data_dir: str, stat_names: Sequence[str] = MASTER_STATS
) -> DataFrame:
    """Return player-week stats in wide format, with one zero-filled column per stat name."""
    store = LeagueStore(spark, data_dir).by_league("player_weeks", "stat_categories")
    player_stats = players.build_player_table(
        store.player_weeks, store.stat_categories, stat_names
    )
    return players.spread_stats(player_stats, stat_column_names(stat_names))


def all_stats_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `all_stats`, a wide table with a column for every stat name defined by any league.

    If the table exists, the input leagues are upserted and other leagues are preserved. New stats
    are appended as columns; this rare schema change rewrites existing rows to backfill zeros.
    Each column's display name is stored in the table's `progress["stat_names"]`.
    """
    store = LeagueStore(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "all-stats") / "all_stats"
    table = LayeredTable(folder, rebalance=False)
    existing_names = table.progress.get("stat_names", [])
    merged_names = list(
        dict.fromkeys(existing_names + players.stat_names(store.stat_categories))
    )
    if table.exists and merged_names != existing_names:
        backfill_columns = dict.fromkeys(
            stat_column_names(merged_names)[len(existing_names) :], F.lit(0.0)
        )
        table.replace(
            table.read().withColumns(backfill_columns), stat_names=merged_names
        )
    leagues = store.table("player_weeks").select("league_key")
    table.replace_groups(
        leagues,
        player_week_stats(spark, data_dir, merged_names),
        stat_names=merged_names,
    )
    return table.read()


def position_leaders(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each league's top scorers per position and their margin over the typical player."""
    store = LeagueStore(spark, data_dir)
    return analytics.find_position_leaders(store.rosters, store.player_weeks, count)


def best_free_agents(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find the highest-scoring unrostered players for each league and week."""
    store = LeagueStore(spark, data_dir)
    return analytics.find_best_free_agents(
        store.table("rosters"), store.player_weeks, count
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's running total, three-week moving average and week-over-week change."""
    return analytics.player_form(LeagueStore(spark, data_dir).player_weeks)


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper quantiles of weekly points per season and position."""
    store = LeagueStore(spark, data_dir)
    return analytics.compute_points_quantiles(store.rosters, store.player_weeks)


def consensus_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stat across leagues into one consensus value, with the level of agreement."""
    return analytics.consensus_stat_lines(LeagueStore(spark, data_dir).player_weeks)


def stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of points and stats between successive pulls."""
    return history.stat_corrections(LeagueStore(spark, data_dir).table("player_weeks"))


def learn_scoring_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each league's points per stat from its players' stat lines."""
    return scoring_rules.learn_scoring_rules(LeagueStore(spark, data_dir).player_weeks)


def repair_missing_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `repaired_points` with missing points imputed, and return the imputed rows."""
    store = LeagueStore(spark, data_dir).by_league("rosters", "player_weeks")
    table = WrittenTable(
        resolve_output_folder(spark, out_dir, "repair") / "repaired_points"
    )
    with Scratch("repair") as scratch:
        # Materialize the current rows once: gap detection, consensus and scoring rules reuse them.
        player_weeks = scratch.hold(store.player_weeks.drop("player_name"))
        table.replace(
            missing_points.repaired_points(store.rosters, player_weeks, scratch)
        )
    imputed_rows = table.read().where("is_estimate")
    return imputed_rows.selectExpr(
        *PLAYER_WEEK_KEY, "reason", "stats_used", "points AS estimate"
    )


def points_forecast(
    spark: SparkSession, data_dir: str, train_through: int = 10
) -> DataFrame:
    """Train a model and forecast each player's late-season weekly points."""
    store = LeagueStore(spark, data_dir)
    return predictions.forecast_points(store.player_weeks, store.rosters, train_through)


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six archetypes by their average stat line."""
    store = LeagueStore(spark, data_dir)
    return archetypes.cluster_player_archetypes(
        store.player_weeks, store.stat_categories
    )
