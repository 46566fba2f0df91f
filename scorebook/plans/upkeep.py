"""Jobs that refresh, compact and audit the stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.analytics import audits
from scorebook.defaults import MAX_WEEK
from scorebook.functions.numbers import exact_list_sum, or_zero
from scorebook.operators import extract
from scorebook.operators.responses import decode_by_league, decode_responses
from scorebook.operators.rows import union_by_name
from scorebook.operators.upkeep import (
    summarize_compaction,
    upsert_newer_rows,
    require_unique,
)
from scorebook.session import run_concurrently
from scorebook.sources.buckets import BucketedTable
from scorebook.sources.folders import resolve_output_folder
from scorebook.sources.schemas import PLAYER_WEEK_KEY, STORED_KEYS
from scorebook.sources.store import LeagueStore
from scorebook.sources.written import LayeredTable, WrittenTable


def _refresh_table(
    store: LeagueStore, table_name: str, updates: DataFrame, out_dir: str | None
) -> LayeredTable:
    """Upsert `updates` into `table_name`, initializing it from the stored snapshot if missing."""
    folder = resolve_output_folder(store.spark, out_dir, "refresh") / table_name
    initial_table = LayeredTable(folder, rebalance=False)
    if not initial_table.exists:
        snapshot = (
            store.by_league(table_name)
            .snapshot(table_name)
            .withColumnRenamed("pulled_at", "as_of")
        )
        initial_table.replace(
            snapshot.drop("pull_id").withColumn("action", F.lit("kept"))
        )
    table = LayeredTable(folder)
    upsert_newer_rows(
        table,
        updates.withColumnRenamed("fetched_at", "as_of"),
        STORED_KEYS[table_name],
        "as_of",
    )
    return table


def refresh_standings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched standings into `standings`. An older response never replaces a newer row."""
    store = LeagueStore(spark, data_dir)
    updates = extract.standings(
        decode_responses(store.responses, "standings"), ["fetched_at"]
    )
    return _refresh_table(store, "standings", updates, out_dir).read()


def refresh_player_weeks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_week: int = MAX_WEEK,
) -> DataFrame:
    """Upsert new weeks and stat corrections into `player_weeks`, and summarize each stat list."""
    store = LeagueStore(spark, data_dir)
    decoded = decode_by_league(store.responses, "players")
    updates = extract.player_weeks(decoded, max_week, ["fetched_at"])
    return _refresh_table(store, "player_weeks", updates, out_dir).read_columns(
        *PLAYER_WEEK_KEY,
        "player_name",
        "points",
        or_zero(F.array_size("stats")).alias("stat_count"),
        exact_list_sum("stats.value").alias("stat_total"),
        "as_of",
        "action",
    )


def compact_stored_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write a copy of each stored table with only its current rows, and summarize those dropped.

    `out_dir` can then serve as the `data_dir` of batch jobs that read only stored tables. All seven
    tables are bucketed by league into the same number of `buckets`, by default based on data size
    and core count. Jobs on the copy need no deduplication, and no shuffle to join by league.
    """
    store = LeagueStore(spark, data_dir).by_league(*STORED_KEYS)
    output_folder = resolve_output_folder(spark, out_dir, "compacted")
    if buckets is None:
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = min(store.split.partitions, max_buckets)

    def compact_table(table_name: str, key_columns: list[str]) -> DataFrame:
        table = BucketedTable(output_folder / f"{table_name}.parquet")
        table.replace_in_buckets(store.current(table_name), key_columns, buckets)
        compacted = table.read()
        require_unique(compacted, key_columns)
        summary = summarize_compaction(
            store.split.gather(store.scan(table_name)), compacted, key_columns
        )
        return summary.select(F.lit(table_name).alias("table_name"), "*")

    return union_by_name(
        run_concurrently(
            spark, (partial(compact_table, *item) for item in STORED_KEYS.items())
        )
    )


def stored_table_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write cross-table gaps and conflicts to `findings`; return counts by league and problem."""
    store = LeagueStore(spark, data_dir)
    findings = audits.findings(
        store.standings,
        store.rosters,
        store.draft_results,
        store.stat_categories,
        store.player_weeks,
    )
    table = WrittenTable(
        resolve_output_folder(spark, out_dir, "audit") / "findings"
    ).replace(findings)
    return (
        table.read().groupBy("league_key", "problem").agg(F.count("*").alias("cases"))
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported team score against the sum of its starters' points."""
    store = LeagueStore(spark, data_dir)
    return audits.reconcile_scores(store.scores, store.rosters, store.player_weeks)


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's points in the standings against its matchup totals."""
    store = LeagueStore(spark, data_dir)
    return audits.reconcile_standings(store.standings, store.scores)
