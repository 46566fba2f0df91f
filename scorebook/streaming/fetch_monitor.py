"""Streaming monitors for API pulls: hourly rate limit metrics and per-league fetch sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.defaults import STATUS_OK
from scorebook.operators.responses import is_rate_limited, is_server_error
from scorebook.session import cached
from scorebook.sources.folders import resolve_output_folder
from scorebook.sources.store import LeagueStore
from scorebook.sources.written import LayeredTable, WrittenTable
from scorebook.streaming.runner import TriggerConfig, deduplicate_responses, run_stream

_MICROS_PER_MINUTE = 60_000_000


def count_hourly_attempts(attempts: DataFrame) -> DataFrame:
    """Count attempts, successes, rate limits and server errors per UTC hour and resource."""
    counts = attempts.groupBy(F.window("fetched_at", "1 hour"), "resource").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == STATUS_OK).alias("answered"),
        F.count_if(is_rate_limited()).alias("rate_limited"),
        F.count_if(is_server_error()).alias("server_errors"),
    )
    return counts.selectExpr(
        "window.start AS window_start",
        "* EXCEPT (window)",
        "rate_limited / attempts AS limited_share",
    )


def stream_rate_limit_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the `rate_limits` table of hourly rate limit and error counts per resource."""
    table = WrittenTable(
        resolve_output_folder(spark, out_dir, "rate-limits") / "rate_limits"
    )
    responses = trigger.read(LeagueStore(spark, data_dir), "api_responses")
    attempts = deduplicate_responses(
        responses.select("response_id", "fetched_at", "resource", "status")
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # The table grows with elapsed time rather than request volume, so it is fully overwritten.
        with cached(batch_df):
            existing_df = table.read() if table.exists else batch_df
            unchanged_df = existing_df.join(
                batch_df, ["window_start", "resource"], "left_anti"
            )
            table.replace(batch_df.unionByName(unchanged_df).hint("rebalance"))

    run_stream(count_hourly_attempts(attempts), process_batch, table, trigger)
    return table.read()


def _combine_spans(spans: DataFrame, group_col: str) -> DataFrame:
    return (
        spans.groupBy("league_key", group_col)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("rate_limited").alias("rate_limited"),
            F.max_by("stalled", "last_response_id").alias("stalled"),
            F.max("last_response_id").alias("last_response_id"),
        )
        .drop(group_col)
    )


def build_activity_spans(attempts: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate attempts per league into tumbling windows of `gap_minutes`.

    A window cannot span two sessions. A league has at most one row per window, however often it
    is fetched.
    """
    rate_limited = F.coalesce(is_rate_limited(), F.lit(False))
    attempt_spans = attempts.select(
        "league_key",
        F.window("fetched_at", f"{gap_minutes} minutes").alias("stretch"),
        F.col("fetched_at").alias("started_at"),
        F.col("fetched_at").alias("ended_at"),
        F.lit(1).alias("attempts"),
        rate_limited.cast("int").alias("rate_limited"),
        rate_limited.alias("stalled"),
        F.col("response_id").alias("last_response_id"),
    )
    return _combine_spans(attempt_spans, "stretch")


def merge_into_sessions(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each league's spans or sessions that are at most `gap_minutes` apart."""
    league_window = Window.partitionBy("league_key").orderBy(
        "started_at", "last_response_id"
    )
    previous_end = F.max("ended_at").over(
        league_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros(previous_end)
    sessionized_df = spans.withColumn(
        "opens", gap_micros > gap_minutes * _MICROS_PER_MINUTE
    ).withColumn("session", F.count_if("opens").over(league_window))
    return _combine_spans(sessionized_df, "session")


def stream_fetch_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain the `fetch_sessions` table of request sessions per league, flagging stalled ones.

    A session is stalled if its last response was rate limited. Unlike Spark's session windows,
    which are finalized at the watermark, this lets a late row merge two existing sessions.
    """
    store = LeagueStore(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "sessions") / "fetch_sessions"
    table = LayeredTable(folder)
    responses = trigger.read(store, "api_responses").where(
        F.col("league_key").isNotNull()
    )
    attempts = deduplicate_responses(
        responses.select("response_id", "fetched_at", "league_key", "status")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(build_activity_spans(batch_df, gap_minutes)) as spans:
            # Skip a replayed batch to avoid double counting. It must still be fully consumed, or
            # its responses would be missing from the stream's deduplication state.
            if table.progress.get("batch") == batch_id:
                spans.count()
                return
            leagues = spans.select("league_key").distinct()
            if table.exists:
                spans = spans.unionByName(table.read_groups(leagues))
            table.replace_groups(
                leagues, merge_into_sessions(spans, gap_minutes), batch=batch_id
            )

    run_stream(attempts, process_batch, table, trigger)
    return table.read().drop("last_response_id")
