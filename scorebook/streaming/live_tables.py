"""Streaming jobs that update league tables directly from API responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.defaults import MAX_WEEK, SEASON_YEARS
from scorebook.operators import extract
from scorebook.operators.league_filter import LeagueFilter
from scorebook.operators.league_split import LeagueSplit, estimate_response_rows
from scorebook.operators.master import LeagueTables, build_master
from scorebook.operators.players import gather_stats, spread_stats
from scorebook.operators.registry import get_registered_leagues
from scorebook.operators.responses import (
    decode_responses,
    get_failed_attempts,
    get_invalid_body_responses,
    is_ok,
    get_invalid_responses,
)
from scorebook.operators.rows import latest_rows
from scorebook.operators.upkeep import upsert_newer_rows
from scorebook.session import cached
from scorebook.sources.folders import resolve_output_folder, staged
from scorebook.sources.schemas import (
    LEAGUE_RESOURCES,
    PLAYER_RESOURCES,
    PLAYER_WEEK_KEY,
    TEAM_WEEK_KEY,
    WEEKLY_RESOURCES,
)
from scorebook.sources.store import LeagueStore
from scorebook.sources.written import LayeredTable
from scorebook.streaming.runner import TriggerConfig, deduplicate_responses, run_stream

_PULL_RESOURCES = (*LEAGUE_RESOURCES, *PLAYER_RESOURCES)
# Upsert grain: a league-level resource, a weekly scoreboard or roster, or a single player-week.
_RESPONSE_DEDUP_KEY = ["league_key", "resource", "week", "team_key", "player_key"]
_QUARANTINE_KEY = ["league_key", "response_id"]


def stream_roster_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    max_week: int = MAX_WEEK,
) -> DataFrame:
    """Maintain the `team_rosters` table, replacing a team's weekly roster on each newer response.

    The table stores one row per team and week with players nested, so even an empty roster keeps
    its response ID and cannot be overwritten by an older response. The returned DataFrame is
    exploded to one row per player.
    """
    store = LeagueStore(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "roster-ingest")
    table = LayeredTable(output_folder / "team_rosters")
    quarantine = LayeredTable(output_folder / "roster_quarantine")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(decode_responses(batch_df, "roster")) as decoded_df:
            quarantine.upsert(get_invalid_responses(decoded_df), _QUARANTINE_KEY)
            upsert_newer_rows(
                table,
                extract.get_latest_rosters(decoded_df, max_week),
                TEAM_WEEK_KEY,
                "response_id",
            )

    responses = trigger.read(store, "api_responses").where("resource = 'roster'")
    run_stream(store.spread_for_parsing(responses), process_batch, table, trigger)
    return extract.explode_roster_players(table.read())


def stream_live_scoreboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the `scoreboard` table with the latest score and leader of each matchup."""
    store = LeagueStore(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "scoreboard") / "scoreboard"
    table = LayeredTable(folder)
    league_week_key = ["league_key", "week"]
    responses = store.spread_for_parsing(trigger.read(store, "api_responses"))
    polls = (
        decode_responses(responses, "scoreboard")
        .where(is_ok() & extract.scoreboard_error().isNull())
        .select(*league_week_key, "response_id", "fetched_at", "scoreboard")
    )
    latest_scoreboards = (
        deduplicate_responses(polls)
        .groupBy(league_week_key)
        .agg(
            F.count("*").alias("polls"),
            F.max_by("fetched_at", "response_id").alias("as_of"),
            F.max_by("scoreboard", "response_id").alias("scoreboard"),
        )
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        matchups = extract.matchups(batch_df, keep=["polls", "as_of"]).selectExpr(
            *league_week_key,
            "matchup_pos",
            "team_1_key",
            "team_1_act",
            "team_2_key",
            "team_2_act",
            """CASE WHEN team_1_act > team_2_act THEN team_1_key
                    WHEN team_2_act > team_1_act THEN team_2_key END AS leader_key""",
            "polls",
            "as_of",
        )
        with cached(matchups):
            table.upsert(matchups, league_week_key)

    run_stream(latest_scoreboards, process_batch, table, trigger)
    return table.read()


def compact_responses(decoded_df: DataFrame, max_week: int = MAX_WEEK) -> DataFrame:
    """Deduplicate decoded responses, keeping the latest valid one per `_RESPONSE_DEDUP_KEY`.

    The result has the structure of decoded responses and extracts to the same tables. Its size
    depends on the size of a league, not on how often the league was fetched.
    """
    resource = F.col("resource")
    non_player_responses = decoded_df.where(is_ok() & (resource != "players")).select(
        "league_key",
        "resource",
        F.when(resource.isin(WEEKLY_RESOURCES), F.col("week")).alias("week"),
        F.when(resource == "roster", F.col("team_key")).alias("team_key"),
        "response_id",
        "fetched_at",
        *(name for name in _PULL_RESOURCES if name != "players"),
    )
    player_responses = extract.get_latest_players(decoded_df, max_week).selectExpr(
        *PLAYER_WEEK_KEY,
        "'players' AS resource",
        "response_id",
        "fetched_at",
        "array(struct(player_key, name, player_points, player_stats)) AS players",
    )
    return (
        latest_rows(non_player_responses, _RESPONSE_DEDUP_KEY[:-1], "response_id")
        .unionByName(player_responses, allowMissingColumns=True)
        .withColumn("verdict", F.lit("ok"))
    )


def stream_master_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    max_week: int = MAX_WEEK,
    season_years: Mapping[str, str] = SEASON_YEARS,
) -> DataFrame:
    """Maintain the `master` table for registered leagues, rebuilding those affected by each batch.

    Each response is parsed once, on arrival, and upserted into the `answers` table. Affected
    leagues are rebuilt from that table, so old XML is never reparsed. The `quarantine` table
    receives all bad requests and failed attempts, plus invalid bodies from registered leagues.
    """
    store = LeagueStore(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "master-refresh")
    response_table = LayeredTable(output_folder / "answers")
    master = LayeredTable(output_folder / "master", rebalance=False)
    quarantine = LayeredTable(output_folder / "quarantine")
    league_filter = LeagueFilter(get_registered_leagues(store.registry))

    def refresh_master(new_responses: DataFrame) -> None:
        upsert_newer_rows(
            response_table, new_responses, _RESPONSE_DEDUP_KEY, "response_id"
        )
        affected_leagues = new_responses.select("league_key").distinct()
        latest_responses = response_table.read_groups(affected_leagues)
        split = LeagueSplit.measure(estimate_response_rows(latest_responses))
        tables = LeagueTables.from_responses(latest_responses, max_week, split)
        master.replace_groups(
            affected_leagues, spread_stats(build_master(tables, season_years))
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        filtered_df = store.spread_for_parsing(league_filter.early(batch_df))
        with staged(decode_responses(filtered_df, *_PULL_RESOURCES)) as decoded_df:
            invalid_df = league_filter.late(get_invalid_body_responses(decoded_df))
            quarantine.upsert(
                get_failed_attempts(batch_df).unionByName(invalid_df), _QUARANTINE_KEY
            )
            partitioned_df = LeagueSplit.measure(
                estimate_response_rows(decoded_df)
            ).gather(decoded_df)
            with staged(
                league_filter.late(compact_responses(partitioned_df, max_week))
            ) as new_responses:
                refresh_master(new_responses)

    run_stream(trigger.read(store, "api_responses"), process_batch, master, trigger)
    return gather_stats(master.read())
