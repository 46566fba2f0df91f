"""End-to-end pipeline from saved responses to extracted tables, master table, export and report."""

import logging
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.defaults import MAX_WEEK, SEASON_YEARS
from scorebook.functions.numbers import or_zero, total
from scorebook.operators import extract
from scorebook.operators.draft import build_draft_slot_points, sort_by_draft_order
from scorebook.operators.league_filter import LeagueFilter
from scorebook.operators.league_split import LeagueSplit, estimate_response_rows
from scorebook.operators.master import (
    LeagueTables,
    build_master,
    build_selected_player_table,
)
from scorebook.operators.players import gather_stats, spread_stats
from scorebook.operators.registry import get_registered_leagues
from scorebook.operators.responses import (
    decode_responses,
    get_failed_attempts,
    get_invalid_body_responses,
    is_ok,
)
from scorebook.operators.rows import union_by_name
from scorebook.session import run_concurrently
from scorebook.sources.deliveries import FileChangeTracker, IngestionLog
from scorebook.sources.folders import Location, materialize, resolve_output_folder
from scorebook.sources.league_files import LeagueFiles
from scorebook.sources.schemas import LEAGUE_RESOURCES, PLAYER_RESOURCES
from scorebook.sources.store import LeagueStore
from scorebook.sources.written import LayeredTable, WrittenTable

log = logging.getLogger(__name__)

_MASTER_INPUTS = ("standings", "scores", "rosters", "draft_results")
_LEAGUE_TABLES = ("teams", *_MASTER_INPUTS)
# Resources parsed by each stage. Season descriptors populate no table but are still validated.
_RESOURCES_BY_LOG = {
    "league_responses": (*LEAGUE_RESOURCES, "game"),
    "player_responses": PLAYER_RESOURCES,
}


@dataclass(frozen=True)
class _RebuildScope:
    """The `leagues` to build and the `touched` leagues to overwrite (None for a full refresh)."""

    leagues: LeagueFilter
    touched: DataFrame | None = None

    def rows_of(self, table: LayeredTable) -> DataFrame:
        return table.read() if self.touched is None else table.read_groups(self.touched)


class SeasonPull:
    """Incremental pipeline that writes each stage to a table of the same name under `out`.

    Each response file is read by the first run that discovers it and stored in decoded form. Each
    table checkpoints its parameters and the last delivery (batch of input files) it processed. Its
    stage then rebuilds only the leagues with valid responses since that checkpoint, so any stage
    can be run independently, resumed after an interruption or scheduled weekly.

    With `registered_only`, the pull covers the leagues that the registry resolves to for `years`
    (default all). Otherwise it covers every league that has responses. The `quarantine` table
    receives all bad requests and failed attempts, plus invalid bodies from the covered leagues.
    """

    def __init__(
        self,
        store: LeagueStore,
        out: Location,
        max_week: int = MAX_WEEK,
        registered_only: bool = False,
        years: Sequence[int] | None = None,
        season_years: Mapping[str, str] = SEASON_YEARS,
    ):
        self._out = out
        self._max_week = max_week
        self._season_years = dict(season_years)
        leagues = (
            get_registered_leagues(store.registry, years) if registered_only else None
        )
        self.deliveries = FileChangeTracker(store, out / "deliveries", leagues)
        self.leagues = self.deliveries.covered
        self._logs = {
            name: IngestionLog(out / name, self.deliveries)
            for name in _RESOURCES_BY_LOG
        }
        self._quarantine = IngestionLog(out / "quarantine", self.deliveries)
        self._scopes: dict[tuple, _RebuildScope | None] = {}
        self._splits: dict[tuple, LeagueSplit] = {}
        self._attempts_lock = threading.Lock()
        self._scopes_lock = threading.Lock()

    def league_tables(self, *names: str) -> dict[str, LayeredTable]:
        """Run stage 1: write the league tables in `names`.

        Defaults to `teams`, `standings`, `scores`, `rosters` and `draft_results`.
        """

        def build_table(name: str, scope: _RebuildScope) -> DataFrame:
            decoded, _ = self._decoded("league_responses", scope)
            return scope.leagues.late(
                extract.league_tables(decoded, self._max_week)[name]()
            )

        def write_table(name: str) -> LayeredTable:
            return self._stage(name, ["league_responses"], partial(build_table, name))

        names = names or _LEAGUE_TABLES
        write_actions = (partial(write_table, name) for name in names)
        return dict(
            zip(names, self._after_decoding("league_responses", *write_actions))
        )

    def players(
        self, teams: extract.Selection = None, players: extract.Selection = None
    ) -> LayeredTable:
        """Run stage 2: write weekly player points with one column per stat.

        See `build_selected_player_table` for how `teams` and `players` select the rows.
        """

        def build_players(scope: _RebuildScope) -> DataFrame:
            decoded, split = self._decoded("player_responses", scope)

            def load_rosters() -> DataFrame:
                return split.deal(scope.rows_of(LayeredTable(self._out / "rosters")))

            selected_players = build_selected_player_table(
                decoded, load_rosters, self._max_week, teams, players
            )
            return spread_stats(scope.leagues.late(selected_players))

        needs_rosters = not extract.has_selection(players)
        upstream_actions = (
            [partial(self.league_tables, "rosters")] if needs_rosters else []
        )
        self._together(
            partial(self._after_decoding, "player_responses"), *upstream_actions
        )
        log_names = list(_RESOURCES_BY_LOG) if needs_rosters else ["player_responses"]
        # A DataFrame selection cannot be compared with the previous run's, so force a full refresh.
        has_df_selection = any(
            isinstance(selection, DataFrame) for selection in (teams, players)
        )
        selection_key = uuid.uuid4().hex if has_df_selection else repr((teams, players))
        return self._stage("players", log_names, build_players, chosen=selection_key)

    def all_tables(self) -> dict[str, WrittenTable]:
        """Run both stages, then write `master`, the `master_csv` export and `draft_slots` report.

        The export has one file per league and, like the tables, is rewritten only for changed
        leagues. The report, stored in `points_by_draft_slot`, is globally sorted and so must be
        rewritten in full.
        """
        decode_players = partial(self._after_decoding, "player_responses")
        tables, _ = self._together(self.league_tables, decode_players)
        players = self.players()

        def build_wide_master(scope: _RebuildScope) -> DataFrame:
            inputs = {name: scope.rows_of(tables[name]) for name in _MASTER_INPUTS}
            inputs["players"] = gather_stats(scope.rows_of(players))
            source_tables = LeagueTables.from_written(**inputs)
            return spread_stats(build_master(source_tables, self._season_years))

        def write_and_export_master() -> WrittenTable:
            master = self._stage(
                "master",
                _RESOURCES_BY_LOG,
                build_wide_master,
                season_years=self._season_years,
            )
            self._export(master)
            return master

        def write_draft_slot_report() -> WrittenTable:
            report = WrittenTable(self._out / "points_by_draft_slot")
            if report.progress.get("made_from") != players.progress:
                slot_points = build_draft_slot_points(
                    tables["draft_results"].read(), players.read()
                )
                report.replace(
                    sort_by_draft_order(slot_points), made_from=players.progress
                )
            return report

        master, report = self._together(
            write_and_export_master, write_draft_slot_report
        )
        return tables | {"players": players, "master": master, "draft_slots": report}

    def new_answers(
        self, delivery: int, log_names: Sequence[str] = tuple(_RESOURCES_BY_LOG)
    ) -> DataFrame:
        """Return the `league_key` and `response_id` of valid responses decoded after `delivery`."""
        valid_dfs = (
            self._logs[name].read_after(delivery).where(is_ok()) for name in log_names
        )
        return union_by_name(df.select("league_key", "response_id") for df in valid_dfs)

    def _decoded(
        self, name: str, scope: _RebuildScope
    ) -> tuple[DataFrame, LeagueSplit]:
        """Return a log's responses in `scope`, partitioned by league, and their `LeagueSplit`.

        The split is cached and shared across stages.
        """
        decoded = scope.leagues.early(self._logs[name].read())
        with self._scopes_lock:
            if (cache_key := (name, scope.leagues)) not in self._splits:
                self._splits[cache_key] = LeagueSplit.measure(
                    estimate_response_rows(decoded)
                )
        return self._splits[cache_key].gather(decoded), self._splits[cache_key]

    def _stage(
        self,
        name: str,
        log_names: Sequence[str],
        build: Callable[[_RebuildScope], DataFrame],
        **stage_settings,
    ) -> LayeredTable:
        """Update a table derived from the given response logs through the latest delivery."""
        table = LayeredTable(self._out / name, rebalance=False)
        settings = {"max_week": self._max_week, **stage_settings}
        settings_match = table.progress.get("settings") == settings
        last_processed = self.deliveries.resume_after(
            table.progress["delivery"] if settings_match else None
        )
        progress = {"settings": settings, "delivery": self.deliveries.latest}
        if not last_processed:
            table.replace(build(_RebuildScope(self.leagues)), **progress)
        elif last_processed < self.deliveries.latest and (
            scope := self._scope_after(last_processed, log_names)
        ):
            table.replace_groups(scope.touched, build(scope), **progress)
        else:
            log.info("%s is up to date", table.folder.path)
        return table

    def _export(self, master: LayeredTable) -> None:
        files = LeagueFiles(self._out / "master_csv", subfolders=False)
        if scope := self._changes_in(master, files.progress.get("made_from")):
            rows = gather_stats(scope.rows_of(master))
            files.export(
                rows,
                scope.touched,
                LeagueSplit.measure(rows),
                made_from=master.progress,
            )

    def _changes_in(
        self, table: LayeredTable, last_progress: dict | None
    ) -> _RebuildScope | None:
        """Return the downstream rebuild scope since `last_progress`, or None if nothing changed.

        Assumes that `table` is derived from both stages.
        """
        if last_progress == table.progress:
            return None
        settings_match = (
            last_progress and last_progress["settings"] == table.progress["settings"]
        )
        last_processed = self.deliveries.resume_after(
            last_progress["delivery"] if settings_match else None
        )
        return (
            self._scope_after(last_processed, _RESOURCES_BY_LOG)
            if last_processed
            else _RebuildScope(self.leagues)
        )

    def _scope_after(
        self, delivery: int, log_names: Sequence[str]
    ) -> _RebuildScope | None:
        """Return the rebuild scope for changes after `delivery`, or None if nothing changed.

        The result is cached and shared by concurrent stages.
        """
        with self._scopes_lock:
            if (cache_key := (delivery, *log_names)) not in self._scopes:
                new_responses = self.new_answers(delivery, log_names)
                leagues = self.deliveries.leagues_to_rebuild(new_responses, delivery)
                changed_leagues = materialize(leagues, "touched")
                league_filter = LeagueFilter(
                    changed_leagues.where("covered").drop("covered")
                )
                scope = (
                    None
                    if changed_leagues.isEmpty()
                    else _RebuildScope(league_filter, changed_leagues.drop("covered"))
                )
                self._scopes[cache_key] = scope
            return self._scopes[cache_key]

    def _after_decoding(self, name: str, *actions: Callable) -> list:
        """Decode a log's new responses, then run `actions` and quarantine invalid responses."""
        decoded_log = self._logs[name]

        def decode_new_responses(delivery: int) -> DataFrame:
            responses = self.deliveries.covered_responses_after(delivery)
            return decode_responses(responses, *_RESOURCES_BY_LOG[name])

        def load_failed_attempts(delivery: int) -> DataFrame:
            return get_failed_attempts(self.deliveries.responses_after(delivery))

        def load_invalid_bodies(delivery: int) -> DataFrame:
            return self.leagues.late(
                get_invalid_body_responses(decoded_log.read_after(delivery))
            )

        def quarantine_failed_attempts() -> None:
            with self._attempts_lock:
                self._set_aside("attempts", load_failed_attempts)

        self._together(
            partial(decoded_log.catch_up, decode_new_responses),
            quarantine_failed_attempts,
        )
        return self._together(
            partial(self._set_aside, name, load_invalid_bodies), *actions
        )[1:]

    def _set_aside(
        self, feed: str, load_invalid_rows: Callable[[int], DataFrame]
    ) -> None:
        def load_unquarantined_rows(delivery: int) -> DataFrame:
            invalid_rows = load_invalid_rows(delivery)
            if not delivery:
                return invalid_rows
            quarantined_ids = self._quarantine.read().select(
                "response_id", F.lit(True).alias("seen")
            )
            # An anti join would be pushed below the deduplication and shuffle all the duplicates.
            return (
                invalid_rows.join(quarantined_ids, "response_id", "left")
                .where("seen IS NULL")
                .drop("seen")
            )

        self._quarantine.catch_up(load_unquarantined_rows, feed)

    def _together(self, *actions: Callable) -> list:
        return run_concurrently(self._out.spark, actions)


def _union_with_table_name(
    tables: Mapping[str, WrittenTable], measure: str
) -> DataFrame:
    """Union the tables, selecting `league_key`, `table_name` and, where present, `measure`."""
    tagged_dfs = (
        table.read().withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    output_columns = {"league_key", "table_name", measure}
    return union_by_name(
        df.select(*output_columns.intersection(df.columns)) for df in tagged_dfs
    )


def league_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_week: int = MAX_WEEK,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Write the five league tables and return the row count and last week per league and table.

    Covers every league with responses or, if `years` is given, the leagues registered for those
    years. Reruns on the same `out_dir` parse only new files and rewrite only the affected leagues.
    """
    store = LeagueStore(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "league-tables")
    pull = SeasonPull(
        store, out, max_week, registered_only=years is not None, years=years
    )
    requested_leagues = IngestionLog(out / "requested_leagues", pull.deliveries)

    def load_leagues_after(delivery: int) -> DataFrame:
        return (
            pull.deliveries.responses_after(delivery)
            .select("league_key")
            .dropna()
            .distinct()
        )

    update_requested_leagues = partial(requested_leagues.catch_up, load_leagues_after)
    tables, _ = run_concurrently(spark, [pull.league_tables, update_requested_leagues])
    table_metrics = (
        _union_with_table_name(tables, "week")
        .groupBy("league_key", "table_name")
        .agg(F.count("*").alias("row_count"), F.max("week").alias("last_week"))
    )
    return (
        pull.leagues.late(pull.leagues.early(requested_leagues.read()).distinct())
        .withColumn("table_name", F.explode(F.lit(list(tables))))
        .join(table_metrics, ["league_key", "table_name"], "left")
        .withColumn("row_count", or_zero("row_count"))
    )


def player_stats_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_week: int = MAX_WEEK,
    years: Sequence[int] | None = None,
    teams: extract.Selection = None,
    players: extract.Selection = None,
) -> DataFrame:
    """Write the player table, reusing the stage 1 rosters if they already exist in `out_dir`.

    Covers every player ever rostered by default. Use `years` to filter to those years' registered
    leagues, and `teams` (players ever on those teams) or `players` to filter the players. Both
    accept a list of keys or a DataFrame of keys by league.
    """
    store = LeagueStore(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "player-stats")
    pull = SeasonPull(
        store, out, max_week, registered_only=years is not None, years=years
    )
    return pull.players(teams, players).read()


def season_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    max_week: int = MAX_WEEK,
    season_years: Mapping[str, str] = SEASON_YEARS,
) -> DataFrame:
    """Build the master table, CSV export and report from the registered leagues' saved responses.

    Reruns on the same `out_dir` parse only new files and rebuild only the affected leagues.
    """
    out = resolve_output_folder(spark, out_dir, "season")
    store = LeagueStore(spark, data_dir)
    pull = SeasonPull(
        store,
        out,
        max_week,
        registered_only=True,
        years=years,
        season_years=season_years,
    )
    return gather_stats(pull.all_tables()["master"].read())


def weekly_rerun(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    response_dir: str | None = None,
    years: Sequence[int] | None = None,
    max_week: int = MAX_WEEK,
    season_years: Mapping[str, str] = SEASON_YEARS,
) -> DataFrame:
    """Incrementally update the output of `season_end_to_end` and return the `runs` audit table.

    Reads new response files from `response_dir`, which defaults to the table in `data_dir`. Each
    `run` that finds new files appends to `runs` one row per table for every league with
    `new_responses`, recording the `row_count` and total `points` after the update.
    """
    store = LeagueStore(spark, data_dir, response_dir)
    out = resolve_output_folder(spark, out_dir, "season")
    pull = SeasonPull(
        store,
        out,
        max_week,
        registered_only=True,
        years=years,
        season_years=season_years,
    )
    tables = pull.all_tables()
    run_log = IngestionLog(out / "runs", pull.deliveries)

    def build_run_summary(delivery: int) -> DataFrame:
        response_counts = (
            pull.new_answers(delivery).distinct().groupBy("league_key").count()
        )
        rebuilt_leagues = materialize(pull.leagues.late(response_counts), "rebuilt")
        rows = LeagueFilter(rebuilt_leagues.drop("count")).early(
            _union_with_table_name(tables, "points")
        )
        table_metrics = rows.groupBy("league_key", "table_name").agg(
            F.count("*").alias("rows"), total("points").alias("points")
        )
        has_points = ~F.col("table_name").isin(*_LEAGUE_TABLES)
        return (
            rebuilt_leagues.withColumn("table_name", F.explode(F.lit(list(tables))))
            .join(table_metrics, ["league_key", "table_name"], "left")
            .select(
                F.lit(pull.deliveries.latest).alias("run"),
                "league_key",
                "table_name",
                F.col("count").alias("new_responses"),
                or_zero("rows").alias("row_count"),
                F.when(has_points, or_zero("points")).alias("points"),
            )
        )

    run_log.catch_up(build_run_summary)
    return run_log.read()
