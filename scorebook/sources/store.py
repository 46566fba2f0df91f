"""Readers for the input tables: the league registry, API responses and historical pulls."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.stat_lists import pack_stats, unpack_stats
from scorebook.operators.league_filter import LeagueFilter
from scorebook.operators.league_split import LeagueSplit
from scorebook.operators.rows import latest_rows
from scorebook.session import create_isolated_session
from scorebook.sources.buckets import BucketedTable
from scorebook.sources.casts import cast_measures, cast_stats
from scorebook.sources.folders import Location
from scorebook.sources.schemas import STORED_KEYS, TABLE_SCHEMAS
from scorebook.sources.written import WrittenTable

# Below this many stored bytes per core, a scan has too few row groups to keep every core busy.
BYTES_TO_FILL_A_CORE = 4 << 20

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_WEEKLY_COLUMNS = ("points", "bye_week", "week", "_values")


@dataclass(frozen=True, eq=False)
class LeagueStore:
    """Lazy access to the Parquet tables at `<data_dir>/<name>.parquet`.

    Each is a file, a directory of files, or a table written by the compaction job. API responses
    can be read from a separate `response_dir` instead.

    Stored tables are append-only: every pull of a league appends its rows again. `table` returns
    the raw rows. The per-table properties return analysis-ready data: the latest row per key, with
    numeric and boolean columns cast.
    """

    spark: SparkSession
    data_dir: str
    response_dir: str | None = None
    condition: Column = field(default_factory=lambda: F.lit(True))
    leagues: LeagueFilter = field(default_factory=LeagueFilter)
    split: LeagueSplit | None = None
    split_tables: tuple[str, ...] = ()

    def where(self, condition: Column) -> "LeagueStore":
        """Return a copy of the store that filters every table by `condition`."""
        return replace(self, condition=self.condition & condition)

    def only_leagues(self, leagues: DataFrame) -> "LeagueStore":
        """Return a copy of the store with snapshots filtered to the given distinct league keys."""
        return replace(self, leagues=LeagueFilter(leagues))

    def by_league(
        self, *names: str, extra_dfs: Sequence[DataFrame] = ()
    ) -> "LeagueStore":
        """Return a copy of the store that co-partitions these tables' current rows by league.

        Each table is shuffled once, before deduplication. Runs a job to size the `split` for the
        tables and `extra_dfs`, unless the tables share a bucket count and `extra_dfs` is empty.
        """
        bucket_counts = set(map(self.buckets, names))
        if len(bucket_counts) == 1 and None not in bucket_counts and not extra_dfs:
            split = LeagueSplit(bucket_counts.pop())
        else:
            raw_dfs = (self.leagues.early(self.table(name)) for name in names)
            split = LeagueSplit.measure(*raw_dfs, *extra_dfs, sized_scans=True)
        return replace(self, split=split, split_tables=names)

    def buckets(self, name: str) -> int | None:
        """Return the bucket count of a compacted (deduplicated) table, or None if not compacted."""
        return BucketedTable(self._location(name)).buckets

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(Location(self.spark, path).size() for path in self._paths(name))

    def table(self, name: str) -> DataFrame:
        """Read a table's raw rows, including duplicates and superseded pulls."""
        if self.buckets(name):
            return BucketedTable(self._location(name)).read().where(self.condition)
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        return reader.parquet(*self._paths(name)).where(self.condition)

    def scan(self, name: str) -> DataFrame:
        """Read a table's raw rows with the scan parallelism specified by `split`.

        Spark splits files by size, and the default 128 MB holds tens of millions of these rows. A
        scan uses the config of the session that created it, so the caller's config is unchanged.
        """
        df = self.table(name)
        if name not in self.split_tables or self.buckets(name):
            return df
        scan_partitions = self.split.scans[self.split_tables.index(name)]
        min_partitions = self.spark.conf.get(_MIN_PARTITIONS_CONF, None)
        if scan_partitions <= int(
            min_partitions or self.spark.sparkContext.defaultParallelism
        ):
            return df
        scan_conf = {
            _MIN_PARTITIONS_CONF: str(scan_partitions),
            _OPEN_COST_CONF: "256k",
        }
        scan_df = replace(
            self, spark=create_isolated_session(self.spark, scan_conf)
        ).table(name)
        # A union inherits its left side's session, which keeps the result in the caller's session.
        return df.limit(0).unionByName(scan_df)

    def files(self, name: str) -> DataFrame:
        """List each file's path, size and modification time without reading its contents."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        metadata_cols = (
            f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time")
        )
        return reader.load(self._paths(name)).select(*metadata_cols)

    def stream(self, name: str, **source_options: str) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        # The file source accepts a single file only as a glob; the braces match exactly this name.
        pattern = self._location(name).beside("{{{}}}").path
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            **source_options
        )
        return reader.parquet(pattern).where(self.condition)

    def current(self, name: str) -> DataFrame:
        """Return the latest row per key by `pull_id`, without casting any values."""
        return self._newest(self.scan(name), name)

    def snapshot(self, name: str) -> DataFrame:
        """Return the `current` rows with numeric and boolean columns cast."""
        key_cols = STORED_KEYS[name]
        # Keys are never null. An explicit filter stops joins from inferring different null checks
        # for each use of the table, which would prevent Spark from reusing the shuffle exchange.
        df = self.scan(name).where(
            " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
        )
        # Cast first so deduplication can use hash aggregation; string measures would force a sort.
        latest_df = self._newest(cast_measures(self.leagues.early(df), name), name)
        return cast_stats(self.leagues.late(latest_df))

    def spread_for_parsing(self, responses: DataFrame) -> DataFrame:
        """Repartition a small response table across all cores. Large tables are not shuffled."""
        num_cores = self.spark.sparkContext.defaultParallelism
        if self.size("api_responses") >= num_cores * BYTES_TO_FILL_A_CORE:
            return responses
        return responses.repartition(num_cores, "response_id")

    @cached_property
    def responses(self) -> DataFrame:
        """All stored API request attempts."""
        return self.spread_for_parsing(self.table("api_responses"))

    @cached_property
    def registry(self) -> DataFrame:
        """The leagues manually registered by each account."""
        return self.table("league_registry")

    @cached_property
    def teams(self) -> DataFrame:
        """One row per league and team."""
        return self._typed("teams")

    @cached_property
    def standings(self) -> DataFrame:
        """One row per league and team, with its owner and record."""
        return self._typed("standings")

    @cached_property
    def scores(self) -> DataFrame:
        """One row per matchup, with columns for both teams."""
        return self._typed("scores")

    @cached_property
    def rosters(self) -> DataFrame:
        """One row per league, week, team and rostered player."""
        return self._typed("rosters")

    @cached_property
    def draft_results(self) -> DataFrame:
        """One row per league and pick."""
        return self._typed("draft_results")

    @cached_property
    def stat_categories(self) -> DataFrame:
        """One row per league and stat ID, with the league-specific stat name."""
        return self._typed("stat_categories")

    @cached_property
    def player_weeks(self) -> DataFrame:
        """One row per league, week and player, with points and an array of stats."""
        return self._typed("player_weeks")

    def _location(self, name: str) -> Location:
        if name == "api_responses" and self.response_dir:
            return Location(self.spark, self.response_dir)
        return Location(self.spark, self.data_dir) / f"{name}.parquet"

    def _paths(self, name: str) -> list[str]:
        location = self._location(name)
        return list(WrittenTable(location).parts.values()) or [location.path]

    def _newest(self, df: DataFrame, name: str) -> DataFrame:
        num_buckets = self.buckets(name)
        key_cols = STORED_KEYS[name]
        if name not in self.split_tables:
            return df if num_buckets else latest_rows(df, key_cols, "pull_id")
        if num_buckets:
            return df if num_buckets == self.split.partitions else self.split.deal(df)
        # Sort by week last: a player's name, positions and stat IDs rarely change between weeks.
        sort_cols = sorted(key_cols, key=lambda column: column == "week")
        # Group the columns that change weekly so the rest compress as one long repeated sequence.
        packed_df = pack_stats(df)
        weekly_cols = [
            column for column in _WEEKLY_COLUMNS if column in packed_df.columns
        ]
        stable_cols = [
            column for column in packed_df.columns if column not in weekly_cols
        ]
        latest_df = self.split.latest_rows(
            packed_df.select(*stable_cols, *weekly_cols), sort_cols, "pull_id"
        )
        return unpack_stats(latest_df).select(df.columns)

    def _typed(self, name: str) -> DataFrame:
        return self.snapshot(name).drop("pull_id", "pulled_at")
