"""Parquet output tables with atomic commits, so an interrupted job never leaves a partial table.

Data is always written to a new folder. A versioned manifest in `_versions` then records the
table's folders and the writing job's progress. Readers use the latest manifest, so they see either
the old or the new version, and data and progress always stay consistent.
"""

import json
import logging
import threading
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.functions.keys import game_id
from scorebook.operators.league_split import LeagueSplit
from scorebook.operators.rows import union_by_name, fits_broadcast
from scorebook.sources.folders import Location, OwnFolder

log = logging.getLogger(__name__)

MAX_LAYERS = 12

_WHOLE_TABLE = "all"
_NOTES_PER_FOLDER = 1000
_NUM_SEASON_BUCKETS = 64
_LEAGUES_IN_A_FILTER = 1000


class WrittenTable:
    """A versioned table of named parts in one folder. Supports one writing job at a time."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._versions = folder / "_versions"
        self._lock = threading.Lock()
        self._made: dict[str, OwnFolder] = {}
        self._superseded: set[str] = set()
        self._note = _read_latest_manifest(self._versions)

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._note["version"] > 0

    @property
    def progress(self) -> dict[str, Any]:
        """The input progress metadata recorded by committed writes."""
        return self._note["progress"]

    @property
    def parts(self) -> dict[str, str]:
        """A mapping from each part name to its current path."""
        return {
            part: (self.folder / path).path
            for part, path in self._note["parts"].items()
        }

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._load(self.parts.values(), self._schema())

    def replace(self, df: DataFrame, **progress: Any) -> "WrittenTable":
        """Overwrite the whole table with `df`."""
        self._commit(df, {_WHOLE_TABLE: self._write(df)}, self._note["parts"], progress)
        return self

    def create_like(self, df: DataFrame) -> None:
        """Create an empty table with the schema of `df`, without evaluating `df`."""
        self._commit(df, {}, [], {})

    def replace_part(self, part: str, df: DataFrame, **progress: Any) -> None:
        """Overwrite one part with `df`, leaving the other parts' files untouched."""
        label = "".join(char for char in part if char.isascii() and char.isalnum())[:32]
        self._commit(df, {part: self._write(df, f"rows-{label}")}, [], progress)

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no finished table in {self.folder.path}")
        return StructType.fromJson(self._note["schema"])

    def _load(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(*paths)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _new_folder(self, prefix: str) -> OwnFolder:
        target = self.folder.new_folder(prefix)
        self._made[target.name] = target
        log.info("writing %s", target.path)
        return target

    def _write(self, df: DataFrame, prefix: str = "rows") -> str:
        target = self._new_folder(prefix)
        self._save(df, target.path)
        return target.name

    def _commit(
        self,
        df: DataFrame,
        added: dict[str, str],
        removed: Iterable[str],
        progress: dict,
    ) -> None:
        with self._lock:
            removed = set(removed)
            retained = {
                part: path
                for part, path in self._note["parts"].items()
                if part not in removed
            }
            manifest = {
                "version": self._note["version"] + 1,
                "schema": df.schema.jsonValue(),
                "parts": retained | added,
                "progress": self.progress | progress,
            }
            shard, offset = divmod(manifest["version"], _NOTES_PER_FOLDER)
            (self._versions / f"{shard:09d}").publish_text(
                f"{offset:03d}.json", json.dumps(manifest)
            )
            log.info("%s is now at version %d", self.folder.path, manifest["version"])
            # Retain superseded folders for one version for readers, then delete those this run created.
            for name in self._superseded & self._made.keys():
                self._made.pop(name).remove()
            self._superseded = set(_get_manifest_folders(self._note)) - set(
                _get_manifest_folders(manifest)
            )
            self._note = manifest


class LayeredTable(WrittenTable):
    """A merge-on-read table of league data in which an update writes only the affected rows.

    Each update adds a layer with its rows and tombstones for the groups they replace in older
    layers. Above `MAX_LAYERS`, the newest layers are compacted, stopping at the first layer larger
    than their combined size. A row is therefore rewritten only as often as the table doubles. Each
    layer is partitioned by season bucket and sorted by league, so group lookups scan little data.

    `rebalance` can be disabled for data coming directly from a shuffle, which already produces
    well-sized files.
    """

    def __init__(self, folder: Location, rebalance: bool = True):
        super().__init__(folder)
        self._rebalance = rebalance

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._current(self.parts.values())

    def read_columns(self, *columns: Column | str) -> DataFrame:
        """Read `columns`, projecting before any shuffle. They must include the group key."""
        return self._current(self.parts.values(), columns)

    def read_groups(self, groups: DataFrame) -> DataFrame:
        """Read the rows that match a row of `groups` on all its columns, such as `league_key`."""
        leagues = groups.select("league_key", _season_bucket()).distinct()
        filter_rows = leagues.take(_LEAGUES_IN_A_FILTER + 1)
        pushdown_filter = F.lit(True)
        if len(filter_rows) > _LEAGUES_IN_A_FILTER:
            filter_rows = leagues.select("_season").distinct().collect()
        elif None not in (league_keys := [row.league_key for row in filter_rows]):
            pushdown_filter = F.col("league_key").isin(league_keys)
        season_suffixes = tuple({f"/_season={row['_season']}" for row in filter_rows})
        pruned_df = self._current(
            path for path in self.parts.values() if path.endswith(season_suffixes)
        )
        return _null_safe_filter_join(
            pruned_df.where(pushdown_filter),
            groups.distinct(),
            groups.columns,
            "left_semi",
        )

    def replace(self, df: DataFrame, **progress: Any) -> "LayeredTable":
        """Overwrite the whole table with `df`."""
        self._commit(
            df, self._write_layer(df), self.parts, progress | {"group_key": None}
        )
        return self

    def replace_groups(self, groups: DataFrame, df: DataFrame, **progress: Any) -> None:
        """Replace the rows matching `groups` with `df`, whose rows must all belong to `groups`.

        Groups with no rows in `df` are deleted. All updates to a table must use the same columns.
        """
        if not self.parts:
            self.replace(df, **progress)
            return
        key_matches = self.progress["group_key"] in (None, groups.columns)
        if not key_matches or set(df.columns) != set(self._schema().names):
            raise ValueError(
                f"{self.folder.path} has other columns, or is updated by others"
            )
        layer_parts = self._write_layer(df, groups)
        self._commit(df, layer_parts, [], progress | {"group_key": groups.columns})
        if len(_get_manifest_folders(self._note)) > MAX_LAYERS:
            self._merge_newest_layers()

    def upsert(self, df: DataFrame, key_cols: list[str], **progress: Any) -> None:
        """Upsert `df`, replacing existing rows that match on `key_cols`."""
        self.replace_groups(df.select(key_cols), df, **progress)

    def _stored(self, paths: Iterable[str], kind: str) -> DataFrame:
        matching_paths = (
            path for path in paths if path.rsplit("/", 2)[1] == f"_kind={kind}"
        )
        return self._load(matching_paths, self._schema().add("_layer", "long"))

    def _current(
        self, paths: Iterable[str], columns: Sequence[Column | str] = ()
    ) -> DataFrame:
        paths = list(paths)
        key_cols = self.progress.get("group_key")
        df = self._stored(paths, "rows")
        if columns:
            df = df.select(*columns, "_layer")
        if key_cols:
            tombstones = self._stored(paths, "replaced").select(*key_cols, "_layer")
            df = _drop_superseded_rows(df, tombstones, key_cols)
        return df.drop("_layer")

    def _write_layer(
        self, df: DataFrame, groups: DataFrame | None = None
    ) -> dict[str, str]:
        layer_df = df.withColumn("_kind", F.lit("rows"))
        if groups is not None:
            tombstones = groups.distinct().withColumn("_kind", F.lit("replaced"))
            layer_df = layer_df.unionByName(tombstones, allowMissingColumns=True)
        layer_id = F.lit(self._note["version"] + 1).cast("long").alias("_layer")
        folder = self._write(layer_df.select("*", layer_id, _season_bucket()))
        kind_dirs = (
            name for name in (self.folder / folder).names() if name.startswith("_kind=")
        )
        paths = [
            f"{folder}/{kind_dir}/{season_dir}"
            for kind_dir in kind_dirs
            for season_dir in (self.folder / folder / kind_dir).names()
        ]
        return dict(zip(paths, paths))

    def _save(self, df: DataFrame, path: str) -> None:
        balanced_df = df.hint("rebalance", "league_key") if self._rebalance else df
        sorted_df = balanced_df.sortWithinPartitions("_kind", "_season", "league_key")
        sorted_df.write.partitionBy("_kind", "_season").parquet(path)

    def _merge_newest_layers(self) -> None:
        *older_layers, previous_layer, latest_layer = _get_manifest_folders(self._note)
        merge_sizes = {
            name: (self.folder / name).size() for name in (previous_layer, latest_layer)
        }
        while older_layers and (size := (self.folder / older_layers[-1]).size()) <= sum(
            merge_sizes.values()
        ):
            merge_sizes[older_layers.pop()] = size
        parts = {
            part: path
            for part, path in self.parts.items()
            if part.split("/")[0] in merge_sizes
        }
        df = self._current(parts.values())
        groups = self._stored(parts.values(), "replaced").select(
            self.progress["group_key"]
        )
        self._commit(
            df, self._write_layer(df, groups if older_layers else None), parts, {}
        )


def open_table(folder: Location) -> WrittenTable:
    """Open the table in `folder` as a `WrittenTable` or `LayeredTable`, based on its manifest."""
    table = WrittenTable(folder)
    return LayeredTable(folder) if "group_key" in table.progress else table


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of the Parquet output table in `folder`."""
    return open_table(Location(spark, folder)).read()


def _read_latest_manifest(versions_dir: Location) -> dict:
    """Read the latest manifest. Sharding into numbered folders keeps directory listings small."""
    for shard_dir in (versions_dir / name for name in reversed(versions_dir.names())):
        if manifest_files := [
            name for name in shard_dir.names() if name.endswith(".json")
        ]:
            return json.loads((shard_dir / manifest_files[-1]).read_text())
    return {"version": 0, "schema": None, "parts": {}, "progress": {}}


def _get_manifest_folders(manifest: dict) -> list[str]:
    """Return the data folders referenced by a manifest, oldest first."""
    return list(
        dict.fromkeys(path.split("/")[0] for path in manifest["parts"].values())
    )


def _season_bucket() -> Column:
    return F.pmod(F.xxhash64(game_id()), F.lit(_NUM_SEASON_BUCKETS)).alias("_season")


def _drop_superseded_rows(
    df: DataFrame, tombstones: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Drop rows whose key has a tombstone in a later layer.

    Keys finer than league level compress so well that Spark would broadcast tens of millions of
    them. Their size is checked first, and large sets are applied with a window instead of a join.
    """
    if key_cols == ["league_key"] or fits_broadcast(tombstones):
        return _null_safe_filter_join(
            df,
            tombstones,
            key_cols,
            "left_anti",
            F.expr("groups._layer > stored._layer"),
        )
    combined_df = union_by_name(
        [df, tombstones.withColumnRenamed("_layer", "_replaced")]
    )
    latest_tombstone = F.max("_replaced").over(Window.partitionBy(*key_cols))
    marked_df = (
        LeagueSplit.measure(combined_df)
        .gather(combined_df)
        .withColumn("_replaced", latest_tombstone)
    )
    return marked_df.where("_layer >= coalesce(_replaced, 0)").drop("_replaced")


def _null_safe_filter_join(
    df: DataFrame, groups: DataFrame, key_cols: list[str], how: str, *conditions: Column
) -> DataFrame:
    """Semi or anti join on `key_cols` using null-safe equality."""
    key_conditions = [
        F.col(f"stored.{name}").eqNullSafe(F.col(f"groups.{name}")) for name in key_cols
    ]
    return df.alias("stored").join(
        groups.alias("groups"), [*key_conditions, *conditions], how
    )
