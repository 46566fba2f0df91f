"""Change detection for a pull's input, based on its file listing without opening any files."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.league_filter import LeagueFilter
from scorebook.operators.rows import union_by_name
from scorebook.sources.folders import Location, staged
from scorebook.sources.store import LeagueStore
from scorebook.sources.written import WrittenTable

_LEDGER_COLUMNS = ["file_path", "file_size", "file_modification_time", "league_key"]


class FileChangeTracker:
    """Tracks changes to the response files of `store` and to the `leagues` in scope.

    The constructor compares both with a ledger in `folder` and records any differences as the next
    delivery, a numbered batch of changes. Each table checkpoints the last delivery it processed and
    then receives only later ones, so each file is applied exactly once across job restarts.

    Input is expected to be append-only. If a file is modified or deleted, all input is reprocessed
    and earlier deliveries are invalidated. Pass None for `leagues` to include all leagues.
    """

    def __init__(
        self, store: LeagueStore, folder: Location, leagues: DataFrame | None = None
    ):
        self._store = store
        self._covers_all = leagues is None
        self._ledger = WrittenTable(folder)
        files = store.files("api_responses").withColumn(
            "league_key", F.lit(None).cast("string")
        )
        current_df = union_by_name([files] if leagues is None else [files, leagues])
        current_df = current_df.select(
            F.struct(*_LEDGER_COLUMNS).alias("entry"), F.lit(True).alias("present")
        )
        delivery_id = self._ledger.progress.get("latest", 0) + 1
        is_comparable = self._ledger.progress.get("covers_all") == self._covers_all
        if not (is_comparable and self._note_changes(current_df, delivery_id)):
            entries = current_df.withColumn("delivery", F.lit(delivery_id))
            self._ledger.replace(
                entries,
                first=delivery_id,
                latest=delivery_id,
                covers_all=leagues is None,
            )
        self.first, self.latest = (
            self._ledger.progress["first"],
            self._ledger.progress["latest"],
        )

    @cached_property
    def covered(self) -> LeagueFilter:
        """A filter for the leagues in scope."""
        return LeagueFilter(None if self._covers_all else self._leagues("present"))

    def resume_after(self, checkpoint: int | None) -> int:
        """Return a table's `checkpoint` if it is still valid, or 0 if a full reload is needed."""
        return checkpoint if checkpoint and checkpoint >= self.first else 0

    def responses_after(self, delivery_id: int) -> DataFrame:
        """Read responses from the files added after `delivery_id`. No other files are opened."""
        responses = self._store.table("api_responses")
        if not delivery_id:
            return responses
        new_files = self._ledger.read().where(
            f"delivery > {delivery_id} AND entry.file_path IS NOT NULL"
        )
        # Safe to collect: one hash per new file is far smaller than Spark's own file listing.
        hashes = [
            f"{value}L"
            for (value,) in new_files.select(F.xxhash64("entry.file_path")).collect()
        ]
        predicate = (
            f"xxhash64(_metadata.file_path) IN ({', '.join(hashes)})"
            if hashes
            else "false"
        )
        return responses.where(predicate)

    def covered_responses_after(self, delivery_id: int) -> DataFrame:
        """Return `responses_after` for in-scope leagues, plus a backfill for newly added ones."""
        responses = self.covered.early(self.responses_after(delivery_id))
        added_leagues = self._leagues(f"present AND delivery > {delivery_id}")
        if delivery_id and not self._covers_all and not added_leagues.isEmpty():
            responses = responses.unionByName(
                LeagueFilter(added_leagues).early(self.responses_after(0))
            )
        return self._store.spread_for_parsing(responses)

    def leagues_to_rebuild(
        self, updated_leagues: DataFrame, delivery_id: int
    ) -> DataFrame:
        """Return in-scope `updated_leagues` and leagues removed after `delivery_id`.

        The `covered` column is false for the removed leagues.
        """
        updated_leagues = (
            updated_leagues.select("league_key")
            .distinct()
            .withColumn("covered", F.lit(True))
        )
        if self._covers_all:
            return updated_leagues
        removed_leagues = self._leagues(f"NOT present AND delivery > {delivery_id}")
        in_scope_leagues = updated_leagues.join(self._leagues("present"), "league_key")
        return in_scope_leagues.unionByName(
            removed_leagues.withColumn("covered", F.lit(False))
        )

    def _leagues(self, condition: str) -> DataFrame:
        return self._ledger.read().where(condition).select("entry.league_key").dropna()

    def _note_changes(self, current_df: DataFrame, delivery_id: int) -> bool:
        """Record ledger changes as `delivery_id`, or return False if a tracked file is missing."""
        previous_df = self._ledger.read().withColumnRenamed("present", "known")
        joined_df = previous_df.join(current_df, "entry", "full").fillna(False)
        delivery_expr = f"if(present = known, delivery, {delivery_id}) AS delivery"
        with staged(joined_df.selectExpr("entry", "present", delivery_expr)) as entries:
            changes = entries.where(F.col("delivery") == delivery_id)
            is_missing_file = "NOT present AND entry.file_path IS NOT NULL"
            change_count, missing_count = changes.selectExpr(
                "count(*)", f"count_if({is_missing_file})"
            ).first()
            if change_count and not missing_count:
                self._ledger.replace(entries, latest=delivery_id)
        return not missing_count


class IngestionLog(WrittenTable):
    """An append-only table to which each feed adds one part per incremental load."""

    def __init__(self, folder: Location, tracker: FileChangeTracker):
        super().__init__(folder)
        self._deliveries = tracker

    def catch_up(
        self, load_rows_after: Callable[[int], DataFrame], feed: str = "delivery"
    ) -> None:
        """Append the rows for any deliveries after the checkpoint of `feed`."""
        checkpoint = self._deliveries.resume_after(self.progress.get(f"last_{feed}"))
        latest = self._deliveries.latest
        if checkpoint < latest:
            df = load_rows_after(checkpoint)
            stale_parts = self.parts.keys() - self._parts_after(0)
            new_parts = {f"{feed}-{latest}": self._write(df)}
            self._commit(df, new_parts, stale_parts, {f"last_{feed}": latest})

    def read_after(self, delivery_id: int) -> DataFrame:
        """Read the rows appended for deliveries after `delivery_id`."""
        return self._load(self._parts_after(delivery_id).values(), self._schema())

    def _parts_after(self, delivery_id: int) -> dict[str, str]:
        min_delivery_id = max(delivery_id + 1, self._deliveries.first)
        return {
            part: path
            for part, path in self.parts.items()
            if int(part.partition("-")[2] or 0) >= min_delivery_id
        }
