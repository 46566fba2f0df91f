"""Repartition by league in a single shuffle, sizing partitions by row count.

League tables compress about 50:1, so a task sized by stored or shuffled bytes gets far more rows
than it can sort in memory. Row counts are used instead. Once the data is partitioned by league,
deduplication, aggregation and joins within a league need no further shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.defaults import PLAYERS_PER_REQUEST
from scorebook.operators.rows import union_by_name, latest_rows

# The master table's joins buffer a task's rows in several sorts at once, about 2 KB per row.
ROWS_PER_TASK = 150_000
# Sorting this many rows with their stats takes about 250 MB.
MAX_ROWS_PER_TASK = 500_000
# Stored rows are narrower, so a task that reads this many can still sort and shuffle them in memory.
ROWS_PER_SCAN = 1_000_000


@dataclass(frozen=True)
class LeagueSplit:
    """A partitioning plan: the number of `partitions` and the skewed leagues (`crowded`).

    Skewed leagues are too large for one task. `scans` is each table's task count to avoid spills.
    """

    partitions: int
    crowded: tuple[str | None, ...] = ()
    scans: tuple[int, ...] = ()

    @classmethod
    def measure(cls, *tables: DataFrame, sized_scans: bool = False) -> "LeagueSplit":
        """Plan one split for `tables` or `estimate_response_rows` output. Runs a job on their keys.

        Set `sized_scans` if the caller reads the tables with the task counts in `scans`. Any
        shuffle then fits in memory, so partition size stays constant as the input grows.
        """
        weights = ("_rows" if "_rows" in table.columns else "1" for table in tables)
        row_counts = union_by_name(
            table.selectExpr("league_key", f"{weight} AS rows_{i}")
            for i, (table, weight) in enumerate(zip(tables, weights))
        )
        count_cols = row_counts.columns[1:]
        sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols]
        is_skewed = f"{' + '.join(count_cols)} > {MAX_ROWS_PER_TASK}"
        skewed_agg = F.expr(
            f"collect_list(struct(league_key)) FILTER (WHERE {is_skewed})"
        )
        skewed, *sizes = (
            row_counts.groupBy("league_key").agg(*sums).agg(skewed_agg, *sums).first()
        )
        total_rows = sum(sizes)
        sc = row_counts.sparkSession.sparkContext
        # Above this partition count, shuffle writes require a sort, which spills on large scans.
        bypass_threshold = int(
            sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
        )
        num_tasks = ceil(total_rows / ROWS_PER_TASK)
        if not sized_scans:
            num_tasks = max(
                min(num_tasks, bypass_threshold), ceil(total_rows / MAX_ROWS_PER_TASK)
            )
        partitions = max(num_tasks, sc.defaultParallelism)
        # The shuffle sort buffers a second copy of the rows that the scan task has just sorted.
        copies = 2 if partitions > bypass_threshold else 1
        scans = tuple(ceil(copies * size / ROWS_PER_SCAN) for size in sizes)
        return cls(partitions, tuple(key for (key,) in skewed), scans)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition deduplicated rows by league. A no-op if already partitioned this way."""
        return df.repartition(self.partitions, "league_key")

    def gather(self, raw: DataFrame) -> DataFrame:
        """Repartition raw rows by league, unless skew means they must be deduplicated first."""
        return raw if self.crowded else self.deal(raw)

    def latest_rows(
        self, raw: DataFrame, key: Sequence[str], version_col: str
    ) -> DataFrame:
        """Return the latest row per `key`, partitioned by league. Deduplicate skewed leagues first.

        Rows are sorted by `key` before the shuffle. Shuffle files are compressed in small blocks,
        so they compress well only when similar rows are adjacent.
        """
        if self.crowded:
            is_skewed = F.col("league_key").isin(*self.crowded).eqNullSafe(True)
            deduped = latest_rows(raw.where(is_skewed), key, version_col)
            raw = raw.where(~is_skewed).unionByName(deduped)
        return latest_rows(self.deal(raw.sortWithinPartitions(*key)), key, version_col)


def estimate_response_rows(responses: DataFrame) -> DataFrame:
    """Estimate the output row count of each raw or decoded league response, for `measure`."""
    player_counts = (
        [F.array_size("players.player_key")] if "players" in responses.columns else []
    )
    estimated_rows = F.coalesce(*player_counts, F.lit(PLAYERS_PER_REQUEST)).alias(
        "_rows"
    )
    return responses.where("league_key IS NOT NULL").select(
        "league_key", estimated_rows
    )
