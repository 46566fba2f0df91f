"""Run restartable, checkpointed streaming queries that write to output tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.store import LeagueStore
from scorebook.sources.written import WrittenTable

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, rate limit and state partitioning settings for a file stream.

    Each micro-batch is limited to `files_per_batch` files if set, otherwise to `bytes_per_batch`.
    With `poll_every`, such as `"1 minute"`, the query keeps running on that interval; without it,
    the query stops once all available data is processed.

    `state_partitions` defaults to the session's shuffle partitions. The checkpoint fixes this
    number on the first run, so size it for the state's expected growth.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int = 256 << 30
    poll_every: str | None = None
    state_partitions: int | None = None

    def read(self, store: LeagueStore, table: str) -> DataFrame:
        """Read an input table as a stream with the configured rate limit."""
        if self.files_per_batch:
            return store.stream(table, maxFilesPerTrigger=str(self.files_per_batch))
        return store.stream(table, maxBytesPerTrigger=str(self.bytes_per_batch))


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: WrittenTable,
    pace: TriggerConfig,
) -> None:
    """Run the stream, passing each micro-batch and its ID to `process_batch` to update `target`.

    The last batch is replayed on restart, so `process_batch` must be idempotent. The checkpoint
    is stored in the target's directory, so it cannot be paired with another stream's output.
    """
    spark = stream_df.sparkSession
    checkpoint = target.folder / "_progress"
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.path
    )
    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    with _state_settings(spark, pace):
        query = writer.trigger(**trigger).foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists:
        process_batch(spark.createDataFrame([], stream_df.schema), -1)


@contextmanager
def _state_settings(spark: SparkSession, pace: TriggerConfig) -> Iterator[None]:
    """Temporarily set the state store config, which a query copies when it starts.

    There is no watermark, so state never expires and belongs on disk rather than on the heap.
    """
    overrides = {
        _STATE_STORE_PROVIDER_CONF: spark.conf.get(_STATE_STORE_PROVIDER_CONF, None)
        or _ROCKSDB_PROVIDER
    }
    if pace.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(pace.state_partitions)
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep the first row for each `response_id`, however late its duplicates arrive."""
    # Stateful deduplication has no map-side step. Deduplicate each Arrow batch first so that a
    # heavily duplicated response does not skew the shuffle.
    batch_deduped_df = responses.mapInArrow(
        _deduplicate_within_batches, responses.schema
    )
    return batch_deduped_df.dropDuplicates(["response_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["response_id"], return_index=True)
        yield batch.take(first_indices)
