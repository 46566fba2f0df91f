"""Process groups as streams of Arrow batches without loading a whole group into memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, Any]


def fold_groups(
    df: DataFrame,
    key: str,
    fold: Callable[[Iterator[pa.RecordBatch]], Columns],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `fold` to each `key` group in each partition, as bounded batches sorted by `order`.

    `fold` returns the columns in `schema` as equal-length sequences; the key column is prepended.
    This does not shuffle. Repartition by `key` first if `fold` needs complete groups; otherwise
    each partition produces a partial result and the caller must merge them.
    """
    output_schema = StructType([df.schema[key], *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_value, group in groupby(
            _split_batches_by_key(batches, key), itemgetter(0)
        ):
            columns = fold(batch for _, batch in group)
            num_rows = len(next(iter(columns.values())))
            yield pa.RecordBatch.from_pydict(
                {key: [key_value] * num_rows, **columns}, arrow_schema
            )

    return df.sortWithinPartitions(key, *order).mapInArrow(
        fold_partition, output_schema
    )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        start = 0
        for key_value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield key_value, batch.slice(start, end - start)
            start = end
