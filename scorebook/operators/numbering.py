"""Compute global running totals, collecting only one value per partition to the driver."""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def pick(values: Sequence[int], index: Column) -> Column:
    """Return the element of a literal array at the zero-based `index`."""
    return F.get(
        F.from_json(F.lit(json.dumps(list(values))), "array<bigint>"), index.cast("int")
    )


def sum_preceding_partitions(
    df: DataFrame, partition: Column, amount: Column
) -> Column:
    """Sum `amount` over all lower-numbered partitions. `df` must be materialized."""
    totals = dict(df.groupBy(partition).agg(F.sum(amount)).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    return pick(list(accumulate(ordered_totals, initial=0)), partition)


def with_row_index(
    sorted_df: DataFrame, index_col: str, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a consecutive zero-based row index to a sorted DataFrame as `index_col`.

    `materialize` writes the rows out, so the indexes stay stable even if an executor is lost later.
    """
    with_ids = materialize(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    offset = sum_preceding_partitions(
        with_ids, F.shiftright(index_col, _ROW_BITS), F.lit(1)
    )
    return with_ids.withColumn(
        index_col, offset + F.col(index_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )
