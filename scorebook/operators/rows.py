"""Shared DataFrame helpers for deduplicating, filtering, ranking, joining and unioning rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.columns import ColumnOrName, quoted

MAX_BROADCAST_BYTES = 16 << 20

_NUM_SALTS = 1024


def latest_rows(df: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest `version_col` per key. Tied rows must be exact duplicates.

    Partial aggregation runs before the shuffle, so each task shuffles at most one row per key.
    Using one aggregate per column lets Spark prune unused columns.
    """
    latest_values = [
        F.expr(f"max_by({name}, {quoted(version_col)}) AS {name}")
        for name in (quoted(column) for column in df.columns if column not in key)
    ]
    return df.groupBy(*key).agg(*latest_values).selectExpr(*map(quoted, df.columns))


def explode_last_by_key(
    df: DataFrame, elements: Column, keys: Column, output_col: str
) -> DataFrame:
    """Explode an array into `output_col`, keeping the last element for each non-null key.

    `keys` holds the elements' keys in the same order. Deduplication happens within each row, so
    no shuffle is needed.
    """
    exploded = df.withColumn("_keys", F.reverse(keys)).select(
        "*", F.posexplode(F.reverse(elements)).alias("_index", output_col)
    )
    is_last_for_key = "array_position(_keys, _keys[_index]) = _index + 1"
    return exploded.where(is_last_for_key).drop("_keys", "_index")


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns whose expressions must be evaluated only once per row.

    With `withColumns`, predicate pushdown copies an expression into every later filter on its
    column. Spark cannot do this through a generator, so a single-row generator emits the columns.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so large groups are never fully shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def salted_join(df: DataFrame, lookup: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Left-join a potentially skewed DataFrame to `lookup`, which must have one row per `key`.

    The salt is a hash of the `salt_by` column. Each lookup row is replicated only for the salts
    its key actually uses, so rare keys cause no unnecessary replication.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast limit. Triggers a Spark job."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    use_broadcast: bool | None = None,
) -> DataFrame:
    """Left-join `lookup`, broadcasting it if it fits and falling back to `salted_join` otherwise.

    Loops whose lookup size is stable can measure it once and pass the result as `use_broadcast`.
    """
    if fits_broadcast(lookup) if use_broadcast is None else use_broadcast:
        return df.join(F.broadcast(lookup), key, "left")
    return salted_join(df, lookup, key, salt_by)


def filter_through_week(df: DataFrame, max_week: int | None) -> DataFrame:
    """Filter to weeks 1 through `max_week`, or return all rows if it is None."""
    return df if max_week is None else df.where(F.col("week").between(1, max_week))


def explode_weeks(df: DataFrame, max_week: int) -> DataFrame:
    """Repeat each row for weeks 1 through `max_week`, adding a `week` column."""
    weeks = F.when(F.lit(max_week >= 1), F.sequence(F.lit(1), F.lit(max_week)))
    return df.withColumn("week", F.explode(weeks))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
