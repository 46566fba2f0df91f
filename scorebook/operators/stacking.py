"""Join tables on different keys within a league while reusing a single partitioning by league.

Spark shuffles both sides of a join unless they are partitioned by exactly the join key. The setting
that relaxes this would also defeat salting in the session's other joins. Window functions have no
such requirement, so the tables are unioned, each with its values in its own struct column, and
windows propagate those values between rows that share a key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorebook.functions.columns import quoted


def packed(df: DataFrame, struct_col: str, keys: Sequence[str]) -> DataFrame:
    """Prepare a table for the union by packing all columns except `keys` into `struct_col`."""
    values = ", ".join(quoted(column) for column in df.columns if column not in keys)
    return df.selectExpr(*keys, f"struct({values}) AS {struct_col}")


def join_unioned_rows(
    df: DataFrame, right_col: str, key: Sequence[str], taker: str | None = None
) -> DataFrame:
    """Left-join within a union, collecting each key's non-null `right_col` values into that column.

    Passing `taker`, the column that marks left-side rows, makes this a full outer join: a right-side
    row with no `taker` for its `key` is kept, with its own value as a one-element array. Unlike in
    a regular join, key comparison is null-safe.
    """
    key_window = f"OVER (PARTITION BY {', '.join(key)})"
    is_unmatched = f"count({taker}) {key_window} = 0" if taker else "false"
    right_values = f"collect_list({right_col}) {key_window}"
    return (
        df.selectExpr("*", f"{right_values} AS _lent", f"{is_unmatched} AS _stays")
        .where(f"{right_col} IS NULL OR _stays")
        .selectExpr(
            f"* EXCEPT ({right_col}, _lent, _stays)",
            f"if({right_col} IS NULL, _lent, array({right_col})) AS {right_col}",
        )
    )
