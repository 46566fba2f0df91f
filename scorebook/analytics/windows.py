"""Window function helpers shared by several reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.numbers import exact_plus


def with_run_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add a `run` column that increments within each group whenever `value_col` changes."""
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    changed = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("run", changed.cast("int")).withColumn(
        "run", F.sum("run").over(running)
    )


def with_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Add each group's exact `median`, using `weight` as an optional frequency column.

    Pre-aggregating counts reduces a group to its distinct values, and the sort can spill to disk.
    Spark's built-in `median` would hold the entire group in one task's memory.
    """
    window = Window.partitionBy(*group_cols)
    running = window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weight_sum = F.sum(weight or F.lit(1))
    ranked = df.withColumn(
        "_past_half", 2 * weight_sum.over(running) - weight_sum.over(window)
    )
    lower = F.min(F.when(F.col("_past_half") >= 0, F.col(value_col))).over(window)
    upper = F.min(F.when(F.col("_past_half") > 0, F.col(value_col))).over(window)
    with_bounds = ranked.withColumns({"_lower": lower, "_upper": upper})
    return with_bounds.select(
        *df.columns, (exact_plus("_lower", "_upper") / 2).alias("median")
    )
