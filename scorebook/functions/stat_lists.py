"""Helpers for a player-week's array of `(stat_id, value)` structs and for stat column names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.columns import ColumnOrName, as_column
from scorebook.functions.numbers import parse_numbers


def numeric_stats(stats: ColumnOrName) -> Column:
    """Parse each stat value as a number, preserving the array's order and length."""
    stats = as_column(stats)
    return F.arrays_zip(
        stats.stat_id.alias("stat_id"), parse_numbers(stats.value).alias("value")
    )


def pack_stats(df: DataFrame) -> DataFrame:
    """Serialize the unparsed `stats` array, if present, to a compact string for shuffles and sorts.

    The `_values` column holds all ids followed by all values, comma-separated. Arrays that cannot
    be encoded losslessly, such as those containing nulls, are left unchanged in `stats`.
    """
    if "stats" not in df.columns:
        return df
    ids, values = (
        F.array_join(field, ",", ",") for field in ("stats.stat_id", "stats.value")
    )
    packed = df.withColumn("_values", F.concat(ids, F.lit(","), values))
    comma_count = "octet_length(_values) - octet_length(replace(_values, ','))"
    is_lossless = (
        f"is_valid_utf8(_values) AND {comma_count} = 2 * array_size(stats) - 1"
    )
    return packed.withColumn("stats", F.expr(f"if({is_lossless}, NULL, stats)"))


def unpack_stats(df: DataFrame) -> DataFrame:
    """Restore the `stats` array serialized by `pack_stats`."""
    if "stats" not in df.columns:
        return df
    split_df = df.withColumn("_values", F.split("_values", ","))
    num_stats = F.expr("int(array_size(_values) DIV 2)")
    ids = F.slice("_values", 1, num_stats).alias("stat_id")
    values = F.slice("_values", num_stats + 1, num_stats).alias("value")
    stats = F.coalesce("stats", F.arrays_zip(ids, values))
    return split_df.withColumn("stats", stats).drop("_values")


def effective_stats(stats: ColumnOrName) -> Column:
    """Deduplicate numeric stats by id, keeping the last entry, then drop zero and null values.

    Two arrays describe the same stat line if and only if the results are equal as sets.
    """
    stats = as_column(stats)

    def is_effective(stat: Column, index: Column) -> Column:
        later_ids = F.slice(stats.stat_id, index + 2, F.size(stats))
        return (stat.value != 0) & (F.array_position(later_ids, stat.stat_id) == 0)

    return F.filter(stats, is_effective)


def stat_column_names(display_names: Iterable[str]) -> list[str]:
    """Column names for stats: `Field Goals 50+ Yards` gives `stat_field_goals_50_plus_yards`.

    Names that would collide are numbered in the order given, so adding a stat at the end never
    renames an earlier one.
    """
    columns: list[str] = []
    for name in display_names:
        words = re.findall(r"[a-z0-9]+", name.lower().replace("+", " plus "))
        column = base_name = "_".join(["stat", *(words or ["unnamed"])])
        suffix = 1
        while column in columns:
            suffix += 1
            column = f"{base_name}_{suffix}"
        columns.append(column)
    return columns
