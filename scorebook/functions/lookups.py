"""Small lookup tables stored in a column, such as a league's few dozen stat ids.

Spark scans map keys linearly with its generic comparator. Searching a comma-separated string is
about three times faster, which matters when every stat of every row is looked up. Keys are
hex-encoded, so they can safely contain commas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.columns import ColumnOrName, as_column


def build_league_lookups(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return one row per league with a `key_col` to `value_col` lookup in `output_col`."""
    entries = F.collect_list(
        F.struct(F.hex(key_col).alias("key"), F.col(value_col).alias("value"))
    )
    lookup = F.struct(
        F.array_join(entries.key, ",").alias("keys"), entries.value.alias("values")
    )
    return df.groupBy("league_key").agg(lookup.alias(output_col))


def look_up(lookup: ColumnOrName, key: ColumnOrName) -> Column:
    """Return the value for a string key in a `build_league_lookups` lookup, or null if missing."""
    lookup = as_column(lookup)
    return F.get(lookup["values"], F.find_in_set(F.hex(key), lookup["keys"]) - 1)
