"""Type casts for the string measure columns of stored and newly extracted league tables."""

from pyspark.sql import DataFrame

from scorebook.functions.numbers import flag, number, whole_number
from scorebook.functions.stat_lists import numeric_stats

_CASTS_BY_TABLE = {
    "standings": {
        "trades": whole_number,
        "moves": whole_number,
        "points_for": number,
        "points_against": number,
        "percentage": number,
        "rank": whole_number,
        "playoff_seed": whole_number,
    },
    "scores": {
        "is_playoffs": flag,
        "is_consolation": flag,
        "is_tied": flag,
        "team_1_proj": number,
        "team_1_act": number,
        "team_2_proj": number,
        "team_2_act": number,
    },
    "draft_results": {"round": whole_number},
    "player_weeks": {"points": number},
}


def cast_measures(df: DataFrame, table_name: str) -> DataFrame:
    """Cast the table's numeric and flag columns from strings. Invalid values become null."""
    casts = _CASTS_BY_TABLE.get(table_name, {})
    return df.withColumns({column: cast(column) for column, cast in casts.items()})


def cast_stats(df: DataFrame) -> DataFrame:
    """Cast the `stats` array values to numbers, if present. This is expensive, so it runs last."""
    return (
        df.withColumn("stats", numeric_stats("stats")) if "stats" in df.columns else df
    )
