"""Resolve and audit the manually maintained league registry and the game ids it references."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.defaults import SEASON_YEARS
from scorebook.functions.keys import league_year, make_league_key
from scorebook.operators.rows import salted_join


def resolve_league_keys(
    registry: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Resolve each account's league for each of `years` (default: all) from its first complete entry."""
    complete = registry.dropna(subset=["year", "leagueid", "gameid"])
    if years is not None:
        complete = complete.where(F.col("year").isin(*years))
    return complete.groupBy("account_id", "year").agg(
        F.min("entry_id").alias("entry_id"),
        F.min_by(make_league_key("gameid", "leagueid"), "entry_id").alias("league_key"),
        F.count("*").alias("entries"),
    )


def get_registered_leagues(
    registry: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Return the distinct resolved league keys across all accounts."""
    return resolve_league_keys(registry, years).select("league_key").distinct()


def extract_game_ids(
    games: DataFrame, season_years: Mapping[str, str] = SEASON_YEARS
) -> DataFrame:
    """Return each season's game id, its descriptor fields and whether it matches `season_years`."""
    season_key = ["season", "game_id"]
    per_field = games.select(*season_key, F.explode("fields").alias("field")).groupBy(
        *season_key, "field"
    )
    is_mapped = F.col("game_id").isin(*season_years) & (
        league_year("game_id", season_years) == F.col("season").cast("string")
    )
    # Every descriptor has a game id, so the most common field's count is the number of responses.
    return (
        per_field.count()
        .groupBy(season_key)
        .agg(
            F.max("count").alias("responses"),
            F.sort_array(F.collect_list("field")).alias("fields"),
        )
        .withColumn("recoded", is_mapped)
    )


def audit_registry(
    registry: DataFrame, games: DataFrame, never_pulled: DataFrame
) -> DataFrame:
    """Classify each entry as `incomplete`, `shadowed`, `wrong_game`, `never_pulled` or `ok`."""
    resolved_entries = resolve_league_keys(registry).selectExpr(
        "entry_id", "true AS chosen"
    )
    known_game_ids = games.groupBy(F.col("season").alias("year")).agg(
        F.collect_set("game_id").alias("ids")
    )
    verdict = (
        F.when(F.col("year").isNull() | F.col("league_key").isNull(), "incomplete")
        .when(F.col("chosen").isNull(), "shadowed")
        .when(~F.array_contains("ids", F.col("gameid")), "wrong_game")
        .when(F.col("unpulled"), "never_pulled")
        .otherwise("ok")
    )
    entries = salted_join(registry, known_game_ids, "year", "entry_id")
    entries = entries.withColumn("league_key", make_league_key("gameid", "leagueid"))
    unpulled = never_pulled.selectExpr("league_key", "true AS unpulled").distinct()
    return (
        salted_join(entries, unpulled, "league_key", "entry_id")
        .join(resolved_entries, "entry_id", "left")
        .select(
            "entry_id", "account_id", "year", "league_key", verdict.alias("verdict")
        )
    )
