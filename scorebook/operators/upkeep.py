"""Steps that keep stored tables lean and fresh."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.sources.folders import staged
from scorebook.sources.written import LayeredTable


def select_rows_to_upsert(
    incoming: DataFrame, stored: DataFrame, key: list[str], version: str
) -> DataFrame:
    """The incoming rows whose key is new, or whose `version` is strictly above the stored one.

    Adds `action`, which is `inserted` or `updated`.
    """
    # As one struct, keys compare equal where both have nulls.
    known = stored.select(F.struct(*key).alias("_key"), F.col(version).alias("_stored"))
    is_new = F.col("_stored").isNull()
    # Compressed keys look small enough to broadcast long after they have stopped being so.
    return (
        incoming.withColumn("_key", F.struct(*key))
        .join(known.hint("merge"), "_key", "left")
        .where(is_new | (F.col(version) > F.col("_stored")))
        .select(
            *incoming.columns,
            F.when(is_new, "inserted").otherwise("updated").alias("action"),
        )
    )


def upsert_newer_rows(
    table: LayeredTable, incoming: DataFrame, key: list[str], version: str
) -> None:
    """Upsert the `newer_rows` of `incoming`, which has one row per key, into a table.

    Merging the same rows again changes nothing. A table with an `action` column records in it
    what happened to each row.
    """
    if not table.exists:
        table.replace(incoming)
        return
    with staged(incoming) as arrived:
        stored = table.read_groups(arrived.select("league_key"))
        with staged(
            select_rows_to_upsert(arrived, stored, key, version).select(stored.columns)
        ) as accepted:
            table.upsert(accepted, key)


def require_unique(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise if two rows share a key. Runs a job."""
    repeated = rows.groupBy(*key).count().where("count > 1").drop("count").take(1)
    if repeated:
        raise ValueError(f"key is not unique: {repeated[0].asDict()}")


def summarize_compaction(
    stored: DataFrame, compacted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Per league, how many stored rows were exact repeats, superseded, or kept in `compacted`."""
    before = (
        stored.groupBy(*key, "pull_id")
        .count()
        .groupBy("league_key")
        .agg(
            F.sum("count").alias("rows_in"),
            F.count("*").alias("versions"),
            F.max("pull_id").alias("last_pull_id"),
        )
    )
    after = compacted.groupBy("league_key").agg(F.count("*").alias("rows_out"))
    return before.join(after, "league_key").selectExpr(
        "league_key",
        "rows_in",
        "rows_in - versions AS repeats",
        "versions - rows_out AS superseded",
        "rows_out",
        "last_pull_id",
    )
