"""Apply an operator's per-row decisions to keep, drop or replicate the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.texts import text_hash
from scorebook.operators.rows import fits_broadcast
from scorebook.sources.folders import materialize

# Both the hot-key threshold and the maximum number of hot keys to broadcast. A key with more rows
# than this is shuffled to one task only if this many other keys are even more frequent, in which
# case it accounts for at most 1/10,000 of the table.
_MANY = 10_000


def replicate_by_decisions(
    docs: DataFrame, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Return each row of `docs`, with all its columns, repeated `copies` times.

    `decisions` has one row with `doc_id` and `text_hash` per row of `docs`, and `copies` is a count
    or boolean expression over it. Rows with the same id and text are indistinguishable: if their
    decisions conflict, one representative row is selected and given the highest count.

    Texts are shuffled only if the decisions that drop or replicate rows are too many to broadcast.
    Even then, the hottest keys use a broadcast join to avoid skew.
    """
    join_key = F.struct("doc_id", "text_hash").alias("key")
    copies = copies.cast("int")
    changes = materialize(
        decisions.groupBy("doc_id", "text_hash")
        .agg(
            F.min(copies).alias("fewest"),
            F.max(copies).alias("most"),
            F.count("*").alias("n"),
        )
        .where(f"fewest != 1 OR most != 1 OR n > {_MANY}")
        .select(join_key, "fewest", "most", "n"),
        "decisions",
    )
    rows = docs.select(
        F.struct("doc_id", text_hash()).alias("key"), F.struct("*").alias("row")
    )
    rows = _join_changes(rows, changes)
    selected = rows.where("fewest <=> most").selectExpr(
        "row", "coalesce(most, 1) AS most"
    )
    if not changes.where("fewest != most").isEmpty():
        representatives = rows.where("fewest != most").groupBy("key", "most")
        representatives = representatives.agg(
            F.expr("min_by(row, CAST(row AS string)) AS row")
        )
        selected = selected.unionByName(representatives.drop("key"))
    return selected.select("row", F.explode(F.array_repeat(F.lit(0), "most"))).select(
        "row.*"
    )


def _join_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    if fits_broadcast(changes):
        return rows.join(F.broadcast(changes), "key", "left")
    skewed_keys = changes.where(F.col("n") > _MANY)
    if skewed_keys.isEmpty():
        return rows.join(changes.hint("merge"), "key", "left")
    hot_keys = F.broadcast(skewed_keys.orderBy(F.desc("n"), "key").limit(_MANY))
    non_hot_rows = rows.join(hot_keys, "key", "left_anti").join(
        changes.hint("merge"), "key", "left"
    )
    return non_hot_rows.unionByName(rows.join(hot_keys, "key"))
