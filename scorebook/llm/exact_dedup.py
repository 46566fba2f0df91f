"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

An index is a folder of two Parquet tables:

    directory/   maps each value of a key's leading `global depth` bits to its bucket
    entries/     one row per document, with its bucket and its link in the key's collision chain

A bucket is a range of keys. One task sorts the range and compares texts that share a key byte for
byte, assigning each distinct text its own link in that key's chain. Equality is never decided by
hash alone. Bucket splits cannot separate identical texts, so a hot key is salted across overflow
pages that are processed independently; one representative per page is then compared again.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.texts import WHITESPACE_PATTERN, text_hash, sanitized_text
from scorebook.operators.rows import lookup_join, with_columns_evaluated_once
from scorebook.sources.folders import (
    Location,
    Scratch,
    create_scratch_folder,
    write_and_read,
)

# Bucket capacity grows once the corpus would fill more than this many buckets. This bounds the
# broadcasts: overflow keys by this number, and the directory by `2 ** _EXTRA_DEPTH` times as many.
_MAX_FULL_BUCKETS = 1 << 18
_EXTRA_DEPTH = 2
_ENTRY_BYTES = 100


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in `text` to one space, treating null as empty."""
    # Skip single spaces: they make up nearly all runs and need no replacement.
    return F.regexp_replace(
        sanitized_text(),
        rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))",
        " ",
    )


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_bytes: int = 1 << 18,
    key_bits: int = 62,
) -> DataFrame:
    """Group rows whose `text` is identical after whitespace normalisation.

    For every row, returns `doc_id`, its group's `keep_id`, `group_size`, `kept`, `text_sha256` of
    the normalised text and `text_hash`. Exactly one row per group is kept: the one with the
    smallest id, or a single copy if that row is duplicated. A row with a null id is kept only if
    all ids in its group are null. Null and empty texts form one group, texts are compared in full
    regardless of length, other columns are ignored, and empty input returns no rows.

    The index is written to the new folder `index_dir`, or by default to a temporary folder removed
    on application exit. `bucket_bytes` and `key_bits` affect the index layout but never the result.
    """
    index = _resolve_index_dir(docs, index_dir)
    texts = with_columns_evaluated_once(
        docs.select("doc_id", "text"), {"normal": normalised_text()}
    )
    keyed = texts.select(
        "doc_id",
        text_hash(),
        F.col("normal").cast("binary"),
        F.shiftrightunsigned(F.xxhash64("normal"), 64 - key_bits).alias("key"),
    )
    with Scratch("exact_dedup") as scratch:
        size = F.length("normal").cast("bigint") + _ENTRY_BYTES
        key_sizes = scratch.hold(
            keyed.groupBy("key").agg(
                F.max(size).alias("bytes"), F.sum(size).alias("all_bytes")
            )
        )
        total = key_sizes.agg(F.sum("all_bytes")).first()[0] or 1
        capacity = max(bucket_bytes, math.ceil(total / _MAX_FULL_BUCKETS))
        max_depth = min(
            (math.ceil(total / capacity) - 1).bit_length() + _EXTRA_DEPTH, key_bits
        )
        buckets = scratch.hold(_split_buckets(key_sizes, capacity, max_depth, key_bits))
        global_depth = buckets.agg(F.max("depth")).first()[0]
        directory = write_and_read(
            _build_bucket_directory(buckets, global_depth), index / "directory"
        )
        page_counts = key_sizes.select(
            "key", F.ceil(F.col("all_bytes") / capacity).alias("pages")
        )
        # Duplicate rows share an id, so salt with the partition id to preserve their input spread.
        page = 1 + F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), "pages")
        bucketed = (
            keyed.withColumn("slot", F.shiftright("key", key_bits - global_depth))
            .join(F.broadcast(directory.select("slot", "bucket")), "slot", "left")
            .join(F.broadcast(page_counts.where("pages > 1")), "key", "left")
            .withColumn("page", F.coalesce(page, F.lit(0)))
        )
        entries = write_and_read(_build_bucket_chains(bucketed), index / "entries")
    return _resolve_groups(entries)


def _resolve_index_dir(docs: DataFrame, index_dir: str | None) -> Location:
    if index_dir:
        return Location(docs.sparkSession, index_dir)
    folder = create_scratch_folder(docs.sparkSession, "hash_index")
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def _split_buckets(
    key_sizes: DataFrame, capacity: int, max_depth: int, key_bits: int
) -> DataFrame:
    """Return the `(depth, prefix)` of each leaf bucket after splitting all overfull buckets.

    Extendible hashing is independent of insertion order, so the load of each prefix is aggregated
    once and all splits are applied in a single pass.
    """
    # Cap each key's contribution so that one very large text cannot trigger repeated splits.
    load = F.sum(F.least("bytes", F.lit(math.ceil(capacity / 4)))).alias("load")
    overfull = (
        key_sizes.groupBy(F.shiftright("key", key_bits - max_depth).alias("finest"))
        .agg(load)
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth - 1))))
        .groupBy(
            "depth", F.expr(f"shiftright(finest, {max_depth} - depth)").alias("prefix")
        )
        .agg(F.sum("load").alias("load"))
        .where(F.col("load") > capacity)
    )
    root = key_sizes.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 AS depth", "id AS prefix"
    )
    children = overfull.selectExpr(
        "depth + 1", "explode(array(2 * prefix, 2 * prefix + 1))"
    )
    return root.union(children).join(overfull, ["depth", "prefix"], "left_anti")


def _build_bucket_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Assign each bucket `2 ** (global_depth - depth)` slots, using the first as its bucket id."""
    start, stop = (
        f"shiftleft({p}, {global_depth} - depth)" for p in ("prefix", "prefix + 1")
    )
    return buckets.selectExpr(
        f"explode(sequence({start}, {stop} - 1)) AS slot", f"{start} AS bucket", "depth"
    )


def _build_bucket_chains(bucketed: DataFrame) -> DataFrame:
    """Build collision chains per page. Page 0 is the primary; only overflow pages retain text."""
    chain_cols = ["bucket", "page", "key"]
    text_window = Window.partitionBy(*chain_cols, "normal")
    ordered_window = text_window.orderBy(F.asc_nulls_last("doc_id"), "text_hash")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.repartition("bucket", "page")
        .select(
            *chain_cols,
            "doc_id",
            "text_hash",
            "normal",
            (F.row_number().over(ordered_window) == 1).alias("first_on_page"),
            F.min("doc_id").over(full_window).alias("page_keep_id"),
            F.count("*").over(full_window).alias("page_copies"),
        )
        .withColumn(
            "link",
            F.dense_rank().over(Window.partitionBy(*chain_cols).orderBy("normal")),
        )
        .withColumn("text_sha256", F.sha2("normal", 256))
        .withColumn(
            "normal", F.expr("CASE WHEN page > 0 AND first_on_page THEN normal END")
        )
    )


def _resolve_groups(entries: DataFrame) -> DataFrame:
    """Merge duplicate groups with byte-identical text across overflow pages."""
    entries = entries.withColumn("place", F.struct("key", "page", "link"))
    merged_groups = (
        entries.where("page > 0 AND first_on_page")
        .groupBy("key", "normal")
        .agg(
            F.min("doc_id").alias("keep_id"),
            F.expr("min_by(page, struct(doc_id IS NULL, doc_id, page))").alias(
                "keep_page"
            ),
            F.sum("page_copies").alias("copies"),
            F.collect_list("place").alias("places"),
        )
        .select(F.explode("places").alias("place"), "keep_id", "keep_page", "copies")
    )
    return lookup_join(entries, merged_groups, "place", "doc_id").selectExpr(
        "doc_id",
        "coalesce(keep_id, page_keep_id) AS keep_id",
        "coalesce(copies, page_copies) AS group_size",
        "first_on_page AND page = coalesce(keep_page, 0) AS kept",
        "text_sha256",
        "text_hash",
    )
