"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.positional_index import PositionalIndex, terms
from scorebook.operators.rows import lookup_join, with_columns_evaluated_once
from scorebook.sources.folders import materialize


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the `terms` of each distinct benchmark window and the `items` that contain it."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = with_columns_evaluated_once(
        benchmark.select("item_id", "text"), {"words": terms()}
    )
    window = ", ".join(
        f"get(words, place + {offset})" for offset in range(window_words)
    )
    starts = f"sequence(0, greatest(size(words) - {window_words}, 0))"
    return (
        items.where("size(words) > 0")
        .selectExpr(
            "item_id",
            f"explode(transform({starts}, place -> array({window}))) AS terms",
        )
        .groupBy(F.array_compact("terms").alias("terms"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Find the words in each indexed document that overlap with `benchmark` (`item_id`, `text`).

    A window is an n-gram of `window_words` words from an item, or the whole item if it is shorter.
    A word counts as a hit if it falls within any match of a window. A match may contain up to
    `slop` inserted words, which also count as hits.

    Returns `doc_id`, `n_words`, `n_hit`, contiguous hits as `spans` (`start` inclusive, `stop`
    exclusive), the sorted ids of the matched `items`, `contaminated` and `text_hash`.

    Null and empty texts on either side have no words and never match. Rows sharing an `item_id`
    form one item, but windows do not cross row boundaries. An item with a null id produces hits but
    is not listed. Each document row is reported once, even if its id is null or duplicated. Other
    columns are ignored. An empty index returns no rows, and an empty benchmark produces no hits.
    """
    windows = build_benchmark_windows(benchmark, window_words)
    windows = materialize(
        windows.withColumn("phrase", F.monotonically_increasing_id()), "windows"
    )
    matches = index.search(windows.select("phrase", "terms"), slop)
    matched_items = (
        lookup_join(matches, windows.drop("terms"), "phrase", "doc")
        .select("doc", F.explode("items").alias("item"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    doc_hits = (
        _merge_match_spans(matches).hint("merge").join(matched_items, "doc", "left")
    )
    return index.documents.join(doc_hits.hint("merge"), "doc", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(items, array()) AS items",
        "n_hit IS NOT NULL AS contaminated",
        "text_hash",
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches, reduced to one per start position."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("doc", "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc")
        .agg(
            F.expr("sum(stop - start) AS n_hit"),
            F.expr("sort_array(collect_list(struct(start, stop))) AS spans"),
        )
    )
