"""Licence detection by diagonal voting, as in sequence alignment (Lipman and Pearson, 1985).

Each word n-gram of each text is joined on its hash to its occurrences in the templates. A hit at
word `i` of a text and word `j` of a template votes for the diagonal `i - j`. A verbatim copy puts
all its votes on one diagonal; insertions and deletions shift later votes to a neighbouring one.
Neighbouring diagonals are therefore merged into spans, which are then verified word for word.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES, Template
from scorebook.llm.texts import ascii_lower, text_hash, sanitized_text
from scorebook.operators.rows import with_columns_evaluated_once

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]
_TEMPLATE_COLUMNS = ["template", "label", "is_base", "length", "width", "min_score"]


def scan_licenses(
    docs: DataFrame,
    base_phrases: Sequence[Template] = BASE_PHRASES,
    notices: Sequence[Template] = LICENSE_NOTICES,
    ngram_size: int = 3,
    max_drift: int = 4,
) -> DataFrame:
    """Scan each row's full `text` for `base_phrases` and licence `notices`.

    Texts are split into words on ASCII punctuation and whitespace, and A to Z are lowercased. A
    span may gain or lose up to `max_drift` words relative to its template. Its score is the number
    of words matched in order, divided by the length of the template or span, whichever is longer.

    Returns `doc_id`, `n_words`, the number of base phrase matches as `n_base`, their minimum and
    maximum start positions as `first_word` and `last_word` (0-based; null if none), `base_labels`
    and all `labels` (distinct, sorted, comma-separated), the best `score` (0 if none), the verified
    `spans` and `text_hash`. A null or empty text has no words and no labels. `doc_id` may be null
    or non-unique, and duplicate rows are preserved. Other columns are ignored, and empty input
    returns no rows.
    """
    ngrams, prefix_len = _build_template_ngrams(
        docs.sparkSession, base_phrases, notices, ngram_size
    )
    hits = _find_ngram_hits(docs, ngrams, ngram_size, prefix_len).repartition(
        "doc_id", "text_hash"
    )
    spans = _verify_candidates(_merge_diagonals(hits, max_drift))
    doc_spans = (
        spans.groupBy(*_DOCUMENT_COLUMNS, "copies")
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
        .withColumn("copy", F.explode(F.expr("sequence(1, copies)")))
    )
    return doc_spans.withColumn(
        "base", F.expr("filter(spans, span -> span.is_base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.score), 0D) AS score",
        "spans",
        "text_hash",
    )


def _build_template_ngrams(
    spark: SparkSession,
    base_phrases: Sequence[Template],
    notices: Sequence[Template],
    ngram_size: int,
) -> tuple[DataFrame, int]:
    """Return all template n-grams and their minimum width. A short template is a single n-gram."""
    rows = []
    for index, (label, text, min_score) in enumerate([*base_phrases, *notices]):
        words = re.findall(_WORD_PATTERN, text.encode().lower().decode())
        width = min(ngram_size, len(words))
        metadata = (
            index,
            label,
            index < len(base_phrases),
            len(words),
            width,
            float(min_score),
        )
        rows += [
            dict(
                zip(_TEMPLATE_COLUMNS, metadata),
                at=i,
                wanted=" ".join(words[i : i + width]),
            )
            for i in range(len(words) - width + 1)
        ]
    min_width = min((row["width"] for row in rows), default=0)
    if min_width < 1:
        raise ValueError("expected at least one template, and words in each")
    prefix_words = (F.split("wanted", " ")[i] for i in range(min_width))
    ngrams = spark.createDataFrame(pa.Table.from_pylist(rows))
    return ngrams.withColumn("gram_hash", F.xxhash64(*prefix_words)), min_width


def _find_ngram_hits(
    docs: DataFrame, ngrams: DataFrame, ngram_size: int, prefix_len: int
) -> DataFrame:
    """Return one row per n-gram match between a text and a template, and at least one per text."""
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0)
    texts = with_columns_evaluated_once(
        docs.select("doc_id", text_hash(), sanitized_text()), {"words": words}
    )
    shifted_words = (
        F.slice("words", 1 + i, F.size("words")).alias(f"w{i}")
        for i in range(ngram_size)
    )
    doc_ngrams = texts.select(
        "doc_id",
        "text_hash",
        F.size("words").cast("bigint").alias("n_words"),
        F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("word", "gram"),
    )
    ngram = [F.col(f"gram.w{i}") for i in range(ngram_size)]
    phrase = F.concat_ws(
        " ", *(F.when(F.col("width") > i, word) for i, word in enumerate(ngram))
    )
    # One join covers all n-gram widths: the join key hashes only as many words as the shortest has,
    # and the full hash is compared on a match. The templates do not grow with the corpus, so they
    # are safe to broadcast.
    keyed_ngrams = doc_ngrams.withColumn("probe", F.xxhash64(*ngram[:prefix_len]))
    is_match = (F.col("probe") == F.col("gram_hash")) & (
        F.xxhash64(phrase) == F.xxhash64("wanted")
    )
    hit = F.struct(F.expr("bigint(word) AS word"), "at", phrase.alias("seen"), "wanted")
    return (
        keyed_ngrams.join(F.broadcast(ngrams), is_match, "left")
        .where("template IS NOT NULL OR coalesce(word, 0) = 0")
        .select(
            *_DOCUMENT_COLUMNS,
            *_TEMPLATE_COLUMNS,
            F.expr("word - at AS diagonal"),
            hit.alias("hit"),
        )
    )


def _merge_diagonals(hits: DataFrame, max_drift: int) -> DataFrame:
    """Group `hits` into candidate spans. The hits per span are bounded by the template length.

    A diagonal with every possible vote forms its own span. Among the rest, each diagonal with the
    most votes within `max_drift` is merged with its neighbours. Duplicate rows vote once and are
    counted in `copies`.
    """
    diagonals = (
        hits.groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal")
        .agg(F.collect_set("hit").alias("hits"), F.count("*").alias("all_hits"))
        .withColumn("votes", F.size("hits"))
        .withColumn("copies", F.expr("all_hits DIV votes"))
        .withColumn(
            "complete", F.expr("template IS NULL OR votes = length - width + 1")
        )
    )
    window = Window.partitionBy("doc_id", "text_hash", "template", "complete").orderBy(
        "diagonal"
    )
    window = window.rangeBetween(-max_drift, max_drift)
    merged_hits = F.flatten(F.collect_list("hits").over(window))
    return diagonals.withColumns(
        {
            "most_votes": F.max("votes").over(window),
            "hits": F.when(F.col("complete"), F.col("hits")).otherwise(merged_hits),
        }
    ).where("complete OR votes = most_votes")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return each candidate's `span`, or null if its alignment score is below `min_score`."""
    score_sql = (
        "aligned.words / greatest(length, aligned.word_end - aligned.first_word)"
    )
    span_sql = f"""named_struct(
        'first_word', aligned.first_word, 'last_word', aligned.word_end - 1,
        'label', label, 'is_base', is_base, 'score', score)"""
    return (
        with_columns_evaluated_once(candidates, {"aligned": _align_hits()})
        .withColumn(
            "score", F.expr(f"CASE WHEN aligned.words > 0 THEN {score_sql} END")
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "copies",
            f"CASE WHEN score >= min_score THEN {span_sql} END AS span",
        )
    )


def _align_hits() -> Column:
    """Aggregate the sorted hits, counting words that match in order in both text and template."""
    new_words = "least(width, hit.word + width - so_far.word_end, hit.at + width - so_far.at_end)"
    return F.expr(f"""aggregate(
        sort_array(hits),
        named_struct('words', 0L, 'first_word', bigint(NULL), 'word_end', 0L, 'at_end', 0L),
        (so_far, hit) -> if(
            hit.seen = hit.wanted AND {new_words} > 0,
            named_struct(
                'words', so_far.words + {new_words},
                'first_word', coalesce(so_far.first_word, hit.word),
                'word_end', hit.word + width,
                'at_end', hit.at + width),
            so_far))""")
