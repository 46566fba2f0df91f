"""Reject documents whose text statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.columns import quoted
from scorebook.llm.robust_covariance import RobustCovariance
from scorebook.llm.texts import WORD_PATTERN, text_hash, sanitized_text
from scorebook.operators.rows import lookup_join, with_columns_evaluated_once
from scorebook.sources.folders import materialize, staged

_WINDOW_WORDS = 8
_FEATURE_GRID = 1024

# Statistics that vary among ordinary texts, transformed to be approximately normal. The arcsine
# square root transform stabilizes the variance of proportions.
_FEATURES = {
    "word_length": "ln(word_chars / n_words)",
    "capitals": "asin(sqrt(n_capitals / word_chars))",
    "marks": "asin(sqrt(n_marks / word_chars))",
    "variety": "ln(1 + n_distinct_words) / ln(1 + n_words)",
}
_RIDGE = 2 / _FEATURE_GRID
# Weight, in documents, of a language's covariance as the prior for each of its sources.
_LANGUAGE_WEIGHT = 20
# Vague prior for each language: a wide spread with the weight of two documents.
_VAGUE_SPREAD, _VAGUE_WEIGHT = 0.05, 2
# Word count at which sampling noise adds as much variance to the features as writing style does.
_NOISE_SCALE_WORDS = 100
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Replace the `text` column with counts over the full text. Null text is treated as empty.

    `n_words` counts words delimited by ASCII whitespace, `n_distinct_words` the distinct words and
    `word_chars` the code points in all words. Of those code points, `n_symbols` are in `#*$%&|<>`,
    `n_capitals` are uppercase and `n_marks` are neither letters nor digits. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts the words covered by
    repeated eight-word windows.
    """
    lines = F.filter(F.split("whole", "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = F.regexp_extract_all("whole", F.lit(WORD_PATTERN), 0)
    rows = docs.select(
        F.struct(*map(quoted, docs.drop("text").columns)).alias("others"), "text"
    )
    texts = with_columns_evaluated_once(rows, {"whole": sanitized_text()}).drop("text")
    tokenized = with_columns_evaluated_once(texts, {"words": words, "lines": lines})
    counts = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("whole", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("whole", F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count("whole", F.lit(r"[^\p{L}\s\p{M}\p{N}]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(),
    }
    return tokenized.select(
        "others.*", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def _words_in_repeated_windows() -> Column:
    """Count words in repeated windows by sorting, skipping the sort if all window hashes differ."""
    start_words = f"slice(words, 1, greatest(size(words) - {_WINDOW_WORDS - 1}, 0))"
    # Within a lambda, `slice` would copy all the words for each window.
    window = ", ".join(f"words[place + {offset}]" for offset in range(_WINDOW_WORDS))
    hashes = f"transform({start_words}, (opener, place) -> xxhash64({window}))"
    window_struct = f"named_struct('content', concat_ws(' ', {window}), 'place', place)"
    sorted_windows = (
        f"sort_array(transform({start_words}, (opener, place) -> {window_struct}))"
    )
    is_duplicate = (
        "w.content IN (get(sorted, i - 1).content, get(sorted, i + 1).content)"
    )
    # Bind the sorted windows to a lambda argument so they are computed once, not once per window.
    duplicates = f"transform(array({sorted_windows}), sorted -> filter(sorted, (w, i) -> {is_duplicate}))[0]"
    n_covered = f"""aggregate(
        sort_array({duplicates}.place),
        named_struct('words', 0, 'reach', 0),
        (so_far, place) -> named_struct(
            'words', so_far.words + place + {_WINDOW_WORDS} - greatest(place, so_far.reach),
            'reach', place + {_WINDOW_WORDS})).words"""
    return F.expr(
        f"if(size(array_distinct({hashes})) = size({start_words}), 0, {n_covered})"
    )


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_distance: float = 10.0,
) -> DataFrame:
    """Flag whether each row's `text` is suitable for training.

    A text fails the base rules if it has fewer than `min_words` words (including null and empty
    texts) or more than `max_repeat_percent` percent of its words in repeated windows. The rest are
    compared with their peer group: all rows with the same `lang` and `source` that pass the base
    rules. A text is rejected if its Mahalanobis distance from the group's robust estimate exceeds
    `max_distance`. The default is high because clean texts have much heavier tails than a normal
    distribution. Short texts are allowed more variance.

    The same rule applies to groups of any size. Each group has its own centre, and the smaller the
    group, the more its covariance is shrunk towards the language's within-source covariance. A text
    with no peers is kept.

    A null language or source is treated as a regular value. Identical texts in a peer group get
    identical results. `doc_id` is only passed through, so it may be null or duplicated. Other
    columns are ignored, and empty input returns no rows.

    Returns `doc_id`, five counts from `compute_text_statistics`, `base_failed`, `kept`, `distance`
    (null where the base rules fail) and `text_hash`.
    """
    rows = docs.select(
        "doc_id", text_hash(), _hash_id("lang"), _hash_id("lang", "source"), "text"
    )
    is_repetitive = f"100 * n_repeat_words > {max_repeat_percent} * n_words"
    fails_base_rules = f"n_words < {max(min_words, 1)} OR {is_repetitive}"
    features = {
        name: F.expr(
            f"if(base_failed, NULL, rint({formula} * {_FEATURE_GRID}) / {_FEATURE_GRID})"
        )
        for name, formula in _FEATURES.items()
    }
    stats = materialize(compute_text_statistics(rows), "statistics")
    points = stats.withColumn("base_failed", F.expr(fails_base_rules)).withColumns(
        features
    )
    model = RobustCovariance(list(_FEATURES), _RIDGE)
    estimates = _fit_peer_groups(model, points.where("NOT base_failed"))
    length_weight = F.col("n_words") / (F.col("n_words") + _NOISE_SCALE_WORDS)
    return (
        lookup_join(points, estimates, "lang_source_id", "doc_id")
        .withColumn(
            "distance", F.round(F.sqrt(length_weight * model.squared_distance()), 6)
        )
        .withColumn("kept", F.coalesce(F.col("distance") <= max_distance, F.lit(False)))
        .select(
            "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "distance", "text_hash"
        )
    )


def _fit_peer_groups(model: RobustCovariance, points: DataFrame) -> DataFrame:
    """Fit each language on residuals from its source medians, then each source with that prior."""
    medians = (F.median(name).alias(f"median_{name}") for name in _FEATURES)
    sources = points.groupBy("lang_source_id", "lang_id").agg(
        F.count("*").alias("texts"), *medians
    )
    with staged(sources) as sources:
        # A source with a single document carries no information about covariance.
        residuals = lookup_join(
            points, sources.drop("lang_id"), "lang_source_id", "doc_id"
        )
        residuals = residuals.where("texts > 1").selectExpr(
            "lang_id",
            "doc_id",
            *(f"{name} - median_{name} AS {name}" for name in _FEATURES),
        )
        vague_prior = model.vague_prior(_VAGUE_SPREAD)
        with staged(residuals) as residuals:
            lang_priors = (
                sources.select("lang_id").distinct().withColumn("estimate", vague_prior)
            )
            lang_estimates = model.fit(
                residuals, "lang_id", "doc_id", lang_priors, _VAGUE_WEIGHT
            )
        # Recentred on a source's medians, the language estimate is also a starting point for the fit.
        centre = F.array(*(f"median_{name}" for name in _FEATURES))
        prior = F.coalesce("estimate", vague_prior).withField("centre", centre)
        priors = lookup_join(sources, lang_estimates, "lang_id", "lang_source_id")
        priors = priors.withColumn("estimate", prior)
        return model.fit(points, "lang_source_id", "doc_id", priors, _LANGUAGE_WEIGHT)


def _hash_id(*columns: str) -> Column:
    serialized = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.xxhash64(serialized).alias("_".join([*columns, "id"]))
