"""Source mixing to target weights by entropy balancing (Hainmueller, 2012).

Each source's documents are stratified into length bands, whose longest text is at most twice as
long as the shortest, and each band must supply its share of the source's target word count. Among
the sampling rates that meet these targets, the mix uses those closest in relative entropy to
sampling every document once. They have the form `min(max_copies, exp(tilt * size))` with one tilt
per band, and the tilts minimise a convex dual whose gradient is each band's surplus of words.
Without stratification, a downsampled source would lose nearly all its long documents.

Per-source state stays in DataFrames throughout, so there is no limit on source count or size.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.texts import WORD_PATTERN, text_hash, sanitized_text
from scorebook.operators.numbering import with_row_index
from scorebook.operators.rows import fits_broadcast, lookup_join
from scorebook.sources.folders import Scratch, materialize

_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 60
_CELLS_PER_COPY = 2048
_ROUNDING_TRIES = 16


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    ordered = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    sources = with_row_index(ordered, "place", partial(materialize, purpose="sources"))
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    weight_index = (F.col("place") % len(weight_cycle)).cast("int")
    return sources.select("source", F.get(weights, weight_index).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute an integer copy count per row so that each `source` gets its target share of words.

    `budget` times the total word count of `text` is allocated to sources by their `weight` in
    `weights`. Unlisted sources get nothing, and a null source is treated like any other. Each
    target is capped at `max_copies` times its source's word count, and the excess is redistributed.

    For each row, returns `doc_id`, its `size` in words, `source_size`, the source's `target`, the
    sampled word count as `taken`, `copies`, the unrounded sampling `rate`, `source` and
    `text_hash`. A null or blank text has size 0 and no copies. Rounding is seeded only by `seed`,
    `doc_id` and the text, so results are reproducible, ids may be null and duplicate rows get the
    same result. Rows of equal size in a source have the same rate. Other columns are ignored, and
    empty input returns no rows.
    """
    if max_copies < 1 or budget < 0:
        raise ValueError("expected at least one copy and a budget that is not negative")
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("origin")
    size = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(
        docs.select("doc_id", text_hash(), source_key, size), "sizes"
    )
    bit_length = F.length(F.bin("size")).alias("doublings")
    doc_sizes = doc_sizes.withColumn("band", F.struct("origin", bit_length))
    with Scratch("mixing") as scratch:
        # Rows of equal size have equal rates, so the solver needs only their count.
        histogram = scratch.hold(
            doc_sizes.groupBy("band", "size").agg(F.sum("size").alias("words"))
        )
        weights = weights.groupBy(source_key).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = scratch.hold(
            histogram.groupBy("band.origin")
            .agg(F.sum("words").alias("source_size"))
            .join(weights.where("weight > 0"), "origin", "left")
        )
        bands = (
            histogram.groupBy("band", "band.origin")
            .agg(
                F.sum("words").alias("band_size"),
                F.expr("min(nullif(size, 0)) AS shortest"),
            )
            .join(
                sources.withColumn(
                    "target", _target_words(sources, budget, max_copies)
                ),
                "origin",
            )
        )
        tilts = materialize(
            _solve_tilts(histogram, bands, max_copies, scratch), "tilts"
        )
    doc_rates = lookup_join(doc_sizes, tilts, "band", "doc_id").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    return _round_to_copies(doc_rates, seed).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "rate",
        "origin.source",
        "text_hash",
    )


def _target_words(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Compute word targets, raising the words per unit weight until no more sources hit their cap."""
    max_words = (F.col("source_size") * max_copies).cast("double")
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= max_words
        total, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_scale = (
            (budget * total - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return F.least(max_words, F.coalesce(F.col("weight") * scale, F.lit(0.0)))
        scale = next_scale


def _sampling_rate(max_copies: int) -> Column:
    return F.expr(f"if(size = 0, 0D, least(exp(tilt * size), {max_copies}D))")


def _solve_tilts(
    histogram: DataFrame, bands: DataFrame, max_copies: int, scratch: Scratch
) -> DataFrame:
    """Solve for each band's tilt using Newton's method on the dual.

    The Hessian is diagonal, so all bands are updated in one pass. The expected word count grows
    roughly exponentially with the tilt, so the step is taken on its logarithm. A step that would
    leave the interval bracketing the solution falls back to bisection.
    """
    is_capped = f"target >= {max_copies} * source_size"
    state = scratch.hold(
        bands.selectExpr(
            "band",
            "source_size",
            "target",
            "try_divide(target * band_size, source_size) AS goal",
            f"double(CASE WHEN target = 0 THEN '-inf' WHEN {is_capped} THEN 'inf' ELSE '0' END) tilt",
            "least(ln(try_divide(target, source_size)) / shortest, 0D) AS low",
            f"{math.log(max_copies)}D / shortest AS high",
            f"target = 0 OR band_size = 0 OR {is_capped} AS solved",
        )
    )
    can_broadcast = fits_broadcast(state)
    newton_sql = "tilt - try_divide(ln(try_divide(yield, goal)) * yield, curvature)"
    step_sql = f"if({newton_sql} BETWEEN low AND high, {newton_sql}, (low + high) / 2)"
    for _ in range(_MAX_NEWTON_STEPS):
        unsolved = state.where("NOT solved").select("band", "tilt")
        if unsolved.isEmpty():
            return state.select("band", "source_size", "target", "tilt")
        band_sums = (
            lookup_join(histogram, unsolved, "band", "size", can_broadcast)
            .where("tilt IS NOT NULL")
            .withColumn("rate", _sampling_rate(max_copies))
            .groupBy("band")
            .agg(
                F.expr("sum(words * rate) AS yield"),
                F.expr(
                    f"sum(if(rate < {max_copies}, words * rate * size, 0D)) AS curvature"
                ),
            )
        )
        evaluated = state.join(band_sums, "band", "left").withColumns(
            {
                "solved": F.expr(f"solved OR abs(yield - goal) <= {_TOLERANCE} * goal"),
                "low": F.expr("if(yield < goal, tilt, low)"),
                "high": F.expr("if(yield > goal, tilt, high)"),
            }
        )
        # Round to single precision to drop the last digits, which vary with summation order.
        updated = evaluated.withColumn(
            "tilt", F.expr(f"if(solved, tilt, double(float({step_sql})))")
        )
        state = scratch.replace(state, updated.select(state.columns))
    raise ArithmeticError(f"the rates have not settled in {_MAX_NEWTON_STEPS} steps")


def _round_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round each rate stochastically, then flip the most marginal decisions to meet the targets.

    Each source's rows are bucketed into a bounded number of cells by distance from the rounding
    threshold, and are flipped one cell at a time. In a small source, a cell is a single row.
    """
    uniform_sql = f"shiftrightunsigned(xxhash64({seed}, doc_id, text_hash), 11) / {float(1 << 53)}D"
    margin_sql = f"(rate - floor(rate) - {uniform_sql})"
    rounded = doc_rates.withColumns(
        {
            "copies": F.expr(f"int(floor(rate)) + int({margin_sql} > 0)"),
            "change": F.expr(f"if(rate = floor(rate), 0, if({margin_sql} > 0, -1, 1))"),
            "closeness": F.expr(f"int(abs({margin_sql}) * {_CELLS_PER_COPY})"),
        }
    )
    cell_key = F.struct("origin", "closeness", "change").alias("cell")
    corrections = materialize(
        rounded.groupBy("origin", "target", "closeness", "change")
        .agg(
            F.expr("sum(copies * size) AS taken"), F.expr("sum(change * size) AS words")
        )
        .groupBy("origin", "target")
        .agg(
            F.expr("target - sum(taken) AS short"),
            F.expr(
                "sort_array(collect_list(struct(closeness, change, words))) AS cells"
            ),
        )
        .selectExpr("origin", f"inline({_cells_to_flip_sql()})")
        .select(cell_key, F.col("change").alias("correction")),
        "rounding",
    )
    corrected = lookup_join(
        rounded.select("*", cell_key), corrections, "cell", "doc_id"
    )
    return corrected.withColumn("copies", F.expr("copies + coalesce(correction, 0)"))


def _cells_to_flip_sql() -> str:
    """Build SQL selecting the `cells` whose `words` best offset a source's shortfall (`short`).

    A greedy pass visits cells from the smallest rounding margin and selects each one that reduces
    the error. Further passes start by forcing in one of the first cells, which finds swaps between
    a long and a short row.
    """
    return f"""array_min(transform(
        sequence(0, least(size(cells), {_ROUNDING_TRIES})),
        skipped -> aggregate(
            slice(cells, skipped + 1, size(cells)),
            named_struct(
                'short', short - coalesce(get(cells, skipped - 1).words, 0),
                'taken', array_compact(array(get(cells, skipped - 1)))),
            (so_far, cell) -> if(
                abs(so_far.short - cell.words) < abs(so_far.short),
                named_struct(
                    'short', so_far.short - cell.words, 'taken', array_append(so_far.taken, cell)),
                so_far),
            done -> named_struct('miss', abs(done.short), 'taken', done.taken)))).taken"""
