"""Tests for source targets, exponentially tilted sampling rates and rounding to copy counts."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from scorebook.llm import queries
from scorebook.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.corpus import make_edge_case_rows
from tests.support import as_dicts, as_tuples, assert_same_rows


def group_by_source(mix) -> dict:
    sources = defaultdict(list)
    for row in as_dicts(mix):
        sources[row["source"]].append(row)
    return sources


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        active = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: Fraction(budget * w, sum(active.values()))
            for name, w in active.items()
        }
        over_cap = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


def assert_balanced(sources: dict):
    """Assert that each source's rates meet its target, with one exponential tilt per size band."""
    sizes = {name: sum(row["size"] for row in rows) for name, rows in sources.items()}
    for name, target in reference_targets(sizes).items():
        rows = sources[name]
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, rel=1e-4
        )
        for bits in {row["size"].bit_length() for row in rows} - {0}:
            band = [
                (row["rate"], row["size"])
                for row in rows
                if row["size"].bit_length() == bits
            ]
            share = sum(size for _, size in band) / sizes[name]
            assert sum(rate * size for rate, size in band) == pytest.approx(
                share * target, 1e-4
            )
            tilts = [math.log(rate) / size for rate, size in band if rate < 3]
            assert tilts == pytest.approx(tilts[:1] * len(tilts))
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                sizes[name],
                pytest.approx(target),
            )
            assert (
                math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
            )
            assert row["taken"] == row["copies"] * row["size"]


def test_job_is_within_one_percent_of_each_target(spark, usual_dir):
    sources = group_by_source(queries.source_mix(spark, usual_dir))
    assert_balanced(sources)
    for rows in sources.values():
        assert sum(row["taken"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=0.01
        )


def test_caps_cascade_and_results_are_independent_of_partitioning(
    documents, monkeypatch
):
    rng = random.Random(0)
    counts = {"B": 3, "a": 600, "c": 300, "d": 130, "é": 2, None: 40}
    names = [name for name, count in counts.items() for _ in range(count)]
    docs = documents(
        (n, "w " * int(rng.lognormvariate(3, 1)), "en", name)
        for n, name in enumerate(names)
    )
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    mix = as_dicts(mix_sources(docs, weights))
    assert_balanced(group_by_source(mix))
    assert {
        row["copies"] for row in mix if row["source"] in ("B", "d") and row["size"]
    } == {3}

    monkeypatch.setattr("scorebook.operators.rows.MAX_BROADCAST_BYTES", -1)
    assert_same_rows(mix_sources(docs.repartition(5), weights), mix)


def test_explicit_weights_with_reduced_budget(spark, documents):
    docs = documents((n, "w " * 10, "en", "abc"[n % 3]) for n in range(300))
    weights = spark.createDataFrame(
        [("a", 3), ("b", 1), ("z", 9)], "source string, weight int"
    )
    totals = mix_sources(docs, weights, budget=0.4).groupBy("source").sum("taken")
    assert as_tuples(totals, *totals.columns) == [("a", 900), ("b", 300), ("c", 0)]


def test_downsampling_preserves_share_of_long_documents(documents, monkeypatch):
    docs = documents(
        (n, "w " * (3000 + n if n < 100 else 50 + n % 40)) for n in range(1000)
    )
    weights = assign_cyclic_weights(docs, [1])
    mix = mix_sources(docs, weights, 0.3).withColumn("is_long", F.col("size") > 2000)
    for _, size, sampled_size in mix.groupBy("is_long").sum("size", "taken").collect():
        assert sampled_size / size == pytest.approx(0.3, abs=0.05)

    monkeypatch.setattr("scorebook.llm.mixing._MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError):
        mix_sources(docs, weights, 0.3)


def test_edge_case_rows(odd_docs):
    mix = as_dicts(mix_sources(odd_docs, assign_cyclic_weights(odd_docs, (5, 2, 1))))
    assert_balanced(group_by_source(mix))
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [{"doc_id": doc_id, "size": size} for doc_id, size in sizes]
    assert as_tuples(mix, "doc_id", "size") == as_tuples(expected, "doc_id", "size")


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_tables_without_words(documents, texts):
    docs = documents(enumerate(texts))
    mix = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert as_tuples(mix, "target", "taken", "copies") == [(0, 0, 0)] * len(texts)
