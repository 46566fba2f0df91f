"""Text statistics, robust estimates and verdicts. The junk texts are made up for the tests."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scorebook.llm import queries
from scorebook.llm.quality import evaluate_quality, compute_text_statistics
from scorebook.llm.robust_covariance import (
    RobustCovariance,
    chi_square_cdf,
    chi_square_quantile,
)
from tests.llm.corpus import run_reference_sql, generate_prose
from tests.support import as_dicts, as_tuples, assert_same_rows, read_stored_rows


def fit_groups(spark, groups, points, ridge, prior_weight):
    features = list("xyz"[: points.shape[1]])
    columns = {"g": groups, "id": range(len(points)), **dict(zip(features, points.T))}
    df = spark.createDataFrame(pa.table(columns))
    model = RobustCovariance(features, ridge)
    priors = df.select("g").distinct().withColumn("estimate", model.vague_prior(1.0))
    return dict(model.fit(df, "g", "id", priors, prior_weight).collect())


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-4)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.4494, abs=1e-4)


def test_words_in_repeated_ngrams_are_counted_once(spark):
    ngram = "a b c d e f g h"
    cases = {
        f"{ngram} x {ngram}": 16,
        f"{ngram} i y {ngram} i z": 18,
        f"{ngram} a b c d e f g": 0,
        f"{ngram}\n\t{ngram.upper()}": 0,
        "a " * 8: 0,
        "a " * 9: 9,
        "ab c d e f g h i a bc d e f g h i": 0,
    }
    texts = spark.createDataFrame(
        [(text, text) for text in cases], "case string, text string"
    )
    assert (
        dict(as_tuples(compute_text_statistics(texts), "case", "n_repeat_words"))
        == cases
    )


def test_long_text_is_counted_without_truncation(spark):
    half = "array_join(sequence(1, 250000), ' ')"
    texts = spark.range(1).selectExpr(
        f"concat_ws(' ', {half}, string(id), {half}) AS text"
    )
    assert as_tuples(compute_text_statistics(texts), "n_words", "n_repeat_words") == [
        (500_001, 500_000)
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_estimates_are_robust_to_one_third_outliers(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("scorebook.operators.rows.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 2]])
    inliers = rng.multivariate_normal([0, 5, -3], covariance, 4000)
    # Multivariate outliers: no individual coordinate is extreme, only their combination.
    outliers = rng.normal([2, 3, -3], 0.8, (2000, 3))
    points = np.round(np.concatenate([inliers, outliers, np.ones((50, 3))]) * 256) / 256
    fitted = fit_groups(
        spark, [0] * 6000 + [1] * 50, points, ridge=0.01, prior_weight=0
    )
    fitted_covariance = np.linalg.inv(np.reshape(fitted[0]["precision"], (3, 3)))
    assert fitted[0]["centre"] == pytest.approx([0, 5, -3], abs=0.1)
    assert fitted_covariance == pytest.approx(covariance, rel=0.15, abs=0.1)
    assert fitted[0]["log_det"] == pytest.approx(
        np.linalg.slogdet(fitted_covariance)[1]
    )
    assert fitted[1]["centre"] == pytest.approx([1, 1, 1])
    assert fitted[1]["precision"] == pytest.approx(1e4 * np.eye(3).ravel(), abs=1e-3)


def exhaustive_estimate(points, prior_weight):
    """Find the minimum covariance determinant estimate over all half-samples, then reweight it."""

    def estimate(subset, fraction):
        scale = fraction / chi_square_cdf(chi_square_quantile(fraction, 2), 4)
        scatter = len(subset) * scale * np.cov(
            subset.T, bias=True
        ) + prior_weight * np.eye(2)
        return subset.mean(axis=0), scatter / (len(subset) + prior_weight)

    fits = (
        estimate(np.array(half), 0.5)
        for half in combinations(points, len(points) // 2 + 1)
    )
    centre, scatter = min(fits, key=lambda fit: np.linalg.det(fit[1]))
    distances = ((points - centre) @ np.linalg.inv(scatter) * (points - centre)).sum(
        axis=1
    )
    return estimate(points[distances <= chi_square_quantile(0.975, 2)], 0.975)


def test_small_group_estimates_match_exhaustive_search(spark):
    rng = np.random.default_rng(2)
    groups = rng.normal(0, 0.8, (20, 11, 2)) + rng.normal(0, 5, (20, 1, 2))
    groups[:, :4] += rng.choice([-9, 9], (20, 4, 2))
    fitted = fit_groups(
        spark, np.arange(220) // 11, groups.reshape(-1, 2), 1e-6, prior_weight=8
    )
    for group_id, points in enumerate(groups):
        centre, scatter = exhaustive_estimate(points, 8)
        assert fitted[group_id]["centre"] == pytest.approx(centre)
        assert fitted[group_id]["scatter"] == pytest.approx(scatter.ravel())


def test_each_source_is_scored_against_its_own_centre_regardless_of_size(documents):
    rows = [(n, generate_prose(n), "en", "web") for n in range(300)]
    for size in (2, 9, 49, 50):
        rows += [
            (n, generate_prose(1000 * size + n).upper(), "en", f"wire {size}")
            for n in range(size)
        ]
        rows += [
            (
                -size,
                generate_prose(size).upper().replace(" ", "### "),
                "en",
                f"wire {size}",
            )
        ]
    rejected = evaluate_quality(documents(rows)).where("NOT kept")
    assert as_tuples(rejected, "doc_id") == [(-50,), (-49,), (-9,), (-2,)]


def test_rejects_multivariate_outliers(documents):
    def make_text(seed, words_per_capital, words_per_period):
        words = (
            generate_prose(seed, 600).lower().replace(".", "").replace(",", "").split()
        )
        words[::words_per_capital] = map(str.capitalize, words[::words_per_capital])
        words[::words_per_period] = (word + "." for word in words[::words_per_period])
        return " ".join(words)

    rows = [(n, make_text(n, 3 + n % 20, 3 + n % 20)) for n in range(200)]
    rows += [(200, make_text(200, 5, 18)), (201, make_text(201, 18, 5))]
    assert as_tuples(evaluate_quality(documents(rows)).where("NOT kept"), "doc_id") == [
        (200,),
        (201,),
    ]


def test_outliers_are_detected_per_source(documents):
    rows = [(n, generate_prose(n), "en", "web") for n in range(60)]
    rows += [(n, generate_prose(n).upper(), "en", "telegrams") for n in range(60, 120)]
    rows += [
        (200, generate_prose(200).upper(), "en", "web"),
        (201, generate_prose(201), "en", "telegrams"),
        (202, generate_prose(202).replace(" ", " | "), "en", "web"),
        (203, generate_prose(203).replace(" ", "### "), "en", "web"),
        (204, generate_prose(204, 19), "en", "web"),
        (205, generate_prose(205, 30) * 3, "en", "web"),
    ]
    rejected = evaluate_quality(documents(rows)).where("NOT kept")
    assert as_tuples(rejected, "doc_id", "base_failed") == [
        (n, n > 203) for n in range(200, 206)
    ]


def test_job_keeps_clean_and_rejects_low_quality_documents(
    spark, usual_dir, usual_docs
):
    actual = queries.quality_verdicts(spark, usual_dir).toArrow()
    counts = actual.drop_columns(["kept", "distance"])
    assert_same_rows(counts, run_reference_sql("base_text_counts", usual_docs))
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(usual_dir, "labels")
    }
    scored = [row for row in actual.to_pylist() if not row["base_failed"]]
    junk, clean = (
        [r["kept"] for r in scored if labels.get(r["doc_id"]) == q] for q in (0, 1)
    )
    assert np.mean(clean) > 0.99 and np.mean(junk) < 0.1


def test_edge_case_rows(odd_docs):
    actual = evaluate_quality(odd_docs).toArrow()
    counts = actual.drop_columns(["kept", "distance", "text_hash"])
    assert_same_rows(counts, run_reference_sql("base_text_counts", odd_docs))
    for row in actual.to_pylist():
        assert row["base_failed"] == (row["distance"] is None) == (not row["kept"])


@pytest.mark.parametrize("sizes, kept", [([], []), ([3], [False]), ([50], [True])])
def test_empty_and_single_row_inputs(documents, sizes, kept):
    texts = [generate_prose(1, size) for size in sizes]
    assert [
        row["kept"] for row in as_dicts(evaluate_quality(documents(enumerate(texts))))
    ] == kept
