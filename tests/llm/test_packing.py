"""Packing preserves all tokens, respects sequence capacity and leaves little unused space."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import queries
from scorebook.llm.packing import assemble_sequences, pack_documents, place_pieces
from scorebook.llm.packing_plan import Pattern, best_fit, plan_sequences
from scorebook.llm.tokens import ids_crc32, tokenizer_file
from tests.llm.corpus import make_edge_case_rows, tokenize_full_texts
from tests.support import as_dicts, as_tuples, assert_same_rows

COUNTS = st.dictionaries(st.integers(1, 30), st.integers(0, 12))


def sequence_lengths(pieces, capacity) -> list[int]:
    """Return each sequence's token count, asserting it is contiguous and within capacity."""
    token_counts = Counter()
    for sequence_id, offset, length in as_tuples(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


@settings(deadline=None, max_examples=300)
@given(COUNTS)
def test_plan_uses_each_piece_once(counts):
    used = Counter()
    for lengths, repeats in plan_sequences(counts, 30):
        assert repeats > 0 and 0 < sum(lengths) <= 30
        used.update(lengths * repeats)
    assert used == +Counter(counts)


@settings(deadline=None)
@given(COUNTS)
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_gap = min((gap for gap in gaps if gap >= length), default=30)
        if best_gap < 30:
            gaps.remove(best_gap)
        gaps.append(best_gap - length)
    actual = [
        30 - sum(lengths)
        for lengths, count in best_fit(counts, 30)
        for _ in range(count)
    ]
    assert sorted(actual) == sorted(gaps)


@pytest.mark.parametrize(
    "counts, first",
    [
        ({60: 1, 40: 1, 20: 2}, (60, 40)),
        ({60: 1, 39: 1, 20: 2}, (60, 20, 20)),
        ({60: 1, 39: 1, 20: 1, 13: 1, 7: 1}, (60, 20, 13, 7)),
    ],
)
def test_gaps_are_filled_with_up_to_three_available_pieces(counts, first):
    assert plan_sequences(counts, 100)[0] == Pattern(first, 1)


def test_exact_complements_outperform_best_fit_on_large_counts():
    scale = 10**9
    counts = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert sum(repeats for _, repeats in best_fit(counts, 100)) == 11 * scale
    assert sum(repeats for _, repeats in plan_sequences(counts, 100)) == 9 * scale


@settings(deadline=None, max_examples=300)
@given(st.integers(51, 99), st.lists(st.integers(1, 49), max_size=7))
def test_gap_is_filled_with_as_few_pieces_as_brute_force(first_length, other_lengths):
    candidates = (
        subset for size in (1, 2, 3) for subset in combinations(other_lengths, size)
    )
    complement = next(
        (subset for subset in candidates if first_length + sum(subset) == 100), None
    )
    counts = Counter([first_length, *other_lengths])
    plan = plan_sequences(counts, 100)
    baseline = best_fit(counts, 100)
    if complement and plan != baseline:
        assert (sum(plan[0].lengths), len(plan[0].lengths)) == (
            100,
            1 + len(complement),
        )


def test_plan_uses_no_more_sequences_than_best_fit():
    counts = Counter(np.random.default_rng(0).integers(1, 1025, 20_000).tolist())
    plan, baseline = (planner(counts, 1024) for planner in (plan_sequences, best_fit))
    assert sum(repeats for _, repeats in plan) <= sum(
        repeats for _, repeats in baseline
    )


def test_placement_handles_skewed_lengths_and_preserves_input_columns(spark):
    pieces = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 7, 1 + id % 19) AS length"
    )
    placed = as_dicts(
        place_pieces(pieces.selectExpr("*", "id lane", "id rank"), 20, ["id"])
    )
    assert all(row["id"] == row["lane"] == row["rank"] for row in placed)
    assert as_tuples(placed, "id") == [(piece_id,) for piece_id in range(900)]
    sequence_lengths(placed, 20)


def test_edge_case_rows_round_trip_through_sequences(odd_docs):
    tokenizer = tokenizer_file(queries.PACKING_TOKENIZER)
    packed = pack_documents(odd_docs, tokenizer, 1, capacity=512)
    sequences = {
        row["sequence_id"]: row["ids"] for row in as_dicts(assemble_sequences(packed))
    }
    actual = as_dicts(packed)
    sequence_lengths(actual, 512)
    for row in actual:
        stored = np.frombuffer(sequences[row.pop("sequence_id")], "<u2")[
            row.pop("offset") :
        ]
        row["ids"] = stored[: row.pop("length")].tolist()
        assert row.pop("ids_crc32") == ids_crc32(np.array(row["ids"]))

    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    expected = [
        {
            "doc_id": doc_id,
            "piece": start // 512,
            "start": start,
            "ids": ids[start : start + 512],
        }
        for doc_id, ids in zip(doc_ids, tokenize_full_texts(tokenizer, texts, 1))
        for start in range(0, len(ids), 512)
    ]
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_pieces(no_docs):
    assert pack_documents(
        no_docs, tokenizer_file(queries.PACKING_TOKENIZER), 1
    ).isEmpty()


def test_job_uses_minimum_number_of_sequences(spark, usual_dir, usual_docs):
    pieces = as_dicts(queries.packed_pieces(spark, usual_dir))
    lengths = sequence_lengths(pieces, 4096)
    assert len(lengths) == -(-sum(lengths) // 4096)
    token_counts = defaultdict(int)
    for row in pieces:
        token_counts[row["doc_id"]] += row["length"]
    doc_ids, texts = zip(*as_tuples(usual_docs, "doc_id", "text"))
    encoded = tokenize_full_texts(tokenizer_file(queries.PACKING_TOKENIZER), texts, 1)
    assert token_counts == dict(zip(doc_ids, map(len, encoded)))
