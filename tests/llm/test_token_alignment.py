"""Alignments match a reference that tokenizes full texts and compares all token end offsets."""

import hashlib
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scorebook.llm import queries
from scorebook.llm.token_alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    find_shared_boundaries,
    score_links,
)
from scorebook.llm.tokens import tokenizer_file
from tests.llm.corpus import make_edge_case_rows
from tests.support import as_dicts, as_tuples, assert_same_rows


@cache
def tokenizers():
    a_path, b_path = map(tokenizer_file, queries.ALIGNED_TOKENIZERS)
    a = Tokenizer.from_file(a_path)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=b_path)


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(*map(tokenizer_file, queries.ALIGNED_TOKENIZERS))


def reference_groups(text):
    """Return the token IDs from tokenizers A and B for each alignment group."""
    a, b = tokenizers()
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text or "")
    pieces = [
        (
            bytes.fromhex(match[1])
            if (match := re.fullmatch("<0x(..)>", piece))
            else piece.encode()
        )
        for piece in (b.id_to_piece(token).replace("\u2581", " ") for token in b_ids)
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return []
    # Byte-level tokens have one character per byte, so string length equals byte length.
    a_ends = {
        end: n
        for n, end in enumerate(accumulate(len(a.id_to_token(t)) for t in a_ids), 1)
    }
    b_ends = enumerate(accumulate(map(len, pieces)), 1)
    boundaries = [(0, 0), *((a_ends[end], n) for n, end in b_ends if end in a_ends)]
    return [(a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise(boundaries)]


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_rows(rows):
    aligned = [(doc_id, reference_groups(text)) for doc_id, text, *_ in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(groups),
            "n_best": sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            "count_sum": sum(counts[a[-1], b[-1]] for a, b in groups),
            "groups": serialize_groups(groups),
        }
        for doc_id, groups in aligned
    ]


@given(
    st.lists(
        st.tuples(st.sets(st.integers(1, 19)), st.sets(st.integers(1, 19))), max_size=8
    )
)
def test_finds_shared_boundaries_across_variable_length_segments(segments):
    ends, starts = [], []
    for side in (0, 1):
        offsets = [
            20 * n + np.array([*sorted(seg[side]), 20])
            for n, seg in enumerate(segments)
        ]
        ends.append(np.concatenate([np.zeros(0, int), *offsets]))
        starts.append(np.cumsum([0, *map(len, offsets)]))
    expected = [
        (i, j) for i, a in enumerate(ends[0]) for j, b in enumerate(ends[1]) if a == b
    ]
    assert list(zip(*find_shared_boundaries(*ends, *starts))) == expected


TEXT_FRAGMENTS = [
    *" \n\t\r.,'é×東🙂\u2581\u00a0\u3000\u0085\x00",
    "  ",
    "the",
    "'s",
    "12",
]
TEXT_FRAGMENTS += ["<s>", "<|endoftext|>"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_alignment_groups_match_full_text_tokenization(pair, texts):
    groups = pair.align(pa.array(texts))[4]
    assert groups.to_pylist() == [
        serialize_groups(reference_groups(text)) for text in texts
    ]


def test_swapping_tokenizers_swaps_alignment_sides():
    swapped = TokenizerPair(*map(tokenizer_file, reversed(queries.ALIGNED_TOKENIZERS)))
    text = "Unbelievably, 2048 naïve 東京 owls"
    expected = [group[::-1] for group in reference_groups(text)]
    assert swapped.align(pa.array([text]))[4].to_pylist() == [
        serialize_groups(expected)
    ]


def test_job_matches_brute_force(spark, usual_dir, usual_docs):
    expected = reference_rows(as_tuples(usual_docs, "doc_id", "text"))
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()
    assert_same_rows(queries.token_alignments(spark, usual_dir), expected)


def test_edge_case_rows(documents, pair):
    rows = [
        *make_edge_case_rows(),
        (40, "a\u2581mark that reads back as a space"),
        (41, " "),
        (42, "<s>"),
    ]
    aligned = align_tokens(documents(rows), pair)
    actual = as_dicts(score_links(aligned, count_links(aligned, pair), pair))
    assert_same_rows(actual, reference_rows(rows))
    assert {row["doc_id"] for row in actual if not row["n_a"]} == {1, 2, 40}


def test_tied_links_are_all_best_and_unseen_links_score_zero(documents, pair):
    counts = count_links(align_tokens(documents([(1, "10"), (2, "20")]), pair), pair)
    assert as_tuples(counts, "count", "is_best") == [(1, True), (1, True)]
    scored = score_links(align_tokens(documents([(3, "20 30")]), pair), counts, pair)
    assert as_tuples(scored, "n_links", "n_best", "count_sum") == [(2, 1, 1)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_tokens(documents, pair, texts):
    aligned = align_tokens(documents(enumerate(texts)), pair)
    actual = score_links(aligned, count_links(aligned, pair), pair)
    assert as_tuples(actual, "n_links", "count_sum", "groups") == [(0, 0, "")] * len(
        texts
    )
