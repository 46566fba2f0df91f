"""Tests for licence phrase and notice detection. The surrounding text and edits are synthetic."""

import random
from difflib import SequenceMatcher

import pytest

from scorebook.llm import queries
from scorebook.llm.license_templates import LICENSE_NOTICES, Template
from scorebook.llm.licenses import scan_licenses
from tests.llm.corpus import run_reference_sql, make_edge_case_rows, generate_prose
from tests.support import as_dicts, as_tuples, assert_same_rows

MIT_NOTICE_WORDS = max(
    (t.text for t in LICENSE_NOTICES if t.label == "mit"), key=len
).split()


def test_job_detects_base_phrases_and_additional_licenses(spark, usual_dir, usual_docs):
    result = queries.license_findings(spark, usual_dir).toArrow()
    base_matches = result.drop_columns(["labels", "score"])
    assert_same_rows(base_matches, run_reference_sql("base_license_places", usual_docs))
    texts = dict(as_tuples(usual_docs, "doc_id", "text"))
    for row in result.to_pylist():
        labels = row["labels"].split(",")
        assert labels == sorted({*labels, *filter(None, row["base_labels"].split(","))})
        assert ("mit" in labels) == (
            "MIT License" in " ".join(texts[row["doc_id"]].split())
        )
        assert (row["score"] > 0) == bool(row["labels"])


def test_counts_every_base_phrase_occurrence(documents):
    texts = [
        "CC BY",
        "cc by cc_by CC\n\tBy cc",
        "all rights, all rights reserved; General-Public-License",
        "acc by cc bye cc\u00a0by all rights not reserved",
        "ALL RİGHTS RESERVED é ALL RIGHTS RESERVED",
        "public license general public",
        generate_prose(1, 50_000) + " all rights reserved",
        None,
        "...",
    ]
    docs = documents(enumerate(texts))
    result = scan_licenses(docs).drop("labels", "score", "spans", "text_hash").toArrow()
    assert_same_rows(result, run_reference_sql("base_license_places", docs))
    assert [n for _, n in as_tuples(result, "doc_id", "n_base")] == [
        1,
        3,
        2,
        0,
        1,
        0,
        1,
        0,
        0,
    ]


def test_edited_notices_are_merged_across_alignment_diagonals(documents):
    n_words = len(MIT_NOTICE_WORDS)
    cases = [
        (MIT_NOTICE_WORDS, [(5, 4 + n_words, 1)]),
        (
            MIT_NOTICE_WORDS * 2,
            [(5, 4 + n_words, 1), (5 + n_words, 4 + 2 * n_words, 1)],
        ),
        (
            [*MIT_NOTICE_WORDS[:14], "x", "y", *MIT_NOTICE_WORDS[14:]],
            [(5, 6 + n_words, n_words / (n_words + 2))],
        ),
        (
            [*MIT_NOTICE_WORDS[:9], *MIT_NOTICE_WORDS[10:19], *MIT_NOTICE_WORDS[20:]],
            [(5, 2 + n_words, (n_words - 2) / n_words)],
        ),
        (
            [*MIT_NOTICE_WORDS[:14], "x", *MIT_NOTICE_WORDS[15:]],
            [(5, 4 + n_words, (n_words - 1) / n_words)],
        ),
        ([*MIT_NOTICE_WORDS[:14], *"x" * 9, *MIT_NOTICE_WORDS[14:]], []),
        ([*MIT_NOTICE_WORDS[14:], *MIT_NOTICE_WORDS[:14]], []),
        (MIT_NOTICE_WORDS[:14], []),
    ]
    texts = (
        " ".join([generate_prose(1, 5), *words, generate_prose(2)])
        for words, _ in cases
    )
    for row in as_dicts(scan_licenses(documents(enumerate(texts)))):
        spans = [
            (span["first_word"], span["last_word"], span["score"])
            for span in row["spans"]
        ]
        assert spans == cases[row["doc_id"]][1]
        assert row["labels"] == ("mit" if spans else "")


def test_merged_spans_match_reference_alignment(documents):
    rng = random.Random(0)
    template = [f"w{n}" for n in range(40)]
    texts, expected = [], []
    for doc_id in range(80):
        words = list(template)
        for pos in sorted(rng.sample(range(38), 4), reverse=True):
            words[pos : pos + 1] = rng.choice([[], ["x"], ["x", words[pos]]])
        words = ["before"] * rng.randrange(9) + words + ["after"]
        blocks = SequenceMatcher(None, words, template).get_matching_blocks()
        runs = [(start, size) for start, _, size in blocks if size >= 3]
        start, stop = runs[0][0], sum(runs[-1])
        score = sum(size for _, size in runs) / max(40, stop - start)
        texts.append(" ".join(words))
        expected += [(doc_id, start, stop - 1, score)] if score >= 0.88 else []
    notice = Template("made-up", " ".join(template), 0.88)
    result = scan_licenses(documents(enumerate(texts)), [], [notice])
    spans = result.selectExpr("doc_id", "inline(spans)")
    assert 20 < len(expected) < 80
    assert as_tuples(spans, "doc_id", "first_word", "last_word", "score") == expected


def test_restrictions_versions_and_spdx_identifiers_are_labelled(documents):
    notice = "GNU General Public License as published by the Free Software Foundation; either"
    cases = {
        "CC BY-NC-ND 4.0": "cc-by,cc-by-nc,cc-by-nc-nd",
        "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by,cc-by-nc,cc-by-nc-sa",
        f"the {notice} version 2 of the License": "gpl,gpl-2.0",
        f"the {notice} version 3 of the License": "gpl,gpl-3.0",
        "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-only": "gpl,gpl-2.0",
        "# SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by,cc-by-sa",
    }
    result = as_tuples(scan_licenses(documents(enumerate(cases))), "doc_id", "labels")
    assert result == list(enumerate(cases.values()))


def test_supports_custom_templates(documents):
    docs = documents([(1, "Top SECRET, not for resale"), (2, "not for sale")])
    result = scan_licenses(
        docs, [Template("secret", "Secret")], [Template("nfr", "not for resale")]
    )
    assert as_tuples(result, "base_labels", "labels") == [
        ("", ""),
        ("secret", "nfr,secret"),
    ]
    with pytest.raises(ValueError):
        scan_licenses(docs, [Template("blank", "...")])


def test_every_edge_case_row_is_reported(documents):
    rows = make_edge_case_rows() + [(None, "cc by"), (None, "cc by"), (5, "x cc by")]
    result = as_dicts(scan_licenses(documents(rows)))
    assert len(result) == len(rows)
    labelled = [row for row in result if row["labels"]]
    expected = [(None, 1, 0), (None, 1, 0), (5, 1, 1)]
    assert as_tuples(labelled, "doc_id", "n_base", "first_word") == expected


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licenses(no_docs).isEmpty()
