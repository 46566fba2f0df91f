"""Tests for per-stage decisions and the end-to-end pipeline. Low-quality texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorebook.llm import queries
from scorebook.llm.decisions import replicate_by_decisions
from scorebook.llm.tokens import tokenizer_file
from scorebook.sources.folders import materialize
from tests.llm.corpus import make_edge_case_rows, generate_prose, tokenize_full_texts
from tests.support import as_dicts, as_tuples


def run_stages(spark, docs) -> dict[str, list[dict]]:
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), "test")
        results[name] = as_dicts(docs)
    return results


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_decisions_are_applied_to_matching_rows(
    documents, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("scorebook.operators.rows.MAX_BROADCAST_BYTES", broadcast_bytes)
    cases = [
        (1, "a", 1),
        (1, "b", 0),
        (None, "a", 3),
        (2, None, 2),
        (3, "c", 0),
        (3, "c", 1),
    ]
    docs = documents(
        (doc_id, text, str(copies), None) for doc_id, text, copies in cases
    )
    decisions = docs.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"))
    replicated = replicate_by_decisions(docs, decisions, F.col("lang"))
    assert replicated.dtypes == docs.dtypes
    actual = Counter(as_tuples(replicated, "doc_id", "text"))
    assert actual == {(1, "a"): 1, (None, "a"): 3, (2, None): 2, (3, "c"): 1}


def test_each_stage_removes_only_expected_rows(spark, documents):
    synthetic_rows = [
        (n, generate_prose(n, 400), "en", f"s{n % 3}") for n in range(100, 160)
    ] + [
        (200, generate_prose(200).replace(" ", "$$$ "), "en", "s0"),
        (201, generate_prose(100, 400).replace(" ", "  "), "en", "s0"),
        (202, generate_prose(4, 60_000) + " Appendix.", "de", "s1"),
    ]
    rows = make_edge_case_rows() + synthetic_rows
    results = run_stages(spark, documents(rows))
    remaining = [Counter(row[0] for row in rows)]
    remaining += [
        Counter(row["doc_id"] for row in output) for output in results.values()
    ]
    assert remaining[0] - remaining[1] == Counter([1, 2, 3, 5, 6, 7, 200])
    assert remaining[1] - remaining[2] == Counter([10, 11, 11, None, 201])
    assert remaining[2] - remaining[3] == Counter([202])
    copies = Counter(as_tuples(results["source_mixing"], "doc_id", "text"))
    assert set(remaining[4]) <= set(remaining[3]) and max(copies.values()) == 3

    texts = [row["text"] for row in results["source_mixing"]]
    encoded = tokenize_full_texts(tokenizer_file(queries.PACKING_TOKENIZER), texts, 1)
    assert sum(row["length"] for row in results["best_fit_packing"]) == sum(
        map(len, encoded)
    )


def test_empty_input_returns_no_rows_at_any_stage(spark, no_docs):
    assert not any(run_stages(spark, no_docs).values())


def test_pipeline_packs_only_filtered_and_deduplicated_documents(spark, small_dir):
    pieces = as_dicts(corpus_pipeline.run(spark, small_dir))
    texts = dict(as_tuples(queries.read_documents(spark, small_dir), "doc_id", "text"))
    packed = [
        tuple(texts[doc_id].split()) for doc_id in {row["doc_id"] for row in pieces}
    ]
    assert len(packed) == len(set(packed)) > len(texts) / 3
    assert min(map(len, packed)) >= 20
    sequence_ids = {row["sequence_id"] for row in pieces}
    assert len(sequence_ids) <= sum(row["length"] for row in pieces) / 4096 + 2
