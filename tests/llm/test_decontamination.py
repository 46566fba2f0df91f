"""Phrase search and benchmark hits. The benchmark items are made up for the tests."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from scorebook.llm import positional_index, queries
from scorebook.llm.decisions import replicate_by_decisions
from scorebook.llm.decontamination import find_contamination
from scorebook.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    run_reference_sql,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import as_dicts, as_tuples, assert_same_rows


@pytest.fixture
def items(spark):
    def make_benchmark(rows):
        df = spark.createDataFrame(rows, "item_id bigint, text string")
        return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))

    return make_benchmark


def reference_phrase_search(words, phrase, slop):
    """Yield the shortest matching span at each start by trying all positions for the other terms."""
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        window = range(start + 1, min(start + len(phrase) + slop, len(words)))
        candidates = ([start, *rest] for rest in combinations(window, len(phrase) - 1))
        if stops := [
            indices[-1] + 1
            for indices in candidates
            if [words[i] for i in indices] == phrase
        ]:
            yield start, min(stops)


@pytest.mark.parametrize("slop, at_scale", [(0, False), (0, True), (2, False)])
def test_phrase_search_matches_brute_force(
    spark, documents, monkeypatch, slop, at_scale
):
    if at_scale:
        monkeypatch.setattr("scorebook.operators.rows.MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(positional_index, "_BITMAP_CELLS", 1)
    rng = random.Random(slop)
    texts = [rng.choices("abcd", [9, 4, 2, 1], k=rng.randrange(40)) for _ in range(60)]
    phrases = [rng.choices("abcde", [9, 4, 2, 1, 1], k=1 + n % 6) for n in range(40)]
    index = PositionalIndex.build(documents(enumerate(map(" ".join, texts))))
    phrases_df = spark.createDataFrame(
        enumerate([*phrases, []]), "phrase int, terms array<string>"
    )
    matches = index.search(phrases_df, slop).join(index.documents, "doc")
    assert as_tuples(matches, "phrase", "doc_id", "start", "stop") == [
        (phrase_id, doc_id, *span)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for span in reference_phrase_search(words, phrase, slop)
    ]


def test_persisted_index_supports_search_with_and_without_slop(
    spark, documents, items, tmp_path
):
    docs = documents(
        [
            (1, "So: ONE two-three, four five! Then six seven eight."),
            (2, "one two and three four"),
            (3, "one two three. Élan"),
            (4, "four three two one élan vital"),
        ]
    )
    PositionalIndex.build(docs, str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    benchmark = items(
        [(9, "One two three four five"), (10, "seven eight"), (None, "élan")]
    )

    exact = find_contamination(index, benchmark, window_words=4)
    spans = {
        row["doc_id"]: [tuple(s.values()) for s in row["spans"]]
        for row in as_dicts(exact)
    }
    assert spans == {1: [(1, 6), (8, 10)], 2: [], 3: [], 4: [(4, 5)]}
    assert as_tuples(exact, "n_hit", "items") == [
        (0, []),
        (0, []),
        (1, []),
        (7, [9, 10]),
    ]
    assert as_tuples(
        replicate_by_decisions(docs, exact, ~F.col("contaminated")), "doc_id"
    ) == [(2,), (3,)]
    with_slop = find_contamination(index, benchmark, window_words=4, slop=1)
    assert as_tuples(with_slop, "doc_id", "n_hit") == [(1, 7), (2, 5), (3, 0), (4, 1)]


def test_job_matches_reference_sql(spark, usual_dir, usual_docs):
    result = queries.contaminated_documents(spark, usual_dir)
    benchmark = spark.read.parquet(f"{usual_dir}/benchmark.parquet")
    expected = run_reference_sql(
        "contaminated_documents", usual_docs, benchmark=benchmark
    )
    assert_same_rows(result, expected)
    assert set(expected["contaminated"].to_pylist()) == {True, False}


def test_edge_cases_match_reference_sql(spark, odd_docs, items, tmp_path):
    passage = " ".join(generate_prose(4, 60_000).split()[-25:])
    benchmark = items(
        [
            (2, passage),
            (10, passage),
            (10, generate_prose(11)),
            (3, "ONE"),
            (4, None),
            (5, "?!"),
            (6, "k"),
        ]
        + [
            (7, "İzmİr"),
            (7, "İzmİr"),
            (None, generate_prose(98)),
            (8, generate_prose(12) + " and more"),
        ]
    )
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    result = as_dicts(queries.contaminated_documents(spark, str(tmp_path)))
    assert len(result) == len(make_edge_case_rows())
    assert_same_rows(
        result,
        run_reference_sql("contaminated_documents", odd_docs, benchmark=benchmark),
    )


@pytest.mark.parametrize("texts, benchmark", [([], [(1, "a b")]), (["a b", None], [])])
def test_empty_inputs_report_no_contamination(documents, items, texts, benchmark):
    result = find_contamination(
        PositionalIndex.build(documents(enumerate(texts))), items(benchmark)
    )
    assert as_tuples(result, "contaminated") == [(False,)] * len(texts)
