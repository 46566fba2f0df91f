"""Tests that exact deduplication compares bytes, regardless of the index layout."""

import pytest

from scorebook.llm import queries
from scorebook.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import run_reference_sql, generate_prose
from tests.support import as_dicts, as_tuples, assert_same_rows


def test_job_matches_reference_sql(spark, usual_dir, usual_docs):
    result = queries.exact_duplicate_groups(spark, usual_dir)
    assert_same_rows(result, run_reference_sql("exact_duplicate_groups", usual_docs))


def test_only_ascii_whitespace_runs_are_normalised(documents):
    equivalent_texts = ["a b", "a\tb", "a \r\n\x0b\x0c b", "a  b"]
    texts = [*equivalent_texts, " a b", "\na b", "a\xa0b", "A b", "", None, " "]
    result = as_tuples(
        find_exact_duplicates(documents(enumerate(texts))), "doc_id", "keep_id"
    )
    assert [keep_id for _, keep_id in result] == [0, 0, 0, 0, 4, 4, 6, 7, 8, 8, 10]


@pytest.mark.parametrize("key_bits", [1, 4, 62])
def test_handles_hash_collisions_bucket_splits_and_overflow(
    spark, documents, tmp_path, key_bits
):
    docs = documents(
        (n, generate_prose(0 if n % 3 == 0 else n % 200, 12)) for n in range(600, 0, -1)
    )
    result = find_exact_duplicates(
        docs, str(tmp_path), bucket_bytes=2000, key_bits=key_bits
    )
    assert_same_rows(
        result.drop("text_hash"), run_reference_sql("exact_duplicate_groups", docs)
    )

    entries = as_dicts(spark.read.parquet(str(tmp_path / "entries")))
    assert max(row["page"] for row in entries) > 5
    assert (max(row["link"] for row in entries) > 1) == (key_bits < 62)


def test_identical_rows_are_spread_across_pages(spark, tmp_path):
    docs = spark.range(2000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    result = find_exact_duplicates(docs, str(tmp_path), bucket_bytes=1000)
    assert as_tuples(result, "kept", "group_size") == [(False, 2000)] * 1999 + [
        (True, 2000)
    ]
    page_counts = spark.read.parquet(str(tmp_path / "entries")).groupBy("page").count()
    assert max(as_tuples(page_counts, "count")) <= (500,)


def test_hash_directory_doubles_only_for_overfull_buckets(spark, documents, tmp_path):
    find_exact_duplicates(
        documents((n, f"{n:0100}") for n in range(400)), str(tmp_path), 5000
    )
    directory = as_tuples(
        spark.read.parquet(f"{tmp_path}/directory"), "slot", "bucket", "depth"
    )
    depths = {depth for *_, depth in directory}
    assert len(depths) > 1
    assert [slot for slot, *_ in directory] == list(range(2 ** max(depths)))
    for slot, bucket, depth in directory:
        assert bucket == slot - slot % 2 ** (max(depths) - depth)
    bucket_counts = (
        spark.read.parquet(str(tmp_path / "entries")).groupBy("bucket").count()
    )
    assert max(as_tuples(bucket_counts, "count")) <= (5000 // 200,)


@pytest.mark.parametrize("bucket_bytes", [1 << 18, 500])
def test_edge_cases_keep_one_row_per_group(odd_docs, bucket_bytes):
    result = (
        find_exact_duplicates(odd_docs, bucket_bytes=bucket_bytes)
        .drop("text_hash")
        .toArrow()
    )
    expected = run_reference_sql("exact_duplicate_groups", odd_docs)
    assert_same_rows(result.drop_columns("kept"), expected.drop_columns("kept"))
    canonical_rows = [row for row in result.to_pylist() if row["kept"]]
    assert all(row["doc_id"] == row["keep_id"] for row in canonical_rows)
    assert as_tuples(canonical_rows, "text_sha256") == sorted(
        set(as_tuples(result, "text_sha256"))
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
