"""Tests for applying decisions to documents across join strategies and with duplicate rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorebook.llm import decisions
from scorebook.llm.texts import text_hash


def make_decisions(docs):
    return docs.select(
        "doc_id", text_hash(), F.expr("coalesce(doc_id % 3, 2) AS wanted")
    )


@pytest.mark.parametrize(
    "fits, many",
    [(True, 2), (False, 2), (False, 99)],
    ids=["broadcast", "split", "shuffle"],
)
def test_all_join_strategies_return_same_rows(documents, monkeypatch, fits, many):
    monkeypatch.setattr(decisions, "fits_broadcast", lambda df: fits)
    monkeypatch.setattr(decisions, "_MANY", many)
    rows = [(n, f"text {n}") for n in range(9) for _ in range(n)] + [(None, None)] * 20
    docs = documents(rows)
    result = decisions.replicate_by_decisions(
        docs, make_decisions(docs), F.col("wanted")
    )

    expected = Counter(
        row for row in rows for _ in range(2 if row[0] is None else row[0] % 3)
    )
    assert Counter((row.doc_id, row.text) for row in result.collect()) == expected
    assert result.columns == docs.columns


def test_skewed_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(decisions, "fits_broadcast", lambda df: False)
    ids = spark.range(60_000, numPartitions=4)
    docs = ids.selectExpr("if(id % 3 = 0, 1, 2 + id) AS doc_id", "'text' AS text")
    result = decisions.replicate_by_decisions(
        docs, make_decisions(docs), F.col("wanted")
    )

    partitions_pdf = result.select(
        "doc_id", F.spark_partition_id().alias("task")
    ).toPandas()
    assert (
        partitions_pdf[partitions_pdf.doc_id == 1].task.value_counts().tolist()
        == [5000] * 4
    )
