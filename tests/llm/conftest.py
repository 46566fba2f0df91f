"""Document and message DataFrame fixtures."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorebook.llm.queries import read_documents
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
)

MESSAGE_SCHEMA = pa.schema(
    dict(conv_id="int64", turn="int64", role="string", text="string")
)


@pytest.fixture
def documents(spark):
    """Build a DataFrame of `(doc_id, text[, lang, source])` rows with conflicting extra columns."""

    def make_documents(rows):
        records = [
            dict(zip(DOCUMENT_SCHEMA.names, (*row, "en", "web"))) for row in rows
        ]
        df = spark.createDataFrame(
            pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
        ).coalesce(3)
        return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))

    return make_documents


@pytest.fixture
def messages(spark):
    """Build a DataFrame of `(conv_id, turn, role, text)` rows with conflicting extra columns."""
    conflicting_cols = "message parent link position text_hash depth size sizes ids heads block".split()

    def make_messages(rows):
        records = [dict(zip(MESSAGE_SCHEMA.names, row)) for row in rows]
        df = spark.createDataFrame(
            pa.Table.from_pylist(records, MESSAGE_SCHEMA)
        ).coalesce(3)
        return df.withColumns(dict.fromkeys(conflicting_cols, F.lit("extra")))

    return make_messages


@pytest.fixture
def odd_docs(documents):
    """A documents DataFrame in which nearly every row is an edge case."""
    return documents(make_edge_case_rows())


@pytest.fixture
def no_docs(documents):
    """An empty documents DataFrame."""
    return documents([])


@pytest.fixture
def usual_docs(spark, usual_dir):
    """A DataFrame of 1,000 generated documents."""
    return read_documents(spark, usual_dir)
