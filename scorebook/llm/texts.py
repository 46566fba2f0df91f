"""Helpers for processing document text with column expressions and size-limited Arrow batches."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# In Spark, `\s` matches exactly the ASCII whitespace characters `[\x20\x09-\x0D]`.
WHITESPACE_PATTERN = r"\s"
WORD_PATTERN = r"\S+"

_BATCH_BYTES, _BATCH_ROWS = 1 << 20, 4096


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def text_hash() -> Column:
    """Hash the `text` column to distinguish documents with duplicate or null ids."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    # `translate` is several times slower than `lower`, so use it only for non-ASCII text.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = _BATCH_BYTES,
    max_rows: int = _BATCH_ROWS,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most `max_bytes` of `column`. An oversized value gets its own batch."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            stop = np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                "right",
            )
            n_rows = int(np.clip(stop - start, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    added_schema: str,
    max_bytes: int = _BATCH_BYTES,
    max_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Replace a non-null string or binary `column` with the `added_schema` columns from `func`."""
    schema = StructType(
        [*df.drop(column).schema, *StructType.fromDDL(added_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes, max_rows, column):
            columns = [*batch.drop_columns([column]).columns, *func(batch[column])]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(compute_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_schema: str,
    max_bytes: int = _BATCH_BYTES,
    max_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Apply `map_column` to the `sanitized_text` of each row."""
    texts = df.withColumn("text", sanitized_text())
    return map_column(texts, "text", func, added_schema, max_bytes, max_rows)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the start offsets, followed by the total length."""
    _, offset_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from `data` and `offsets`. Inverse of `texts_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
