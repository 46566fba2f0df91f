"""Pack tokenized documents into as few fixed-size training sequences as possible.

Pieces of equal length are interchangeable, so Spark counts them by length and a packing plan is
built from that histogram. Each piece is then assigned to the plan's next free slot for its length.
Packing is global across the corpus, which avoids an underfilled sequence at the end of each
partition.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.packing_plan import Pattern, plan_sequences
from scorebook.llm.texts import slice_batches, sanitized_text
from scorebook.llm.tokens import TEXT_BYTES_PER_CALL, DocumentEncoder, ids_crc32
from scorebook.operators.numbering import pick
from scorebook.session import share
from scorebook.sources.folders import materialize

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize `text` and pack the documents into sequences of at most `capacity` tokens.

    `end_id` is appended to each document, so a null or empty text yields only that token. Only
    documents longer than `capacity` are split, into full-length pieces and a remainder. Every row
    is packed, including duplicates and rows with a null `doc_id`. Other columns are ignored, and
    empty input returns no rows.

    Returns one row per piece with `doc_id`, `piece`, `start` within the document, `length`,
    `ids_crc32`, `ids`, `sequence_id` and `offset` within the sequence. `ids` holds little-endian
    unsigned 16-bit integers, or 32-bit if the vocabulary requires it.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = share(docs.sparkSession, DocumentEncoder(tokenizer_path, end_id))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT_BYTES_PER_CALL):
            encoded = encoder.value.encode(batch["text"])
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append(
                        (
                            doc_id,
                            piece,
                            start,
                            len(part),
                            ids_crc32(part),
                            part.tobytes(),
                        )
                    )
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    pieces = materialize(
        texts.mapInArrow(tokenize_and_split, from_arrow_schema(_PIECES_SCHEMA)),
        "pieces",
    )
    return place_pieces(pieces, capacity, order=["doc_id", "piece", "ids_crc32"])


def place_pieces(pieces: DataFrame, capacity: int, order: Sequence[str]) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` from 1 to `capacity`.

    The `order` columns determine slot assignment among pieces of equal length. The n pieces of each
    length are ranked in sqrt(n) hash buckets, so no single task has to process all of them.
    """
    counts = dict(pieces.groupBy("length").count().collect())
    # Like the histogram, the slot table is bounded by the capacity regardless of corpus size.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(counts, capacity))
    )
    join_condition = F.expr(
        "length = slot_length AND rank BETWEEN first_rank AND last_rank"
    )
    rows = pieces.select(
        "length", F.struct(*order).alias("order"), F.struct("*").alias("piece")
    )
    return (
        _rank_within_length(rows, counts)
        .join(F.broadcast(slots), join_condition)
        .select(
            "piece.*",
            F.expr("first_sequence + (rank - first_rank) DIV each").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % each * length").alias(
                "offset"
            ),
        )
    )


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    n_buckets = [
        isqrt(counts.get(length, 1)) for length in range(max(counts, default=0) + 1)
    ]
    bucketed = pieces.withColumn(
        "lane", F.pmod(F.xxhash64("order"), pick(n_buckets, F.col("length")))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", (running_total - F.col("count")).alias("lane_start"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("order")) - 1
    )
    with_offsets = bucketed.join(bucket_offsets, ["length", "lane"])
    return with_offsets.withColumn("rank", F.col("lane_start") + rank_in_bucket)


def _build_slot_table(plan: Sequence[Pattern]) -> pa.Table:
    """Map ranges of piece ranks to sequence positions, with one row per pattern and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * repeats
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length] - 1,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += repeats
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    return pa.Table.from_pylist([dict(zip(_SLOT_COLUMNS, row)) for row in rows], schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
