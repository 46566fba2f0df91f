"""Store a corpus as one concatenated token id array, with Elias-Fano encoded document boundaries.

Directory layout:

    shards/<name>.ids     token ids: little-endian, unsigned, 16 bits if the vocabulary allows
    shards/<name>.index   a header, then Elias-Fano encoded document boundaries and doc ids
    manifest/             Parquet: each shard's name, size and global start offset

Each task attempt writes shards under unique names, and only those listed in the manifest, which is
written last, are committed. A lost executor therefore leaves at worst an orphaned file.
"""

import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import elias_fano
from scorebook.llm.texts import slice_batches, text_hash, sanitized_text
from scorebook.llm.tokens import TEXT_BYTES_PER_CALL, DocumentEncoder, ids_crc32
from scorebook.operators.numbering import sum_preceding_partitions
from scorebook.session import share
from scorebook.sources.folders import Location, staged, write_and_read

# Magic bytes, bytes per token id, number of null-id documents (stored first), minimum doc id.
_HEADER_FORMAT = "<4sBIq"
_MAGIC_BYTES = b"EFT1"
_IDS_PER_READ = 1 << 20
_DOCUMENTS_PER_SELECT = 4096

_Document = tuple[int | None, np.ndarray]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize `text`, write the ids to a new store in `doc_id` order, and return the manifest.

    Each document ends with `eos_id`, so a null or empty text is stored as just that id. Documents
    never span shards: a shard is closed after the document that brings it to `shard_tokens`. Every
    row is stored; null ids sort first, and rows with the same id are ordered by text hash. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    store = Location(spark, folder)
    if (store / "manifest").names():
        raise FileExistsError(f"{folder} already holds a token store")
    (store / "shards").make_folder()
    shards_uri = (store / "shards").uri()
    encoder = share(spark, DocumentEncoder(tokenizer_path, eos_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = chain.from_iterable(
            zip(batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"]))
            for batch in slice_batches(batches, TEXT_BYTES_PER_CALL)
        )
        start = 0
        for first_doc in documents:
            shard = _write_shard(
                shards_uri, chain([first_doc], documents), shard_tokens
            )
            yield pa.RecordBatch.from_pylist([shard | {"start": start}])
            start += shard["n_tokens"]

    shard_metadata = (
        docs.select(F.col("doc_id").cast("bigint"), text_hash(), sanitized_text())
        .orderBy("doc_id", "text_hash")
        .mapInArrow(
            write_partition,
            "shard string, n_docs bigint, n_tokens bigint, start bigint",
        )
        .withColumn("range", F.spark_partition_id())
    )
    with staged(shard_metadata) as shards:
        start = F.col("start") + sum_preceding_partitions(
            shards, F.col("range"), F.col("n_tokens")
        )
        manifest = shards.withColumn("start", start).drop("range").hint("rebalance")
        return write_and_read(manifest, store / "manifest")


def _write_shard(
    shards_uri: str, documents: Iterator[_Document], shard_tokens: int
) -> dict:
    fs, folder = FileSystem.from_uri(shards_uri)
    name = uuid.uuid4().hex
    bounds, doc_ids = array("Q", [0]), array("q")
    with fs.open_output_stream(f"{folder}/{name}.ids", buffer_size=1 << 20) as stream:
        for doc_id, ids in documents:
            stream.write(ids.tobytes())
            bounds.append(bounds[-1] + len(ids))
            if doc_id is not None:
                doc_ids.append(doc_id)
            if bounds[-1] >= shard_tokens or len(bounds) == elias_fano.MAX_VALUES:
                break
    n_docs = len(bounds) - 1
    min_doc_id = doc_ids[0] if doc_ids else 0
    with fs.open_output_stream(f"{folder}/{name}.index") as stream:
        stream.write(
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC_BYTES,
                ids.itemsize,
                n_docs - len(doc_ids),
                min_doc_id,
            )
        )
        stream.write(elias_fano.encode(np.asarray(bounds)))
        stream.write(
            elias_fano.encode((np.asarray(doc_ids) - min_doc_id).view(np.uint64))
        )
    return {"shard": name, "n_docs": n_docs, "n_tokens": bounds[-1]}


class Shard:
    """Random access to a shard's documents by position. Does not require a Spark session."""

    def __init__(self, shards_uri: str, name: str):
        self._system, folder = FileSystem.from_uri(shards_uri)
        self._path = f"{folder}/{name}"
        with self._system.open_input_stream(f"{self._path}.index") as stream:
            index = stream.read()
        magic, self._id_bytes, self._unnamed, self._lowest = struct.unpack_from(
            _HEADER_FORMAT, index
        )
        if magic != _MAGIC_BYTES:
            raise ValueError(f"{self._path}.index is not the index of a token shard")
        self._bounds = elias_fano.EliasFano(index, struct.calcsize(_HEADER_FORMAT))
        self._doc_ids = elias_fano.EliasFano(index, self._bounds.end)

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        return self.ids(*self.bounds(position, position + 1))

    def bounds(self, first: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents `[first, stop)`, plus the final end offset."""
        return self._bounds.select(first, stop + 1).astype(np.int64)

    def doc_ids(self, first: int, stop: int) -> list[int | None]:
        """Return the doc ids at positions `[first, stop)`."""
        id_deltas = self._doc_ids.select(
            max(first - self._unnamed, 0), max(stop - self._unnamed, 0)
        )
        return [None] * (stop - first - len(id_deltas)) + (
            id_deltas.view(np.int64) + self._lowest
        ).tolist()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the slice `[start, end)` of the shard's token id array."""
        with self._system.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at(
                int(end - start) * self._id_bytes, int(start) * self._id_bytes
            )
        return np.frombuffer(data, f"<u{self._id_bytes}", end - start)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and `ids`.

    `start` is the document's global token offset. The checksum is computed from the ids on read.
    """
    store = Location(spark, folder)
    manifest = spark.read.parquet((store / "manifest").path).select("shard", "start")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, (store / "shards").uri()),
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>",
    )


def _read_shards(
    shards_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = Shard(shards_uri, entry["shard"])
        first = 0
        while first < len(shard):
            bounds = shard.bounds(first, min(first + _DOCUMENTS_PER_SELECT, len(shard)))
            bounds = bounds[
                : max(np.searchsorted(bounds, bounds[0] + _IDS_PER_READ), 2)
            ]
            ids, offsets = shard.ids(bounds[0], bounds[-1]), bounds - bounds[0]
            stop = first + len(bounds) - 1
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard.doc_ids(first, stop), pa.int64()),
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids_crc32": [
                        ids_crc32(tokens) for tokens in np.split(ids, offsets[1:-1])
                    ],
                    "ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.astype(np.int32)
                    ),
                }
            )
            first = stop
