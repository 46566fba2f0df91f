"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scorebook.llm.gray_index import find_spanning_edges
from scorebook.llm.texts import map_texts, text_hash
from scorebook.models.networks import connected_components
from scorebook.operators.rows import lookup_join, salted_join
from scorebook.sources.folders import Scratch, materialize

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text: the bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. Ties leave a bit
    unset. Text shorter than `shingle_words` forms a single shingle; text with no words returns zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(batch, bitorder="little").reshape(-1, 64).sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    fingerprints = [
        fingerprint(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return [np.array(fingerprints, np.uint64).view(np.int64)]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **index_shape: int
) -> DataFrame:
    """Group rows into connected components, linking fingerprints at most `max_distance` bits apart.

    Returns one row per input row with `doc_id`, the `fingerprint` of its full `text` as 16 hex
    digits, `component_id` (the smallest id in the component), `component_size`, `kept` and
    `text_hash`. Exactly one row per component is marked `kept`: the one with the smallest id, even
    if that row is duplicated. A row with a null id is kept only if all ids in its component are
    null. Null, empty and blank texts have fingerprint zero, which is matched like any other. Other
    columns are ignored, and empty input returns no rows.

    Only distinct fingerprints are indexed, so exact duplicates add no search cost. `index_shape`
    forwards `page_size` and `fanout` to the index and does not affect the result.
    """
    texts = docs.select("doc_id", text_hash(), "text")
    hashed = map_texts(
        texts, partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )
    fingerprints = materialize(
        hashed.withColumn("row", F.monotonically_increasing_id()), "fingerprints"
    )
    with Scratch("simhash") as scratch:
        distinct_fingerprints = fingerprints.select("fingerprint").distinct()
        edges = find_spanning_edges(
            distinct_fingerprints, max_distance, scratch, **index_shape
        )
        labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = lookup_join(fingerprints, labels, "fingerprint", "row").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    components = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.expr("min_by(row, struct(doc_id IS NULL, doc_id, text_hash, row))").alias(
            "kept_row"
        ),
    )
    return salted_join(members, components, "component", "row").selectExpr(
        "doc_id",
        "format_string('%016x', fingerprint) AS fingerprint",
        "component_id",
        "component_size",
        "row = kept_row AS kept",
        "text_hash",
    )
