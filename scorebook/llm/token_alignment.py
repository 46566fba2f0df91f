"""Align two tokenizations of a corpus for cross-tokenizer model distillation.

A token of A and a token of B that end at the same byte offset form a link and mark a shared
boundary. The tokens between consecutive boundaries form a group, whose A and B sides decode to the
same bytes. Corpus-wide link counts give the best matching A token id for each B token id.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.byte_tokenizers import TokenRuns, load_byte_tokenizer
from scorebook.llm.texts import (
    bytes_to_texts,
    map_column,
    map_texts,
    slice_batches,
    texts_to_bytes,
)
from scorebook.session import share

_ALIGNMENT_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links binary"
_BYTES_PER_BATCH = 2 << 20
_LANE_TOKENS = 256
# Separators after an id in `groups`: within a side, at the end of a side, at the end of the text.
_A_SEPARATORS = (",", "|")
_B_SEPARATORS = (",", ";", "")


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the A and B tokens that share an end offset, in ascending order.

    `a_ends` and `b_ends` hold each token's exclusive end offset in bytes. `a_starts` and `b_starts`
    split the tokens into lanes, in which both sides begin at the same byte. This is a two-pointer
    merge vectorized across lanes: each step links the current tokens if their end offsets match,
    advances whichever side is not ahead, and drops finished lanes.
    """
    a_to_b = np.full(len(a_ends), -1)
    state = np.stack([a_starts[:-1], b_starts[:-1], a_starts[1:]])
    while (state := state.compress(state[0] < state[2], axis=1)).size:
        a_pos, b_pos, _ = state
        end_diff = a_ends[a_pos] - b_ends[b_pos]
        a_to_b[a_pos] = np.where(end_diff == 0, b_pos, -1)
        a_pos += end_diff <= 0
        b_pos += end_diff >= 0
    linked_indices = np.flatnonzero(a_to_b >= 0)
    return linked_indices, a_to_b[linked_indices]


def _lane_starts(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lane starts, one per document, splitting long ones to keep the merge vectorized."""
    a_candidates = np.union1d(
        a_bounds[a_bounds > 0], np.arange(_LANE_TOKENS, len(a_ends), _LANE_TOKENS)
    )
    b_indices = np.searchsorted(b_ends, a_ends[a_candidates - 1])
    is_shared = b_ends[b_indices] == a_ends[a_candidates - 1]
    return np.append(0, a_candidates[is_shared]), np.append(0, b_indices[is_shared] + 1)


class TokenizerPair:
    """Two tokenizers, A and B, each a byte-level `.json` vocabulary or a SentencePiece model.

    A link is packed into a single `link_type` integer as `a_id * len(b) + b_id`.
    """

    def __init__(self, a_path: str, b_path: str):
        self.a = load_byte_tokenizer(a_path)
        self.b = load_byte_tokenizer(b_path)
        self.link_type = np.dtype(
            "<u4" if len(self.a) * len(self.b) <= 1 << 32 else "<u8"
        )
        self._spellings = pa.array(
            [
                f"{token_id}{sep}"
                for sep in _A_SEPARATORS
                for token_id in range(len(self.a))
            ]
            + [
                f"{token_id}{sep}"
                for sep in _B_SEPARATORS
                for token_id in range(len(self.b))
            ],
            pa.large_string(),
        )

    def align(self, texts: pa.Array) -> list:
        """Compute the `align_tokens` output columns for a batch of texts."""
        a, b = self._encode(texts)
        a_ends = np.cumsum(self.a.token_lengths.take(a.ids), dtype=np.int64)
        b_ends = np.cumsum(self.b.token_lengths.take(b.ids), dtype=np.int64)
        a_linked, b_linked = find_shared_boundaries(
            a_ends, b_ends, *_lane_starts(a_ends, b_ends, a.bounds)
        )
        links = a.ids[a_linked].astype(self.link_type) * len(self.b) + b.ids[b_linked]
        link_bounds = np.searchsorted(a_linked, a.bounds)
        packed = bytes_to_texts(links, link_bounds * self.link_type.itemsize)
        # Tokens are never empty, so each shared boundary has exactly one link.
        counts = map(np.diff, (a.bounds, b.bounds, link_bounds, link_bounds))
        return [
            *counts,
            self._spell(a, b, a_linked, b_linked),
            packed.view(pa.large_binary()),
        ]

    def _encode(self, texts: pa.Array) -> tuple[TokenRuns, TokenRuns]:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        a = self.a.encode(prefixed)
        b = self.b.encode(prefixed)
        expected = prefixed.cast(pa.large_binary())
        is_lossless = pc.and_(
            pc.equal(self.a.decode(a), expected), pc.equal(self.b.decode(b), expected)
        )
        return a.only(np.asarray(is_lossless)), b.only(np.asarray(is_lossless))

    def _spell(
        self, a: TokenRuns, b: TokenRuns, a_linked: np.ndarray, b_linked: np.ndarray
    ) -> pa.Array:
        """Format `groups` by interleaving A and B ids and looking them up in `_spellings`."""
        a_entries = a.ids.astype(np.int32)
        a_entries[a_linked] += len(self.a)
        b_entries = b.ids.astype(np.int32) + len(_A_SEPARATORS) * len(self.a)
        b_entries[b_linked] += len(self.b)
        b_entries[np.unique(b.bounds)[1:] - 1] += len(self.b)
        run_lengths = np.diff([a_linked, b_linked], prepend=-1).T.ravel()
        a_mask = np.repeat(np.tile([True, False], len(a_linked)), run_lengths)
        entries = np.empty(len(a_mask), np.int32)
        entries[a_mask], entries[~a_mask] = a_entries, b_entries
        data, offsets = texts_to_bytes(self._spellings.take(entries))
        return bytes_to_texts(data, offsets[a.bounds + b.bounds])


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Encode each row's full `text`, prefixed with a space, with both tokenizers and align them.

    Returns `doc_id`, the token counts `n_a` and `n_b`, `n_groups`, `n_links`, the `groups` as
    decimal ids in the form `a1,a2|b1;a3|b2,b3`, and the `links` as a packed binary array of
    `pair.link_type`. Requires no shuffle.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its
    exact bytes. Special token strings are treated as plain text. `doc_id` is passed through, so it
    may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    shared_pair = share(docs.sparkSession, pair)
    df = docs.select("doc_id", "text")
    return map_texts(
        df,
        lambda texts: shared_pair.value.align(texts),
        _ALIGNMENT_SCHEMA,
        _BYTES_PER_BATCH,
    )


def count_links(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return the corpus-wide `count` of each linked (`a_id`, `b_id`) pair.

    `is_best` flags the highest count for each `b_id`, including ties. Rows are not deduplicated.
    """
    link_type, b_size = pair.link_type, len(pair.b)

    def count_batch_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 8 * _BYTES_PER_BATCH, column="links"):
            links, counts = pc.value_counts(
                _unpack_links(batch["links"], link_type)[0]
            ).flatten()
            yield pa.record_batch({"link": links.cast(pa.int64()), "count": counts})

    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return (
        aligned.select("links")
        .mapInArrow(count_batch_links, "link bigint, count bigint")
        .groupBy(
            F.expr(f"link DIV {b_size} AS a_id"), F.expr(f"link % {b_size} AS b_id")
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("is_best", F.col("count") == max_count)
    )


def score_links(
    aligned: DataFrame, counts: DataFrame, pair: TokenizerPair
) -> DataFrame:
    """Replace `links` with `n_best` (number of best links) and `count_sum` (sum of link counts).

    Links missing from `counts` contribute zero. In a linked pair, one token is a suffix of the
    other, so for any corpus the number of pairs is bounded by the number of suffixes in the two
    vocabularies. That is a few hundred thousand, so the lookup table fits in each task's memory.
    """
    link = (F.col("a_id") * len(pair.b) + F.col("b_id")).alias("link")
    table = counts.select(link, F.col("is_best").cast("bigint"), "count").toArrow()
    lookup = share(aligned.sparkSession, table)
    unpack = partial(_unpack_links, link_type=pair.link_type)

    def score_batch(packed: pa.Array) -> list:
        links, offsets = unpack(packed)
        indices = pc.index_in(links.astype(np.int64), lookup.value["link"])
        weights = (
            lookup.value[name].take(indices).fill_null(0)
            for name in ("is_best", "count")
        )
        return [np.diff(np.append(0, np.cumsum(values))[offsets]) for values in weights]

    added_schema = "n_best bigint, count_sum bigint"
    return map_column(aligned, "links", score_batch, added_schema, 2 * _BYTES_PER_BATCH)


def _unpack_links(
    packed: pa.Array, link_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts_to_bytes(packed)
    return data.view(link_type), offsets // link_type.itemsize
