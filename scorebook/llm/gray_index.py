"""Hamming-distance similarity join on 64-bit fingerprints, using a tree in Gray code order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Neighbours in Gray order share most of their leading bits. Each node covers a
contiguous range and stores a `mask` of the positions its keys agree on and the `bits` there. Masks
only gain positions with depth, so the distance between two nodes is a lower bound for their
descendants, and the pair is pruned once it exceeds the limit.

Leading bits alone prune too little on a large corpus. However, fingerprints within distance d match
on at least one of d + 1 bands, so one tree is built per band, with fingerprints rotated to put that
band first. Each tree also prunes pairs that differ in the leading band, with no false negatives.

The upper levels are DataFrames traversed with joins. Within a page (a range of bounded length), the
traversal continues inside a single task. Dense regions simply produce more pages.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.models.networks import merge_labels
from scorebook.operators.numbering import with_row_index
from scorebook.sources.folders import Scratch

_PAGE_FANOUT = 4
_NODE_PAIRS_PER_BATCH = 1 << 14

_Level = tuple[np.ndarray, np.ndarray]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    page_size: int = 5000,
    fanout: int = 32,
) -> DataFrame:
    """Return edges `(a, b)` spanning the connected components of distinct `fingerprint` values.

    Two values are linked if their Hamming distance is at most `max_distance`. The links for each
    page pair are reduced to one edge per value, which avoids quadratic output for dense clusters.
    The result reads from `scratch`.
    """
    if not 0 <= max_distance < 64 or page_size < 1 or fanout < 2:
        raise ValueError(
            "expected a distance from 0 to 63, and room in pages and nodes"
        )
    ordered = _sort_by_gray_rank(fingerprints, max_distance + 1)
    schema = "band int, mask bigint, bits bigint, keys array<bigint>"
    pages = with_row_index(
        ordered.mapInArrow(partial(_split_into_pages, page_size), schema),
        "node",
        scratch.hold,
    )
    pairs = _find_candidate_page_pairs(pages, max_distance, fanout)
    for side in "ab":
        keys = pages.selectExpr(f"node AS {side}", f"keys AS {side}_keys")
        pairs = pairs.join(keys.hint("merge"), side)
    search = partial(_search_page_pairs, max_distance)
    return pairs.select("band", "a_keys", "b_keys").mapInArrow(
        search, "a bigint, b bigint"
    )


def _sort_by_gray_rank(fingerprints: DataFrame, n_bands: int) -> DataFrame:
    offset = f"band * {64 // n_bands}"
    rotated = f"shiftleft(fingerprint, {offset}) | shiftrightunsigned(fingerprint, 64 - {offset})"
    rows = fingerprints.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1)))
    )
    rows = rows.selectExpr("band", f"{rotated} AS key").withColumn("rank", F.col("key"))
    # Decode the Gray code with a prefix XOR: each rank bit is the parity of the bits down to it.
    for shift in (1, 2, 4, 8, 16, 32):
        rows = rows.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    # Sorting by signed rank starts halfway through the order, which is safe because it is cyclic.
    return rows.orderBy("band", "rank").drop("rank")


def _split_into_pages(
    page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands = batch["band"].to_numpy()
        keys = batch["key"].to_numpy()
        starts = np.union1d(
            np.arange(0, len(keys), page_size), np.flatnonzero(np.diff(bands)) + 1
        )
        mask, bits = _build_parent_level((np.full_like(keys, -1), keys), starts)
        pages = pa.ListArray.from_arrays(
            np.append(starts, len(keys)).astype(np.int32), keys
        )
        yield pa.record_batch(
            {"band": bands[starts], "mask": mask, "bits": bits, "keys": pages}
        )


def _build_parent_level(children: _Level, starts: np.ndarray) -> _Level:
    """Compute the masks and bits of the parent nodes whose children begin at `starts`."""
    mask, bits = children
    all_set = np.bitwise_and.reduceat(bits, starts)
    any_set = np.bitwise_or.reduceat(bits, starts)
    return np.bitwise_and.reduceat(mask, starts) & ~(all_set ^ any_set), all_set


def _find_candidate_page_pairs(
    pages: DataFrame, max_distance: int, fanout: int
) -> DataFrame:
    """Return the page pairs `a <= b` within each `band` that are not pruned at any tree level."""
    levels = [pages.drop("keys")]
    n_pages = pages.count()
    while fanout ** len(levels) < n_pages:
        parents = levels[-1].groupBy("band", F.expr(f"node DIV {fanout}").alias("node"))
        shared_mask = F.expr("bit_and(mask) & ~(bit_and(bits) ^ bit_or(bits))")
        levels.append(
            parents.agg(shared_mask.alias("mask"), F.bit_and("bits").alias("bits"))
        )

    diff_bits = "((a_bits ^ b_bits) & a_mask & b_mask)"
    band_diff = f"shiftrightunsigned({diff_bits}, {64 - 64 // (max_distance + 1)})"
    roots = pages.sparkSession.range(max_distance + 1, numPartitions=1)
    pairs = roots.selectExpr("int(id) AS band", "0L AS a", "0L AS b")
    for nodes in reversed(levels):
        for side in "ab":
            side_cols = (
                f"{name} AS {side}_{name}" for name in ("node", "mask", "bits")
            )
            children = nodes.selectExpr(
                "band", f"node DIV {fanout} AS {side}", *side_cols
            )
            pairs = pairs.join(children, ["band", side])
        pairs = pairs.where(
            f"a_node <= b_node AND {band_diff} = 0 AND bit_count({diff_bits}) <= {max_distance}"
        ).selectExpr("band", "a_node AS a", "b_node AS b")
    return pairs


def _search_page_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for band, *pages in zip(
            batch["band"].to_pylist(), batch["a_keys"], batch["b_keys"]
        ):
            a, b = (page.values.to_numpy().view(np.uint64) for page in pages)
            offset = np.uint64(band * (64 // (max_distance + 1)))
            keys = np.concatenate([a, b])
            unrotated = (keys >> offset) | (
                keys << ((np.uint64(64) - offset) % np.uint64(64))
            )
            values, inverse = np.unique(unrotated.view(np.int64), return_inverse=True)
            labels = np.arange(len(values))
            for a_indices, b_indices in _find_close_key_pairs(a, b, max_distance):
                labels = merge_labels(
                    labels, inverse[np.stack([a_indices, len(a) + b_indices])]
                )
            is_non_root = labels != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[labels[is_non_root]], "b": values[is_non_root]}
            )


def _find_close_key_pairs(
    a: np.ndarray, b: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of linked keys in two pages, searching depth-first to limit memory use."""
    levels = [[(~np.zeros_like(keys), keys) for keys in (a, b)]]
    while any(len(bits) > 1 for _, bits in levels[-1]):
        levels.append(
            [
                _build_parent_level(n, np.arange(0, len(n[1]), _PAGE_FANOUT))
                for n in levels[-1]
            ]
        )
    band_shift = np.uint64(64 - 64 // (max_distance + 1))
    a_child, b_child = np.divmod(np.arange(_PAGE_FANOUT**2), _PAGE_FANOUT)

    stack = [(len(levels) - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, i, j = stack.pop()
        (a_mask, a_bits), (b_mask, b_bits) = levels[level]
        in_bounds = (i < len(a_bits)) & (j < len(b_bits))
        i, j = i[in_bounds], j[in_bounds]
        diff_bits = (a_bits[i] ^ b_bits[j]) & a_mask[i] & b_mask[j]
        is_close = (diff_bits >> band_shift == 0) & (
            np.bitwise_count(diff_bits) <= max_distance
        )
        i, j = i[is_close], j[is_close]
        if level == 0:
            yield i, j
            continue
        for start in range(0, len(i), _NODE_PAIRS_PER_BATCH):
            batch_slice = slice(start, start + _NODE_PAIRS_PER_BATCH)
            child_i = (i[batch_slice, None] * _PAGE_FANOUT + a_child).ravel()
            child_j = (j[batch_slice, None] * _PAGE_FANOUT + b_child).ravel()
            stack.append((level - 1, child_i, child_j))
