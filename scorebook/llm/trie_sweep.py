"""Sweeping a sorted container of a burst trie into nodes, with a stack of one conversation."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

TURN_ID_BYTES = 16

_NODES_PER_BATCH = 16384
_COUNTS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)
_SWEPT = pa.schema(
    dict.fromkeys(_COUNTS, pa.int64())
    | {"ends": pa.list_(pa.int64()), "is_top": pa.bool_()}
)
SWEPT_COLUMNS = from_arrow_schema(_SWEPT)


@dataclass(slots=True)
class _OpenNode:
    """A node that later suffixes may still pass through. Its `children` are finished rows."""

    turn_id: bytes
    size: int
    ends: list[int] = field(default_factory=list)
    children: list[dict] = field(default_factory=list)

    def finish(self, depth: int) -> dict:
        members = len(self.ends) + sum(child["n_convs"] for child in self.children)
        saved_below = sum(child["saved_tokens"] for child in self.children)
        return {
            "conv_id": min(
                self.ends[:1] + [child["conv_id"] for child in self.children]
            ),
            "depth": depth,
            "n_convs": members,
            "n_children": len(self.children),
            "n_leaves": sum(child["n_leaves"] for child in self.children) or 1,
            "saved_tokens": (members - 1) * self.size + saved_below,
            "ends": self.ends,
        }

    def children_under(self, conv_id: int, is_top: bool = False) -> Iterator[dict]:
        return (
            child | {"parent_conv_id": conv_id, "is_top": is_top}
            for child in self.children
        )


def sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of rows that are sorted by `head`, `depth`, `suffix` and `conv_id`."""
    rows = (row for batch in batches for row in batch.to_pylist())
    under_heads = groupby(rows, itemgetter("head", "depth"))
    nodes = (node for head, suffixes in under_heads for node in _sweep(*head, suffixes))
    while some := list(islice(nodes, _NODES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(some, _SWEPT)


def _sweep(head: int, depth: int, suffixes: Iterable[dict]) -> Iterator[dict]:
    """In sorted order, a node is finished as soon as a suffix no longer starts with it."""
    above, stack = _OpenNode(b"", 0), []

    def finish_down_to(length: int) -> Iterator[dict]:
        while len(stack) > length:
            node = stack.pop()
            finished = node.finish(depth + len(stack))
            (stack[-1] if stack else above).children.append(finished)
            yield from node.children_under(finished["conv_id"])

    for row in suffixes:
        places = range(0, len(row["suffix"]), TURN_ID_BYTES)
        turn_ids = [row["suffix"][place : place + TURN_ID_BYTES] for place in places]
        shared = 0
        while (
            shared < min(len(stack), len(turn_ids))
            and stack[shared].turn_id == turn_ids[shared]
        ):
            shared += 1
        yield from finish_down_to(shared)
        if not shared:
            yield from above.children_under(head, is_top=True)
            above.children.clear()
        stack.extend(map(_OpenNode, turn_ids[shared:], row["sizes"][shared:]))
        stack[-1].ends.append(row["conv_id"])
    yield from finish_down_to(0)
    yield from above.children_under(head, is_top=True)
