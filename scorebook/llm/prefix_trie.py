"""The trie of conversations that open with the same turns, built as a burst trie.

Training on the trie instead of on each conversation computes every shared opening once.

A burst trie (Heinz, Zobel and Williams, 2002) has real nodes, its heads, only near the top. Below
them hang containers with the remaining turns of their conversations. A container that holds too
many bursts: it becomes a head, and its conversations move on to one container per next turn. The
containers that remain are small, so each is sorted and swept into nodes within one task, and only
their totals go back up to the heads. Texts are reduced to ids where they are read and never move.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.texts import whole_text
from scorebook.llm.trie_sweep import SWEPT_COLUMNS, TURN_ID_BYTES, sweep_containers
from scorebook.operators.batches import fold_groups
from scorebook.operators.rows import append_by_name, lookup_join
from scorebook.sources.folders import Scratch, materialize

NODE = ["conv_id", "depth"]
NODE_COLUMNS = [
    *NODE,
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]

_MOST_LEVELS_AT_ONCE = 256
_IDS_PER_BLOCK_BITS = 12


@dataclass(frozen=True)
class PrefixTrie:
    """A node is named by its smallest member, `conv_id`, and by its `depth`, the number of turns.

    `nodes` also has `parent_conv_id`, the numbers of members and of children, `n_convs` and
    `n_children`, and two sums over the node's subtree: its childless nodes, `n_leaves`, and
    `saved_tokens`, which is each node's size times the members that need not repeat it.

    `ends` lists the conversations that end at a node, as sorted `conv_ids`. Any number may end at a
    head, so a head has one row for each `block` of neighbouring ids. Other nodes have at most one
    row, whose `block` is null.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """The `nodes` with `ends_sha256`: the hash of their `ends`, ascending and comma-joined."""
        listed = self.ends.select(
            *NODE, "block", F.array_join("conv_ids", ",").alias("listed")
        )
        whole = listed.where("block IS NULL").select(
            *NODE, F.sha2("listed", 256).alias("digest")
        )
        blocks = listed.where("block IS NOT NULL").withColumn(
            "node", F.concat_ws("/", *NODE)
        )
        schema = "conv_id bigint, depth bigint, digest string"
        streamed = fold_groups(
            blocks.repartition("node"), "node", _digest, schema, ["block"]
        )
        digests = whole.unionByName(streamed.drop("node")).hint("merge")
        return self.nodes.join(digests, NODE, "left").selectExpr(
            *NODE_COLUMNS, "coalesce(digest, sha2('', 256)) AS ends_sha256"
        )


def build_prefix_trie(
    messages: DataFrame,
    conv_ids: DataFrame | None = None,
    size: Column | None = None,
    container_size: int = 128,
) -> PrefixTrie:
    """The trie of the conversations in `messages` (`conv_id`, `turn`, `role`, `text`).

    Each distinct sequence of first turns, by role and whole text, is a node below a root without
    text. `conv_ids` may name further conversations, which have no turns and end at the root. The
    `size` of a turn is by default the code points of its text. A container bursts when it has more
    than `container_size` conversations; that number never changes the result.

    A null role or text is empty. Null turns come first, rows that share a turn are ordered by a
    hash of role and text, and a repeated row is one more turn. Rows without `conv_id` belong to no
    conversation. Other columns are ignored. Without any conversation there is not even a root.
    A conversation is one record here, of 24 bytes a turn.
    """
    if container_size < 1:
        raise ValueError("a container must have room for a conversation")
    with Scratch("bursts") as scratch:
        records = scratch.hold(_records(messages, conv_ids, size))
        placed = materialize(_burst(records, container_size, scratch), "containers")
    ends_at_head = F.size("heads") > F.size("sizes")
    swept = materialize(_sweep(placed.where(~ends_at_head)), "nodes")
    heads = _sum_up(_heads(placed), swept.where("is_top"))

    block = F.shiftright("conv_id", _IDS_PER_BLOCK_BITS).alias("block")
    head_ends = (
        placed.where(ends_at_head)
        .groupBy(
            F.element_at("heads", -1).conv_id.alias("head"),
            F.size("sizes").alias("n"),
            block,
        )
        .agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
        .selectExpr("head AS conv_id", "bigint(n) AS depth", "block", "conv_ids")
    )
    swept_ends = swept.where("size(ends) > 0").selectExpr(*NODE, "ends AS conv_ids")
    nodes = heads.select(NODE_COLUMNS).unionByName(swept.select(NODE_COLUMNS))
    return PrefixTrie(nodes, append_by_name([head_ends, swept_ends]))


def _records(
    messages: DataFrame, conv_ids: DataFrame | None, size: Column | None
) -> DataFrame:
    """Each conversation's turn `ids`, end to end, and their `sizes`."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = whole_text()
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turn_id = F.substring(F.unhex(F.sha2(content, 256)), 1, TURN_ID_BYTES)
    size = F.length(text) if size is None else F.coalesce(size, F.lit(0))
    entry = F.struct("turn", turn_id.alias("id"), size.cast("bigint").alias("size"))
    conv_id = F.col("conv_id").cast("bigint")
    rows = [messages.select(conv_id, entry.alias("entry"))]
    rows += [] if conv_ids is None else [conv_ids.select(conv_id)]
    return (
        append_by_name(rows)
        .where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("entry")).alias("turns"))
        .selectExpr(
            "conv_id",
            "unhex(array_join(transform(turns.id, id -> hex(id)), '')) AS ids",
            "turns.size AS sizes",
        )
    )


def _burst(records: DataFrame, container_size: int, scratch: Scratch) -> DataFrame:
    """Add the `heads` above each conversation, from the root down, as `conv_id` and `n_convs`.

    Only conversations whose container has just burst are looked at again. Each pass follows them
    four times as far down as the one before, so a long shared opening takes few passes.
    """
    smallest, count = records.agg(F.min("conv_id"), F.count("*")).first()
    root = F.struct(F.lit(smallest), F.lit(count)).cast(
        "struct<conv_id bigint, n_convs bigint>"
    )
    moving = records.withColumn("heads", F.array(root))
    settled = []
    depth, levels = 1, 1
    while True:
        visits = _containers_below(moving, depth, levels)
        oversized = scratch.hold(
            visits.groupBy("container")
            .agg(
                F.expr(
                    "named_struct('conv_id', min(conv_id), 'n_convs', count(*)) AS head"
                )
            )
            .where(F.col("head.n_convs") > container_size)
        )
        if oversized.isEmpty():
            return append_by_name([*settled, moving])
        passed = (
            lookup_join(visits, oversized, "container", "conv_id")
            .where("head IS NOT NULL")
            .groupBy("conv_id")
            .agg(F.expr("sort_array(collect_list(struct(depth, head))).head AS passed"))
        )
        moved = scratch.hold(
            moving.join(passed.hint("merge"), "conv_id", "left")
            .withColumn("heads", F.expr("concat(heads, coalesce(passed, array()))"))
            .drop("passed")
        )
        depth = depth + levels
        levels = min(4 * levels, _MOST_LEVELS_AT_ONCE)
        settled.append(moved.where(F.size("heads") < depth))
        moving = moved.where(F.size("heads") == depth)


def _containers_below(rows: DataFrame, depth: int, levels: int) -> DataFrame:
    """The `container` that each conversation is in at `depth`, and those it would move on to."""
    turns = (
        f"substring(ids, {(depth - 1) * TURN_ID_BYTES + 1}, steps * {TURN_ID_BYTES})"
    )
    most_steps = f"least({levels}, size(sizes) - {depth - 1})"
    return (
        rows.where(F.size("sizes") >= depth)
        .selectExpr("*", f"explode(sequence(1, {most_steps})) AS steps")
        .selectExpr(
            "conv_id",
            f"{depth - 1} + steps AS depth",
            f"struct(element_at(heads, -1).conv_id, unhex(sha2({turns}, 256))) AS container",
        )
    )


def _sweep(contained: DataFrame) -> DataFrame:
    """The nodes within all containers. Those right below a head are marked `is_top`."""
    suffixes = contained.selectExpr(
        "element_at(heads, -1).conv_id AS head",
        "size(heads) AS depth",
        f"substring(ids, (size(heads) - 1) * {TURN_ID_BYTES} + 1) AS suffix",
        "conv_id",
        "slice(sizes, size(heads), size(sizes)) AS sizes",
    )
    return (
        suffixes.repartition("head", "depth", F.substring("suffix", 1, TURN_ID_BYTES))
        .sortWithinPartitions("head", "depth", "suffix", "conv_id")
        .mapInArrow(sweep_containers, SWEPT_COLUMNS)
    )


def _heads(placed: DataFrame) -> DataFrame:
    """Each head, as its smallest member sees it, with the `path` of heads from the root to it."""
    visits = placed.select("*", F.posexplode("heads").alias("depth", "head"))
    return visits.where("head.conv_id = conv_id").selectExpr(
        "conv_id",
        "bigint(depth) AS depth",
        "get(heads, depth - 1).conv_id AS parent_conv_id",
        "head.n_convs",
        "(head.n_convs - 1) * coalesce(get(sizes, depth - 1), 0) AS saved_here",
        "slice(heads, 1, depth + 1).conv_id AS path",
    )


def _sum_up(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """Complete the heads: first from their own containers, then each adds itself to its path."""
    children = (
        append_by_name(
            [tops.select(NODE_COLUMNS), heads.select("depth", "parent_conv_id")]
        )
        .groupBy(
            F.col("parent_conv_id").alias("conv_id"),
            (F.col("depth") - 1).alias("depth"),
        )
        .agg(
            F.count("*").alias("n_children"),
            F.sum("n_leaves").alias("leaves"),
            F.sum("saved_tokens").alias("saved"),
        )
    )
    shares = heads.join(children.hint("merge"), NODE, "left").selectExpr(
        "posexplode(path) AS (level, above)",
        "depth",
        "struct(parent_conv_id, n_convs, coalesce(n_children, 0) AS n_children) AS own",
        "if(n_children IS NULL, 1, coalesce(leaves, 0)) AS leaves",
        "saved_here + coalesce(saved, 0) AS saved",
    )
    return (
        shares.groupBy(
            F.col("above").alias("conv_id"), F.expr("bigint(level) AS level")
        )
        .agg(
            F.min_by("own", "depth").alias("own"),
            F.sum("leaves").alias("n_leaves"),
            F.sum("saved").alias("saved_tokens"),
        )
        .selectExpr("conv_id", "level AS depth", "own.*", "n_leaves", "saved_tokens")
    )


def _digest(blocks: Iterator[pa.RecordBatch]) -> dict:
    """SHA-256 reads its input in order, so a head's blocks stream through one hash."""
    digest, comma = hashlib.sha256(), b""
    for batch in blocks:
        for listed in batch["listed"]:
            digest.update(comma + listed.as_py().encode())
            comma = b","
    return {name: batch[name][:1] for name in NODE} | {"digest": [digest.hexdigest()]}
