"""Reconstruct conversations in reply order from threads whose messages quote one another.

In email and forum threads, a reply identifies its parent by quoting it. Quotes are traced to their
source messages, and only traced quotes are removed. The first reply to a message continues its
conversation, and each later reply starts a new one. Every message therefore belongs to exactly one
conversation, where it either comes first or directly follows its parent. A thread is processed in
a single task only if it is within a size limit.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.quote_parsing import parse_message
from scorebook.llm.texts import map_texts, text_hash
from scorebook.operators.numbering import with_row_index
from scorebook.operators.rows import union_by_name, lookup_join, salted_join
from scorebook.sources.folders import Scratch, materialize

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
CHAT_MARKERS = ("<|im_start|>", "<|im_end|>")

_PARSED_SCHEMA = """
    segments array<struct<block int, text string>>,
    blocks array<struct<block int, depth int, hashes array<bigint>>>,
    n_passages bigint"""


def link_replies(
    messages: DataFrame, min_share: float = 0.5, passages_per_task: int = 500_000
) -> DataFrame:
    """Link each message (`conv_id`, `turn`, `role`, `text`) to its parent in the thread.

    A quoted block's source is the earlier message in which at least `min_share` of its passages
    first appeared. The shallowest quote level with such a block identifies the parent (`link` is
    `quoted`). Deeper levels identify that message's own parent if it quotes nothing itself
    (`nested`). Any other message is linked to the previous one (`adjacent`), unless it is the first
    in its thread (null). A block is removed only if all its passages appear in earlier messages of
    the thread. Other blocks, such as a quote from a book, are left intact and counted in
    `n_untraced`. Such a block is itself traced only when a later message quotes it in full.

    Returns every row with its remaining `text`, a unique `message` number, `parent`, `parent_turn`,
    `link`, its `conversation` (identified by the first message) and its `position` within it.
    Null texts are treated as empty, null turns sort last, and rows with a null `conv_id` form one
    thread. Ties on turn are broken by role and text hash; duplicate rows are separate messages.
    Other columns are ignored, and empty input returns no rows.

    Threads with more than `passages_per_task` passages are distributed across tasks, at the cost of
    extra shuffles. This threshold never affects the result.
    """
    rows = messages.select("conv_id", "turn", "role", text_hash(), "text")
    ordered = rows.orderBy("conv_id", F.asc_nulls_last("turn"), "role", "text_hash")
    parsed = map_texts(ordered.drop("text_hash"), _parse_messages, _PARSED_SCHEMA)
    parsed = with_row_index(parsed, "message", partial(materialize, purpose="messages"))

    passages = parsed.select(
        F.struct("conv_id").alias("thread"), "message", "blocks", "n_passages"
    )
    with Scratch("threads") as scratch:
        threads = scratch.hold(
            passages.groupBy("thread").agg(
                F.min("message").alias("opener"),
                (F.sum("n_passages") > passages_per_task).alias("large"),
            )
        )
        large_threads = threads.where("large").drop("opener")
        passages = lookup_join(passages, large_threads, "thread", "message")
        matches = [
            _match_within_tasks(passages.where("large IS NULL")),
            _match_across_tasks(passages.where("large")),
        ]
        blocks = scratch.hold(
            union_by_name(_trace_blocks(df, min_share) for df in matches)
        )
        candidates = _infer_parents_from_quotes(_select_best_originals(blocks))
        parents = materialize(_resolve_parents(parsed, threads, candidates), "parents")
        untraced = blocks.where("NOT is_traced").groupBy("message")
        untraced = materialize(
            untraced.agg(F.collect_list("block").alias("untraced")), "untraced"
        )
    parent_turns = parsed.selectExpr("message AS parent", "turn AS parent_turn")
    return (
        _remove_traced_blocks(lookup_join(parsed, untraced, "message", "message"))
        .join(salted_join(parents, parent_turns, "parent", "message"), "message")
        .join(_rank_reply_chains(parents), "message")
        .select(
            *("conv_id", "turn", "role", "text", "n_untraced", "message"),
            *("parent", "parent_turn", "link", "conversation", "position"),
        )
    )


def _parse_messages(texts: pa.Array) -> list:
    segments, blocks = zip(*map(parse_message, texts.to_pylist()))
    return [
        segments,
        blocks,
        [sum(len(block.hashes) for block in quotes) for quotes in blocks],
    ]


def _explode_passages(messages: DataFrame) -> DataFrame:
    blocks = messages.select("thread", "message", F.inline("blocks"))
    sized_blocks = blocks.withColumn("block_size", F.size("hashes"))
    return sized_blocks.withColumn("hash", F.explode("hashes")).drop("hashes")


def _match_within_tasks(messages: DataFrame) -> DataFrame:
    """Add each quoted passage's first message (`original`) and unquoted count (`writers`).

    Shuffles once by thread, with one row per message. Later groupings reuse that partitioning.
    """
    passage_window = Window.partitionBy("hash", "thread")
    is_unquoted = F.col("depth") == 0
    # Unwrap the id: only joins need the struct, and structs are slower to sort by.
    unwrapped = messages.withColumn("thread", F.col("thread.conv_id"))
    return (
        _explode_passages(unwrapped.repartition("thread"))
        .select(
            "*",
            F.min("message").over(passage_window).alias("original"),
            F.count_if(is_unquoted).over(passage_window).alias("writers"),
        )
        .where(~is_unquoted)
    )


def _match_across_tasks(messages: DataFrame) -> DataFrame:
    """Match like `_match_within_tasks`, salting the join against skew from often-quoted text."""
    passages = _explode_passages(messages).withColumn(
        "passage", F.xxhash64("thread", "hash")
    )
    originals = passages.groupBy("passage").agg(
        F.min("message").alias("original"), F.expr("count_if(depth = 0) AS writers")
    )
    return salted_join(passages.where("depth > 0"), originals, "passage", "message")


def _trace_blocks(matches: DataFrame, min_share: float) -> DataFrame:
    """Compute `is_traced` and the best `source` per block, down-weighting common passages."""
    block_keys = ["message", "block", "depth", "thread"]
    is_source = f"original < message AND share >= {min_share}"
    return (
        matches.groupBy(*block_keys, "original")
        .agg(
            F.expr("count(*) / max(block_size) AS share"),
            F.expr("round(sum(1 / greatest(writers, 1)), 6) AS evidence"),
        )
        .groupBy(block_keys)
        .agg(
            F.expr("bool_and(original < message) AS is_traced"),
            F.expr(f"max(if({is_source}, struct(evidence, original), NULL)) AS source"),
        )
        .drop("thread")
    )


def _select_best_originals(blocks: DataFrame) -> DataFrame:
    """Select the `original` with the highest evidence score for each `message` and `depth`."""
    return (
        blocks.where("source IS NOT NULL")
        .repartition("message")
        .groupBy("message", "depth", "source.original")
        .agg(F.expr("round(sum(source.evidence), 6) AS evidence"))
        .groupBy("message", "depth")
        .agg(F.expr("max_by(original, struct(evidence, original)) AS original"))
    )


def _remove_traced_blocks(parsed: DataFrame) -> DataFrame:
    retained = "filter(segments, each -> each.block = 0 OR array_contains(untraced, each.block))"
    text = F.array_join("left.text", "")
    # When a trailing quote is removed, also trim the blank lines that preceded it.
    tail_removed = F.expr(
        "try_element_at(left, -1).block != try_element_at(segments, -1).block"
    )
    return parsed.withColumn("left", F.expr(retained)).select(
        *("conv_id", "turn", "role", "message"),
        F.when(tail_removed, F.rtrim(text, F.lit("\r\n")))
        .otherwise(text)
        .alias("text"),
        F.expr("bigint(coalesce(array_size(untraced), 0)) AS n_untraced"),
    )


def _infer_parents_from_quotes(levels: DataFrame) -> DataFrame:
    """Infer candidate (`message`, `parent`) links: each level replies to the next deeper one."""
    links_expr = """transform(levels, (level, i) -> named_struct(
        'message', coalesce(get(levels, i - 1).original, message),
        'parent', level.original,
        'link', if(i = 0, 'quoted', 'nested'),
        'direct', i = 0 OR get(levels, i - 1).depth + 1 = level.depth))"""
    return (
        levels.groupBy("message")
        .agg(F.expr("sort_array(collect_list(struct(depth, original))) AS levels"))
        .selectExpr(f"inline({links_expr})")
        .where("direct AND parent < message")
        .drop("direct")
    )


def _resolve_parents(
    parsed: DataFrame, threads: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Select each message's parent by link priority: `quoted`, then `nested`, then `adjacent`."""
    adjacent = parsed.selectExpr(
        "message", "message - 1 AS parent", "'adjacent' AS link"
    )
    thread_roots = threads.selectExpr("opener AS message", "true AS opens")
    link_types = ["quoted", "nested", "adjacent"]
    latest = (
        F.expr(f"max(if(link = '{link}', parent, NULL)) AS {link}")
        for link in link_types
    )
    best_link = F.coalesce(
        *(F.when(F.col(link).isNotNull(), link) for link in link_types)
    )
    return (
        union_by_name([candidates, adjacent, thread_roots])
        .groupBy("message")
        .agg(*latest, F.max("opens").alias("opens"))
        .withColumn("adjacent", F.expr("if(opens, NULL, adjacent)"))
        .select(
            "message", F.coalesce(*link_types).alias("parent"), best_link.alias("link")
        )
    )


def _rank_reply_chains(parents: DataFrame) -> DataFrame:
    """Rank chains of first replies by pointer jumping, doubling the stride on each iteration."""
    first_replies = (
        parents.dropna().groupBy("parent").agg(F.min("message").alias("message"))
    )
    with Scratch("chains") as scratch:
        chains = scratch.hold(
            parents.select("message")
            .join(first_replies, "message", "left")
            .selectExpr(
                "message",
                "coalesce(parent, message) AS conversation",
                "bigint(parent IS NOT NULL) AS position",
            )
        )
        stride = 1
        # Only messages at the full stride may not have reached their root. Their pointers are
        # distinct, so the join key is not skewed.
        while not (active := chains.where(F.col("position") == stride)).isEmpty():
            ancestors = chains.toDF("conversation", "earlier", "distance")
            advanced = active.join(ancestors, "conversation").selectExpr(
                "message", "earlier AS conversation", "position + distance AS position"
            )
            resolved = chains.where(F.col("position") < stride)
            chains, stride = (
                scratch.replace(chains, resolved.union(advanced)),
                2 * stride,
            )
        return materialize(chains, "chains")


def format_conversations(
    linked: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_part: int = 256,
    markers: Sequence[str] = CHAT_MARKERS,
) -> DataFrame:
    """Render conversations from `link_replies`, applying `template` (role, text) to each message.

    Template `markers` found in a role or text are escaped with a backslash after their first
    character, so a message cannot inject a fake turn. Conversations with more than
    `messages_per_part` messages are split across multiple rows.

    Returns `conv_id`, `conversation`, `part`, `replies_to` (the parent turn of the part's first
    message), `turns`, `n_messages`, `n_quoting`, `n_untraced` and the formatted `text`. A null role
    is rendered as `unknown`, and empty input returns no rows.
    """

    def escape_markers(text: Column) -> Column:
        for marker in markers:
            text = F.replace(text, F.lit(marker), F.lit(marker[0] + "\\" + marker[1:]))
        return text

    role = F.coalesce("role", F.lit("unknown"))
    formatted = F.format_string(
        template, escape_markers(role), escape_markers(F.col("text"))
    )
    entry = F.struct("position", "turn", "parent_turn", formatted.alias("text"))
    part = F.expr(f"position DIV {messages_per_part} AS part")
    return (
        linked.groupBy("conv_id", "conversation", part)
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.count_if(F.col("link") == "quoted").alias("n_quoting"),
            F.sum("n_untraced").alias("n_untraced"),
        )
        .selectExpr(
            "conv_id",
            "conversation",
            "part",
            "entries[0].parent_turn AS replies_to",
            "entries.turn AS turns",
            "bigint(size(entries)) AS n_messages",
            "n_quoting",
            "n_untraced",
            "array_join(entries.text, '') AS text",
        )
    )
