"""The burst trie equals a trie built prefix by prefix. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from scorebook.llm import queries
from scorebook.llm.prefix_trie import build_prefix_trie
from tests.llm.corpus import generate_prose
from tests.support import as_tuples, assert_same_rows


def reference_trie(conversations):
    """Build the expected trie nodes from a mapping of conversation ID to `(role, text)` turns."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    nodes = {}
    for prefix in sorted(members, key=len, reverse=True):
        child_nodes = [nodes[(*prefix, turn)] for turn in children[prefix]]
        terminal_ids = [
            str(n) for n in members[prefix] if len(conversations[n]) == len(prefix)
        ]
        saved_tokens = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        nodes[prefix] = {
            "conv_id": members[prefix][0],
            "depth": len(prefix),
            "parent_conv_id": members[prefix[:-1]][0] if prefix else None,
            "n_convs": len(members[prefix]),
            "n_children": len(child_nodes),
            "n_leaves": (
                sum(node["n_leaves"] for node in child_nodes) if child_nodes else 1
            ),
            "saved_tokens": saved_tokens
            + sum(node["saved_tokens"] for node in child_nodes),
            "ends_sha256": hashlib.sha256(",".join(terminal_ids).encode()).hexdigest(),
        }
    return list(nodes.values())


def flatten_conversations(conversations):
    return [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize(
    "container_size, broadcast_bytes", [(1, 1 << 20), (9, -1), (999, 1 << 20)]
)
def test_trie_is_independent_of_container_size(
    messages, monkeypatch, small_batches, container_size, broadcast_bytes
):
    monkeypatch.setattr("scorebook.operators.rows.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "naïve 🙂"), ("use", "rhi")]
    conversations = {
        conv_id: rng.choices(turns, [8, 3, 2, 1], k=rng.randint(1, 7))
        for conv_id in rng.sample(range(-(10**6), 10**6), 400)
    }
    rows = flatten_conversations(conversations)
    rng.shuffle(rows)
    trie = build_prefix_trie(messages(rows), container_size=container_size)
    assert_same_rows(trie.with_end_digests(), reference_trie(conversations))


def test_duplicate_long_conversations_respect_container_size(messages, small_batches):
    turns = [("user", f"step {n}") for n in range(30)]
    conversations = {1000 * n: turns for n in range(200)}
    conversations |= {n: [*turns[:n], ("bot", "stop")] for n in range(1, 31)}
    trie = build_prefix_trie(
        messages(flatten_conversations(conversations)), container_size=16
    )
    assert_same_rows(trie.with_end_digests(), reference_trie(conversations))
    assert trie.ends.agg(F.max(F.size("conv_ids"))).first()[0] <= 16


def test_edge_case_rows(spark, messages):
    long_text = generate_prose(0, 60_000)
    min_id = -(2**63)
    max_id = 2**63 - 1
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 7, "user", long_text),
        (2, 7, "user", long_text),
        (min_id, 0, "user", long_text + "!"),
        (max_id, 0, None, ""),
        (None, 0, "user", "nobody's"),
    ]
    conv_ids = spark.createDataFrame([(1,), (3,), (3,), (None,)], "conv_id int")
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
        3: [],
        min_id: [("user", long_text + "!")],
        max_id: [("", "")],
    }
    trie = build_prefix_trie(messages(rows), conv_ids, container_size=2)
    assert_same_rows(trie.with_end_digests(), reference_trie(expected))


def test_deterministic_tie_breaking_and_custom_size_expression(messages):
    rows = [(1, 0, "a", "x y"), (1, 0, "b", "z"), (2, 0, "b", "z"), (2, 0, "a", "x y")]
    nodes = build_prefix_trie(messages(rows), size=F.size(F.split("text", " "))).nodes
    assert as_tuples(nodes, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]
    assert as_tuples(nodes.where("depth = 0"), "saved_tokens") == [(3,)]


def test_job_matches_brute_force(spark, usual_dir):
    conversations = defaultdict(list)
    rows = as_tuples(
        queries.read_messages(spark, usual_dir), "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role, text))
    assert_same_rows(
        queries.shared_prefixes(spark, usual_dir), reference_trie(conversations)
    )


def test_empty_input_has_no_root_node(messages):
    assert build_prefix_trie(messages([])).with_end_digests().isEmpty()
