"""Connected components of accounts linked through shared leagues."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.rows import fits_broadcast, lookup_join, salted_join
from scorebook.sources.folders import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges `(a, b)` with its `component`, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into its first neighbour in a new pseudo-random order. The graph shrinks by a constant factor
    per iteration, even along a chain, and a hub's neighbours are never collected in one task.
    Merging transitively within each batch of edges avoids a long tail of small iterations.
    """
    with Scratch("components") as scratch:
        mappings = []
        remaining = scratch.hold(edges.where("a != b").select("a", "b").distinct())
        while not mappings or not remaining.isEmpty():
            mappings.append(
                scratch.hold(_find_representatives(remaining, seed=len(mappings)))
            )
            remaining = scratch.replace(
                remaining, _contract_edges(remaining, mappings[-1])
            )
        # Propagate labels in reverse, so each iteration only joins to the next larger graph.
        labels = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = labels.selectExpr("node AS component", "component AS final")
            labels = salted_join(mapping, final_labels, "component", "node").selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(labels, "components")


def merge_labels(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Propagate the minimum reachable label along `edges`, a 2 x N array of node indices."""
    while (labels[edges[0]] != labels[edges[1]]).any():
        np.minimum.at(labels, labels[edges].max(axis=0), labels[edges].min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash reachable within a batch of edges."""
    hashed_edges = edges.select(
        *(F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"), "a", "b"
    )
    return (
        hashed_edges.mapInArrow(
            _find_batch_representatives, "node bigint, order bigint, reached bigint"
        )
        .groupBy("node")
        .agg(F.min_by("reached", "order").alias("component"))
    )


def _find_batch_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.concatenate(batch.columns[:2])
        nodes = np.concatenate(batch.columns[2:])
        hashes, unique_indices, edges = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = nodes[unique_indices]
        edges = edges.reshape(2, -1)
        roots = merge_labels(np.arange(len(nodes)), edges)
        yield pa.record_batch(
            {"node": nodes, "order": hashes[roots], "reached": nodes[roots]}
        )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    can_broadcast = fits_broadcast(mapping)
    for endpoint, other_endpoint in ("ab", "ba"):
        new_endpoints = mapping.selectExpr(
            f"node AS {endpoint}", f"component AS new_{endpoint}"
        )
        edges = lookup_join(
            edges, new_endpoints, endpoint, other_endpoint, can_broadcast
        )
    return (
        edges.where("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def league_networks(registry: DataFrame) -> DataFrame:
    """Return each account's network, identified by its minimum account id, and the network's size.

    Each account is linked only to its league's hub (the minimum account id), so the number of
    edges grows linearly with league size.
    """
    memberships = registry.select("account_id", "leagueid").dropna()
    hubs = memberships.groupBy("leagueid").agg(F.min("account_id").alias("hub"))
    links = salted_join(memberships, hubs, "leagueid", "account_id")
    edges = links.selectExpr("hub AS a", "account_id AS b")
    components = connected_components(edges).withColumnRenamed("node", "account_id")
    # Attribute each league to its hub to avoid double-counting within a network.
    league_counts = hubs.groupBy(F.col("hub").alias("account_id")).agg(
        F.count("*").alias("hosted")
    )
    members = materialize(
        registry.select("account_id")
        .distinct()
        .join(components, "account_id", "left")
        .join(league_counts, "account_id", "left")
        .withColumn("component", F.coalesce("component", "account_id")),
        "members",
    )
    networks = members.groupBy("component").agg(
        F.min("account_id").alias("network_id"),
        F.count("*").alias("accounts"),
        F.coalesce(F.sum("hosted"), F.lit(0)).alias("leagues"),
    )
    return salted_join(members, networks, "component", "account_id").select(
        "account_id", "network_id", "accounts", "leagues"
    )
