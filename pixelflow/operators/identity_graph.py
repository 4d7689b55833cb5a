"""Identity clusters: browsers and user accounts linked through logins.

Nodes are browser ids and user ids; each (browser, user) login is an edge.  A
cluster is a connected component, labelled by its smallest user id.

Components are found by alternating the Large-Star and Small-Star edge
rewrites of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014).  Each rewrite is one aggregate (a node's smallest neighbour) and
one join, and the number of rounds grows with the logarithm of the component
size rather than with the length of the longest chain.  Before the first
round, each task replaces its share of the edges by stars, which settles a
graph that fits one share without any round.  When the edge set
stops changing every component is a star around its smallest node.  Each
round's edges are checkpointed to the shared checkpoint folder, so lineage
stays short and a lost executor repeats at most one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.session import cut_lineage

#: Edges in a task's share.
SHARE = 1 << 18


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a < b, no self-loops, no repeats."""
    return (
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    """(node, neighbour) for every edge in both directions."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    nbr = _both_ways(edges)
    low = nbr.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(nbr.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(linked.unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash: equal for equal edge sets, one small aggregate instead of two anti-joins."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.shiftrightunsigned(h, 32))).first())


def smallest_connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the edges (a, b), and the smallest node that each is connected with."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(nodes))
    while len(a):
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low[low] != low).any():
            low = low[low]
        a, b = low[a], low[b]
        a, b = a[a != b], b[a != b]
    return nodes, nodes[low]


def _stars(edges: DataFrame, shares: int) -> DataFrame:
    """(node, component) of each node in each of ``shares`` parts of the edges, judged by that part alone."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if share := [[column.to_numpy(zero_copy_only=False) for column in batch.columns] for batch in batches]:
            found = smallest_connected(*map(np.concatenate, zip(*share, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string() if kind == "string" else pa.int64()) for x in found], names=["node", "component"])

    kind = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(shares).mapInArrow(label, f"node {kind}, component {kind}")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for an edge list (a, b) of non-NULL node ids, strings or longs; component = smallest node id."""
    current = cut_lineage(_canonical(edges))
    shares = -(-current.count() // SHARE)
    if shares <= 1:
        return cut_lineage(_stars(current, 1))
    current = cut_lineage(_canonical(_stars(current, shares).toDF("a", "b")))
    seen = _fingerprint(current)
    while seen[0]:
        current = cut_lineage(_small_star(_large_star(current)))
        before, seen = seen, _fingerprint(current)
        if seen == before:
            break
    nodes = _both_ways(current)
    return nodes.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("u")).alias("component"))


def identity_clusters(login_pairs: DataFrame) -> DataFrame:
    """One row per user id with its cluster label and the cluster's user and browser counts."""
    pairs = login_pairs.select("client_id", "user_id").where(
        F.col("client_id").isNotNull() & F.col("user_id").isNotNull()
    ).distinct()
    # Browser and user ids live in one node space; a prefix keeps them apart.
    edges = pairs.select(
        F.concat(F.lit("c:"), F.col("client_id")).alias("a"), F.concat(F.lit("u:"), F.col("user_id")).alias("b")
    )
    comp = components(edges)
    users = comp.where(F.col("node").startswith("u:")).select(
        F.substr(F.col("node"), F.lit(3)).alias("user_id"), "component"
    )
    clients = comp.where(F.col("node").startswith("c:")).groupBy("component").agg(
        F.count(F.lit(1)).alias("clients")
    )
    per_cluster = users.groupBy("component").agg(
        F.min("user_id").alias("cluster"), F.count(F.lit(1)).alias("users")
    )
    return (
        users.join(per_cluster, "component")
        .join(clients, "component", "left")
        .select("user_id", "cluster", "users", F.coalesce(F.col("clients"), F.lit(0)).alias("clients"))
    )
