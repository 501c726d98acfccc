"""Breadth-first distances over a bipartite membership graph.

Nodes are linked when they share a group (actors sharing a title). The
search never forms node pairs: each round moves the frontier to its unseen
groups and from there to unseen members, so every group and every member is
expanded once. Each round's visited set is checkpointed to the shared
checkpoint folder to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.session import checkpoint_root

# Rows of one id each that may go to every task: 16 MB of ids.
BROADCAST_MAX_ROWS = 2_000_000


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_MAX_ROWS else df


def bfs_hops(members: DataFrame, node: str, group: str, sources: DataFrame,
             max_rounds: int | None = None) -> DataFrame:
    """``node`` and ``hops`` for every node reachable from ``sources``.

    ``members`` holds (node, group) pairs; ``sources`` one column ``node``.
    Sources have hops 0. The membership pairs are stored twice, partitioned
    by node and by group, so a round shuffles only the frontier, which is
    broadcast when its counted size allows. The loop runs on the driver once
    per round and stops when a round finds no new node; only counts come back.
    """
    checkpoint_root(members.sparkSession)
    pairs = members.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull()).distinct()
    by_node = pairs.repartition(node).checkpoint()
    by_group = pairs.repartition(group).checkpoint()
    visited = sources.select(node).where(F.col(node).isNotNull()).distinct() \
        .withColumn("hops", F.lit(0)).checkpoint()
    frontier, n_frontier = visited, visited.count()
    seen_groups = by_group.select(group).limit(0).checkpoint()
    hops = 0
    while n_frontier > 0 and (max_rounds is None or hops < max_rounds):
        hops += 1
        front = _small(frontier.select(node), n_frontier)
        groups = (by_node.join(front, node, "left_semi").select(group).distinct()
                  .join(seen_groups, group, "left_anti")).checkpoint()
        n_groups = groups.count()
        if n_groups == 0:
            break
        reached = (by_group.join(_small(groups, n_groups), group, "left_semi").select(node).distinct()
                   .join(visited.select(node), node, "left_anti")
                   .withColumn("hops", F.lit(hops))).checkpoint()
        n_frontier = reached.count()
        seen_groups = seen_groups.unionByName(groups).checkpoint()
        visited = visited.unionByName(reached).checkpoint()
        frontier = reached
    return visited.select(node, F.col("hops").cast("int").alias("hops"))


def connected_components(members: DataFrame, node: str, group: str, out: str = "component") -> DataFrame:
    """``node`` and ``out``, the smallest node of its connected component.

    Nodes are linked through shared groups. Each round gives every group the
    smallest label of its members and every node the smallest label of its
    groups (both are map-side combined ``min`` aggregates, so a group holding
    a third of all rows is reduced before the shuffle); rounds stop when no
    label falls. Labels are checkpointed each round.
    """
    checkpoint_root(members.sparkSession)
    pairs = members.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull()).distinct()
    by_node = pairs.repartition(node).checkpoint()
    by_group = pairs.repartition(group).checkpoint()
    labels = by_node.groupBy(node).agg(F.min(F.col(node)).alias("_l")).checkpoint()
    while True:
        group_labels = by_node.join(labels, node).groupBy(group).agg(F.min("_l").alias("_gl"))
        fresh = by_group.join(group_labels, group).groupBy(node).agg(F.min("_gl").alias("_l")).checkpoint()
        fell = fresh.alias("n").join(labels.alias("o"), node).where(F.col("n._l") < F.col("o._l")).limit(1)
        labels = fresh
        if fell.isEmpty():
            break
    return labels.select(node, F.col("_l").alias(out))
