"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). Each round is a few grouped
aggregations and joins over the edge list, and the number of rounds grows with the
logarithm of the component size, not with the length of the longest chain, so a
component that links a third of all nodes needs no more rounds than a small one.
Every edge set is checkpointed between rounds, which cuts lineage and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

MAX_ROUNDS = 64


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    adj = _both_ways(edges)
    low = adj.groupBy("u").agg(F.min("v").alias("_mv")).select(
        "u", F.least("u", "_mv").alias("m")
    )
    return (
        adj.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node itself, to the smallest of them."""
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    selves = low.select("u", F.col("m").alias("v"))
    return linked.unionByName(selves).where(F.col("u") != F.col("v")).distinct()


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0)).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Component of every node as (node, component) with component = smallest node in it.

    `edges` has columns u and v of one orderable type; self-loops are allowed. `nodes`
    (column node) adds nodes without edges, which form components of their own.
    """
    current = materialize(edges.select("u", "v").where(F.col("u").isNotNull() & F.col("v").isNotNull()).distinct())
    before = _signature(current)
    for _ in range(MAX_ROUNDS):
        current = materialize(_small_star(materialize(_large_star(current))))
        after = _signature(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every edge points from a node to the smallest node of its component.
    labels = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    roots = labels.select(F.col("component").alias("node")).distinct().withColumn(
        "component", F.col("node")
    )
    every = labels.unionByName(roots)
    if nodes is not None:
        alone = nodes.select("node").distinct().join(every, "node", "left_anti").withColumn(
            "component", F.col("node")
        )
        every = every.unionByName(alone)
    return every.groupBy("node").agg(F.min("component").alias("component"))
