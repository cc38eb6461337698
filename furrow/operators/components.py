"""Connected components of a large undirected graph.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into
a star around its smallest node in O(log n) rounds.  Each round is two
grouped minimums and joins; no group's edges are ever collected into one
task.  Lineage is cut every round with a reliable checkpoint in the
session's checkpoint folder, so a lost executor recomputes one round at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _symmetric(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(
        edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return (edges.groupBy("u").agg(F.min("v").alias("_mn"))
            .select(F.col("u").alias("_u"),
                    F.least(F.col("u"), F.col("_mn")).alias("_m")))


def _large_star(edges: DataFrame) -> DataFrame:
    m = _min_neighbour(edges)
    joined = edges.join(m, edges["u"] == m["_u"])
    return _symmetric(joined.where(F.col("v") > F.col("u"))
                      .select(F.col("v").alias("u"), F.col("_m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    lower = edges.where(F.col("v") < F.col("u"))
    m = _min_neighbour(lower)
    joined = lower.join(m, lower["u"] == m["_u"])
    to_min = joined.select(F.col("v").alias("u"), F.col("_m").alias("v"))
    self_edge = m.select(F.col("_u").alias("u"), F.col("_m").alias("v"))
    return _symmetric(to_min.unionByName(self_edge))


def _summary(edges: DataFrame) -> tuple:
    """Number of edges and two sums of their hashes: equal for equal sets of
    edges, and for others only by a chance of about 1 in 2**90."""
    place = F.struct("u", "v")
    return tuple(edges.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64(place).cast("decimal(20,0)")),
        F.sum(F.hash(F.col("v"), F.col("u")).cast("long"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame,
                         max_rounds: int = 64) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a string column ``node``; ``edges`` has string columns
    ``u`` and ``v``.  Returns (node, component).
    """
    checkpoint_root(nodes.sparkSession)
    current = _symmetric(edges).checkpoint()
    seen = _summary(current)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        before, seen = seen, _summary(current)
        if seen == before:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = _min_neighbour(current)
    out = nodes.select("node").distinct()
    joined = out.join(labels, out["node"] == labels["_u"], "left")
    return joined.select("node", F.coalesce("_m", "node").alias("component"))
