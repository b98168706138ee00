"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.tables import work_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(neighbours: DataFrame) -> DataFrame:
    """Links every neighbour of ``a``, and ``a`` itself, to the smallest of them all.

    The smallest neighbour is a grouped minimum, summed up on the map side, and is joined back to the edges,
    so that a node with very many neighbours is never held in one task.
    """
    least = neighbours.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = neighbours.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    itself = least.select("a", F.col("low").alias("b"))
    return linked.unionByName(itself).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: BIGINT); the component is its smallest node.

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest one, then
    its smaller neighbours. Both keep the components, and the graph shrinks to stars around their smallest
    nodes in a number of rounds that grows with the logarithm of the largest component. Each round is
    checkpointed; only two numbers reach the driver. No edges give no rows.
    """
    work_root(edges.sparkSession)
    state = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, before = state.checkpoint(), None
    while True:
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum((F.hash("a", "b")).cast("long"))).first()
        if now == before:
            break
        before = now
        both = _both_ways(state)
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # The smallest neighbour stays linked through the node itself.
        kept = least.where("low < a").select("a", F.col("low").alias("b"))
        state = _star(larger.unionByName(kept).where("a > b").distinct()).checkpoint()
    members = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)
