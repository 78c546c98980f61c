"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(lowest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node hands itself and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges (a, b)``.

    The component is its smallest node. Edges with a null end and loops are
    ignored. Each round is written to the shared folder; the number of rounds
    grows with the logarithm of the longest chain. No star is gathered in one
    place: the steps are partial minima and joins that Spark can split.
    """
    current = scratch.save(edges.select("a", "b").where("a != b").distinct())
    before = None
    while True:
        n, total = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if (n, total) == before or n == 0:
            break
        before = (n, total)
        following = scratch.save(_small_star(_large_star(current)))
        scratch.drop(current)
        current = following
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
