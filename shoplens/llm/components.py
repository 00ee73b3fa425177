"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("low"))
    least = least.select("node", F.least("node", "low").alias("low"))
    return both.where(F.col("other") > F.col("node")).join(least, "node").select(F.col("other").alias("a"),
                                                                                F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; ``a > b`` holds in every edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where(F.col("b") > F.col("low")).select(F.col("b").alias("a"),
                                                                           F.col("low").alias("b"))
    return moved.union(least.select("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    ``links`` has two columns of one comparable type.  Returns ``node`` and ``root``
    for each node except the roots themselves; a node without links does not occur.
    Links to itself, repeated links and null ends are ignored.  Rounds grow with the
    logarithm of the number of nodes.  Each round is checkpointed, so a lost
    executor costs one round at most, and groups are reduced before they are
    joined, so a node with many links is no group in one task.
    """
    a, b = links.columns
    edges = (links.toDF("x", "y").where(F.col("x") != F.col("y"))
             .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint())
    seen = None
    while True:
        edges = _small_star(_large_star(edges)).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.toDF("node", "root")
        seen = state
