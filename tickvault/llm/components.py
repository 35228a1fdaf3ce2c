"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.session import materialize


def _to_least(edges: DataFrame, keep_own: bool) -> DataFrame:
    """Link the neighbours of every ``a`` to the least one of them and ``a`` itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    met = edges.join(least, "a")
    if keep_own:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))).distinct()
    else:
        # Links found twice stay so until the other half of the round, which saves a shuffle.
        moved = met.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter(F.col("a") != F.col("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its least node.

    Each round first links every node's larger neighbours, then its smaller
    ones, to the least neighbour, until only stars are left. The rounds grow with the
    logarithm of the longest chain. Every round is written to the shared folder,
    so a lost executor costs one round at most.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges, before = materialize(_to_least(_to_least(both, keep_own=False), keep_own=True), "links"), now
