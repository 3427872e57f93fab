"""Connected components of a large graph, by repeatedly contracting stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node near it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return (both.where("dst > src").join(least, "src")
            .select(F.col("least").alias("src"), "dst").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("dst").agg(F.min("src").alias("least"))
    moved = edges.join(least, "dst").where("src > least").select(F.col("least").alias("src"), F.col("src").alias("dst"))
    return moved.unionByName(least.select(F.col("least").alias("src"), "dst")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst); a component is
    named by its smallest node.

    Each round shortens paths to the smallest node; the number of rounds grows
    with the logarithm of the longest chain, not with the size of the graph.
    Links may repeat, point either way or from a node to itself; nodes with no
    link to another node are not returned.
    """
    edges = saved(links.where("src <> dst").select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("dst").alias("node"), F.col("src").alias("component")).unionByName(
                edges.select(F.col("src").alias("node"), F.col("src").alias("component")).distinct())
        before = state
        edges = saved(_small_star(_large_star(edges)), "links")
