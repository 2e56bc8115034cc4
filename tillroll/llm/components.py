"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at each node's smallest neighbour: the larger ones, or the smaller ones and itself."""
    around = edges.select("a", "b")
    if large:
        around = around.union(edges.select(F.col("b"), F.col("a")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = around.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Alternating large and small stars halve the distance to the smallest node
    in each pass, so long chains take few passes. Every pass is stored, which
    keeps the plan short and lets a lost executor repeat only its own tasks.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    state = None
    while True:
        facts = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if facts == state or not facts[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = facts
        edges = stored(_stars(_stars(edges, large=True), large=False), "stars")
