"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import stored


def _hang(pairs: DataFrame) -> DataFrame:
    """Hang every neighbour, and the node itself, on the smallest node around it."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = pairs.join(least, "a")
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); ``root`` is the smallest node it is connected to.

    Alternates the large-star and small-star steps, which shorten long chains in
    a logarithmic number of rounds. Each round is stored, so a lost executor
    costs one round at most.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_hang(large).where("a != b").distinct())
        now = edges.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
