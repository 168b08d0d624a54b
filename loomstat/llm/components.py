"""Connected components of large graphs as alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: (node, root), one row per node.

    Every round links each node's larger neighbours, then its smaller ones, to the smallest node
    known there, until all links lead straight to a root.  Rounds grow with the logarithm of the
    longest path.  Each round's links go to the checkpoint folder, so lost executors cost one round.
    Edges may repeat or run either way; those with a null end and self-links are ignored.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a is not null and b is not null and a != b").distinct().checkpoint()
    before = None
    for _ in range(MOST_ROUNDS):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        links = (large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
                 .where("a != b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node")).distinct()
            return links.toDF("node", "root").union(roots.select("node", F.col("node").alias("root")))
        before = now
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
