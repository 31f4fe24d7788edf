"""Connected components of a graph given as links, by alternating star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in ``links`` (``a``, ``b``).

    Each round hangs a node's neighbours onto the smallest of them: first the larger neighbours, then
    the smaller ones.  Links never grow in number and end as stars around each component's smallest
    node, after a number of rounds that grows with the logarithm of the longest path.  Only minima are
    grouped, so a node with very many links is summed up before the exchange.  Links stay in the
    cluster; the driver sees a count and a checksum.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.min("a")).alias("least"))
        # Larger neighbours of a node go to the least of its neighbourhood.
        large = (edges.join(least, edges["b"] == least["hub"])
                 .select("a", F.col("least").alias("b")).where("a <> b").distinct())
        least = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
        # A node and its smaller neighbours go to the least of them.
        small = (large.join(least, large["a"] == least["hub"])
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        edges = small.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
