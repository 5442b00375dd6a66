"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtidy import storage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a, b) with its component's smallest node: (node, component).

    Rounds of two steps: every node first links its larger neighbours to its smallest one, then its smaller
    neighbours. Links only ever move towards smaller nodes, so they end as stars around each component's
    smallest node, after a number of rounds that grows with the logarithm of the longest path. Only links are
    stored, at most as many as given, and only a sum of each round reaches the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = storage.cut_lineage(links)
    before = None
    while True:
        near = _both_ways(links)
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")
        )
        links = storage.cut_lineage(small.select("l.a", "l.b").where("a <> b").distinct())
        # The sum of hashes is the same for the same set of links, in any order.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
