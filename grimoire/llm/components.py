"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Returns ``(node, component)`` for the nodes that have a link to another node.
    Each round first ties every node's larger neighbours to its smallest
    neighbour, then its smaller neighbours, until each component is one star
    around its smallest node. Rounds grow with the logarithm of a component's
    size. Each round is checkpointed, so a lost executor costs one round. Links
    with a null end and links of a node to itself say nothing and are ignored.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = pairs.where("a is not null and b is not null and a != b").distinct().checkpoint()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).checkpoint()
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = larger.where("a != b").checkpoint()
        least = larger.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
        joined = larger.join(least, "a")
        pairs = (
            joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b")))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
