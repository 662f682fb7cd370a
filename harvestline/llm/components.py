"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``, not NULL).

    ``component`` is the smallest node reachable. Every round hangs all larger
    neighbours of a node on its smallest one, then a node's smaller neighbours
    and itself on the smallest of those, until each component is a star; the
    number of rounds grows with the logarithm of the graph's size. Minima are
    grouped before they are joined back, so a node with very many links is
    never gathered in one place. Each round is checkpointed.
    """
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        stars = (
            joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
            .unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        )
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
