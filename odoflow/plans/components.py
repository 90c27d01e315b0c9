"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from odoflow.plans.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``, numbers or text).

    ``component`` is the smallest node reachable. Each round hangs a node's
    larger neighbours, then its smaller ones, onto the smallest node seen
    (alternating large and small stars), until the links stop changing; the
    number of rounds grows with the logarithm of the longest chain. Minimums
    are pre-aggregated and joined back, so a node with very many neighbours is
    an ordinary skewed join. Links with a null end are ignored.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        links = staged(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
