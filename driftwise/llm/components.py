"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwise.llm.common import land


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (else smaller) neighbours at its smallest neighbour."""
    both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b"), F.least("a", "b"))
    both = both.toDF("node", "near")
    lowest = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    joined = both.join(lowest, "node")
    if larger:
        return joined.where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b")).distinct()
    pointed = joined.where("near != low").select(F.col("near").alias("a"), F.col("low").alias("b"))
    return pointed.union(lowest.select("node", "low")).distinct()


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component): the smallest node reachable from each node that has a link.

    ``links`` has two columns of longs. Each round is a few shuffles of the
    links, and the number of rounds grows with the logarithm of the longest
    path. Every round is landed in the shared folder.
    """
    a, b = links.columns[:2]
    stars = land(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), name)
    seen = None
    while True:
        stars = land(_star(_star(stars, True), False), name)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        seen = state
