"""Incremental decision trees learnt from distributed aggregates.

A tree is a small driver-side structure; its routing is compiled into one
nested ``CASE WHEN`` column, so scoring stays inside generated code. Training
aggregates per (leaf, feature, class) statistics on the executors and only those
statistics reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def class_statistics(df: DataFrame, features: Sequence[tuple[str, Column]], label: str, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Weight, mean, sample variance, min and max per (keys, feature, label) of present values.

    These statistics merge across blocks and partitions (Chan's formulas), which
    is what lets a tree grow from block aggregates.
    """
    entries = [F.struct(F.lit(name).alias("feature"), c.cast("double").alias("v")) for name, c in features]
    long = df.select(*extra_keys, F.col(label).alias("label"), F.explode(F.array(*entries)).alias("_e")).select(
        *extra_keys, "label", "_e.*"
    )
    long = long.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    return long.groupBy(*extra_keys, "feature", "label").agg(
        F.count(F.lit(1)).alias("weight"),
        F.avg("v").alias("mean"),
        F.var_samp("v").alias("variance"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


class Leaf:
    """A leaf with class votes (class 0, class 1); ``None`` means no votes yet."""

    def __init__(self, name: str, votes: tuple[float, float] | None):
        self.name = name
        self.votes = votes


class Split:
    """An internal node: rows whose ``feature`` equals ``value`` go left.

    A nominal test compares text exactly; null never equals a value, so null
    rows take the other branch.
    """

    def __init__(self, feature: str, value, left, right, numeric: bool = False):
        self.feature = feature
        self.value = value
        self.left = left
        self.right = right
        self.numeric = numeric


def vote_probability(votes: tuple[float, float] | None) -> float:
    """p = v1 / (v0 + v1) clipped to [0, 1]; 0.5 when votes are absent, not finite or sum to <= 0."""
    import math

    if votes is None:
        return 0.5
    v0, v1 = votes
    if not (math.isfinite(v0) and math.isfinite(v1)) or v0 + v1 <= 0:
        return 0.5
    return min(1.0, max(0.0, v1 / (v0 + v1)))


def _route(node, pick) -> Column:
    if isinstance(node, Leaf):
        return pick(node)
    c = F.col(node.feature)
    test = (c <= F.lit(node.value)) if node.numeric else (c == F.lit(node.value))
    return F.when(test, _route(node.left, pick)).otherwise(_route(node.right, pick))


def leaf_column(tree) -> Column:
    """Name of the leaf a row reaches, as one nested CASE WHEN."""
    return _route(tree, lambda leaf: F.lit(leaf.name))


def probability_column(tree) -> Column:
    """Click probability from the votes of the leaf a row reaches."""
    return _route(tree, lambda leaf: F.lit(vote_probability(leaf.votes)))


def score_tree(df: DataFrame, tree) -> DataFrame:
    """Adds ``leaf`` and ``p`` for every row."""
    return df.withColumn("leaf", leaf_column(tree)).withColumn("p", probability_column(tree))
