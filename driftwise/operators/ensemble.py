"""Ensemble building blocks: online bagging weights, random feature patches,
subspace repair after a selection change, recovery weights and weighted votes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwise.functions.columns import unit_hash


def weighted_vote_columns(members: Sequence[tuple[Column, float | Column]]) -> Column:
    """sum(w * p) / sum(w) clipped to [0, 1]; 0.5 when the weight sum is at most 0."""
    num = None
    den = None
    for p, w in members:
        wc = w if isinstance(w, Column) else F.lit(float(w))
        num = p * wc if num is None else num + p * wc
        den = wc if den is None else den + wc
    return F.when(den > 0, F.least(F.greatest(num / den, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.5))


def poisson_cdf(lam: float, tail: float = 1e-17) -> list[float]:
    """Cumulative Poisson(lam) probabilities P(X <= k) for k = 0, 1, ... until the tail is negligible."""
    out, p, k, acc = [], math.exp(-lam), 0, 0.0
    while True:
        acc += p
        out.append(acc)
        if 1.0 - acc < tail or k > 1000:
            return out
        k += 1
        p *= lam / k


def poisson_draw(u: Column, lam: float = 1.0) -> Column:
    """Poisson(lam) variate from a uniform ``u`` by inverse CDF: the number of
    cumulative probabilities at or below u."""
    cdf = F.array(*[F.lit(c) for c in poisson_cdf(lam)])
    return F.aggregate(cdf, F.lit(0), lambda acc, c: acc + F.when(c <= u, 1).otherwise(0))


def bagging_weights(df: DataFrame, row_key: str, members: int = 10, lam: float = 1.0, seed: int = 1) -> DataFrame:
    """One row per (row, member) with an online-bagging multiplicity drawn from Poisson(lam).

    The uniform behind each draw is a hash of (seed, row key, member), so a
    weight depends on nothing else: not on partitioning, order or retries.
    """
    m = F.explode(F.sequence(F.lit(0), F.lit(members - 1))).alias("member")
    out = df.select(row_key, m)
    u = unit_hash(F.lit(seed), F.col(row_key), F.col("member"))
    return out.select(row_key, F.col("member").cast("int"), poisson_draw(u, lam).cast("int").alias("weight"))


def hash_order(values: Column, *salt: Column) -> Column:
    """The array sorted by a hash of (salt..., value): a reproducible shuffle."""
    keyed = F.transform(values, lambda v: F.struct(F.xxhash64(*salt, v).alias("h"), v.alias("v")))
    return F.transform(F.array_sort(keyed), lambda x: x["v"])


def random_patches(members: DataFrame, n_features: int, size: int = 5, seed: int = 42,
                   member_col: str = "member") -> DataFrame:
    """Each member's subspace: min(size, n_features) distinct feature indices
    drawn by a hash of (seed, member, feature), ascending. The label is never
    a feature index."""
    universe = F.sequence(F.lit(0), F.lit(n_features - 1))
    picked = F.slice(hash_order(universe, F.lit(seed), F.col(member_col)), 1, min(size, n_features))
    return members.select(F.col(member_col).cast("int").alias("member"), F.array_sort(picked).alias("features"))


def repair_subspaces(members: DataFrame, weak: Column, strong: Column, n_features: int, min_overlap: int = 1,
                     reset_ratio: float = 0.0, seed: int = 1) -> DataFrame:
    """Strip weak features from member subspaces and refill them.

    ``members`` has (member, features); ``weak`` and ``strong`` are array
    columns (the removed and added sets of a selection change). A member
    holding at least ``min_overlap`` weak features loses them and is refilled
    to its old size in a hash order of (seed, member, feature): first from
    strong features it does not hold, then from features neither weak nor held.
    ``flagged`` marks members whose overlap / old size reaches ``reset_ratio``.
    """
    held = F.col("features")
    overlap = F.size(F.array_intersect(held, weak))
    kept = F.array_except(held, weak)
    salt = (F.lit(seed), F.col("member"))
    from_strong = hash_order(F.array_except(strong, held), *salt)
    need = F.size(held) - F.size(kept)
    first = F.slice(from_strong, 1, F.greatest(need, F.lit(0)))
    pool = F.array_except(F.array_except(F.array_except(F.sequence(F.lit(0), F.lit(n_features - 1)), weak), held),
                          first)
    second = F.slice(hash_order(pool, *salt), 1, F.greatest(need - F.size(first), F.lit(0)))
    changed = overlap >= F.lit(min_overlap)
    refilled = F.array_sort(F.concat(kept, first, second))
    return members.select(
        F.col("member").cast("int").alias("member"),
        overlap.cast("int").alias("overlap"),
        changed.alias("changed"),
        ((overlap.cast("double") / F.size(held).cast("double")) >= F.lit(float(reset_ratio))).alias("flagged"),
        F.when(changed, refilled).otherwise(F.array_sort(held)).alias("new_features"),
    )
