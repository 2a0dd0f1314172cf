"""Segments of the click stream whose click rate changed at some point.

A segment is all rows that share a value in one column. Every place where a
segment can be cut in two is judged by how far the click rates of both parts
lie apart beyond what chance explains (a Bernstein bound that allows for the
many cuts tried).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_PART = 5
CHANCE = 0.002


def _margin(rate: Column, rows: Column, weight: Column) -> Column:
    """Difference of two click rates that chance explains, for parts of harmonic weight ``weight``."""
    log_term = F.log(2.0 * F.log(rows) / F.lit(CHANCE))
    return F.sqrt(2.0 * rate * (1.0 - rate) * log_term / weight) + 2.0 * log_term / (3.0 * weight)


def click_rate_changes(stream: DataFrame, columns: Sequence[str], label: str = "click", block: int = 1 << 17) -> DataFrame:
    """One row per segment with a significant change of its click rate.

    ``stream`` has a dense ``seq``. Returns ``column_name``, ``value`` (null is
    a value of its own), ``rows``, ``change_at`` (``seq`` of the first row after
    the best cut, the earliest on ties), ``rate_before`` and ``rate_after``.

    Running counts are taken within (segment, block of ``seq``) and start from
    the totals of the segment's earlier blocks, so a value that all rows share
    is spread over many tasks. Segments too small or too even to pass at any cut
    are dropped before their rows are shuffled by order.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    rows = stream.select("seq", F.col(label).cast("long").alias("_y"), pairs.alias("_s")).select(
        "_s.*", F.floor(F.col("seq") / block).alias("_block"), "seq", "_y"
    )
    segment = Window.partitionBy("column_name", "value")
    earlier = segment.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    n, rate = F.col("_n").cast("double"), F.col("_clicks") / F.col("_n")
    blocks = (
        rows.groupBy("column_name", "value", "_block")
        .agg(F.count(F.lit(1)).alias("_k"), F.sum("_y").alias("_c"))
        .select(
            F.col("column_name").alias("_name"), F.col("value").alias("_value"), F.col("_block").alias("_b"),
            F.coalesce(F.sum("_k").over(earlier), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_clicks_before"),
            F.sum("_k").over(segment).alias("_n"), F.sum("_c").over(segment).alias("_clicks"),
        )
        # No cut weighs more than a quarter of the rows, and no two rates differ by more than 1.
        .where((F.col("_n") >= 2 * MIN_PART) & (_margin(rate, n, n / 4.0) < 1.0))
    )
    same = (F.col("column_name") == F.col("_name")) & F.col("value").eqNullSafe(F.col("_value")) & (F.col("_block") == F.col("_b"))
    within = Window.partitionBy("column_name", "value", "_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        rows.join(blocks, same)
        .withColumn("_n0", F.col("_rows_before") + F.count(F.lit(1)).over(within))
        .withColumn("_c0", F.col("_clicks_before") + F.coalesce(F.sum("_y").over(within), F.lit(0)))
        .where((F.col("_n0") >= MIN_PART) & (F.col("_n") - F.col("_n0") >= MIN_PART))
        .withColumn("rate_before", F.col("_c0") / F.col("_n0"))
        .withColumn("rate_after", (F.col("_clicks") - F.col("_c0")) / (F.col("_n") - F.col("_n0")))
    )
    weight = 1.0 / (1.0 / F.col("_n0") + 1.0 / (F.col("_n") - F.col("_n0")))
    excess = F.abs(F.col("rate_before") - F.col("rate_after")) - _margin(rate, n, weight)
    best = F.max(F.struct(excess.alias("excess"), (-F.col("seq")).alias("back"), F.col("_n").alias("rows"), "rate_before", "rate_after"))
    return (
        cuts.where(excess > 0)
        .groupBy("column_name", "value")
        .agg(best.alias("_best"))
        .select("column_name", "value", "_best.rows", (-F.col("_best.back")).alias("change_at"), "_best.rate_before", "_best.rate_after")
    )
