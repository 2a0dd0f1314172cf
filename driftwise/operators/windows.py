"""Count-based stream windows: local click rate, trailing statistics, row deltas."""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwise.operators.ordering import TRAILING_BLOCK, overlap_blocks, trailing_sums
from pyspark.sql import Window


def local_ctr(
    stream: DataFrame,
    label: str = "click",
    n: int = 10000,
    every: int = 5000,
    seq_col: str = "seq",
    block: int = TRAILING_BLOCK,
) -> DataFrame:
    """Percent click rate of the latest ``n`` rows (current included), at every
    ``seq > 0`` divisible by ``every``; fewer rows near the start, divided by the
    true row count.

    Rows are first summed into panes of ``gcd(n, every)`` rows (partial
    aggregation, so only one small row per pane is shuffled); the trailing
    window then runs over the pane table. Pane ``p >= 1`` holds rows
    ``(p - 1) * g + 1 .. p * g`` and pane 0 holds row 0, so a window ending on a
    multiple of ``every`` is a whole number of panes.
    """
    g = gcd(n, every)
    s = F.col(seq_col)
    pane = F.when(s == 0, F.lit(0)).otherwise(F.floor((s + F.lit(g - 1)) / F.lit(g))).cast("bigint")
    panes = stream.groupBy(pane.alias("_pane")).agg(
        F.count(F.lit(1)).alias("_pn"), F.sum(F.col(label).cast("double")).alias("_ps")
    )
    sums = trailing_sums(
        panes, "_pane", {"rows": F.col("_pn"), "clicks": F.col("_ps")}, n // g, include_current=True, block=block
    )
    return (
        sums.filter((F.col("_pane") > 0) & (F.col("_pn") == g) & (F.pmod(F.col("_pane") * g, F.lit(every)) == 0))
        .select(
            (F.col("_pane") * g).cast("bigint").alias("seq"),
            F.col("rows_sum").cast("bigint").alias("window_rows"),
            (F.lit(100.0) * F.col("clicks_sum") / F.col("rows_sum")).alias("ctr_percent"),
        )
    )


def row_delta(
    df: DataFrame, value: str | Column, seq_col: str = "seq", name: str = "delta", block: int = TRAILING_BLOCK
) -> DataFrame:
    """Difference of ``value`` from the previous row of the whole stream; 0 on the first row.

    The previous row comes from a one-row overlap between blocks, so the lag is
    a window over one block, never over the whole stream.
    """
    v = F.col(value) if isinstance(value, str) else value
    blk = overlap_blocks(df.withColumn("_dv", v.cast("double")), seq_col, 1, block)
    w = Window.partitionBy("_blk").orderBy(seq_col)
    out = blk.withColumn(name, F.coalesce(F.col("_dv") - F.lag("_dv", 1).over(w), F.lit(0.0)))
    return out.filter(~F.col("_copy")).drop("_blk", "_copy", "_dv")


def rolling_stats(
    df: DataFrame,
    values: dict[str, str | Column],
    n: int = 1000,
    seq_col: str = "seq",
    block: int = TRAILING_BLOCK,
) -> DataFrame:
    """Mean and sample standard deviation of each value over the previous ``n``
    rows of the whole stream (current excluded), and delta = value - mean.

    Row 0 has mean 0 and delta 0; rows with fewer than two earlier rows have
    std 0. Adds ``<name>_mean``, ``<name>_std``, ``<name>_delta``.
    Sums run over block-centered values inside overlapping blocks, so the
    variance never comes from a long prefix difference.
    """
    vals = {k: (F.col(v) if isinstance(v, str) else v) for k, v in values.items()}
    t = trailing_sums(df.select("*", *[v.alias(f"_x_{k}") for k, v in vals.items()]),
                      seq_col, {k: F.col(f"_x_{k}") for k in vals}, n, include_current=False,
                      block=block, center=True)
    wn = F.col("_wn").cast("double")
    for k in vals:
        cmean = F.col(f"{k}_sum") / wn
        mean = F.col(f"{k}_c") + cmean
        var = (F.col(f"{k}_sq") - F.col(f"{k}_sum") * F.col(f"{k}_sum") / wn) / (wn - 1)
        t = t.withColumn(f"{k}_mean", F.when(wn > 0, mean).otherwise(F.lit(0.0)))
        t = t.withColumn(f"{k}_std", F.when(wn > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0)))
        t = t.withColumn(f"{k}_delta", F.when(wn > 0, F.col(f"_x_{k}") - mean).otherwise(F.lit(0.0)))
        t = t.drop(f"{k}_sum", f"{k}_sq", f"{k}_c", f"_x_{k}")
    return t.drop("_wn")
