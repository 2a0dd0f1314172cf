"""Profiling aggregations over raw logs: one pass each, unpivoted into long tables."""

from __future__ import annotations

from collections.abc import Sequence
from math import pi, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwise.operators.ordering import ordered_prefix

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _unpivot_one_row(row_df: DataFrame, entries: list[tuple]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry (struct fields given)."""
    return row_df.select(F.explode(F.array(*[F.struct(*e) for e in entries])).alias("_e")).select("_e.*")


def table_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: stored type, the table's row count, non-null count and mean
    (mean only for numeric columns). One aggregation pass."""
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        if isinstance(types[c], _NUMERIC):
            aggs.append(F.avg(F.col(c).cast("double")).alias(f"_m{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        mean = F.col(f"_m{i}") if isinstance(types[c], _NUMERIC) else F.lit(None).cast("double")
        entries.append(
            (
                F.lit(c).alias("column_name"),
                F.lit(types[c].simpleString().lower()).alias("data_type"),
                F.col("_rows").cast("bigint").alias("row_count"),
                F.col(f"_nn{i}").cast("bigint").alias("non_null"),
                mean.alias("mean"),
            )
        )
    return _unpivot_one_row(row, entries)


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows and percent per non-null class value (percent of rows with a class)."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (F.lit(100.0) * F.col("rows") / total).alias("percent"))


def column_cardinality(df: DataFrame, top: int = 50, approx: bool = False) -> DataFrame:
    """Distinct non-null values per column, largest first (ties by name), top ``top``.

    Exact by default: the table is unpivoted to (column, value) pairs, reduced
    to distinct pairs (map-side first), then counted per column. ``approx``
    uses HyperLogLog per column instead.
    """
    cols = df.columns
    if approx:
        row = df.agg(*[F.approx_count_distinct(c).alias(f"_d{i}") for i, c in enumerate(cols)])
        counts = _unpivot_one_row(
            row, [(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("distinct_values"))
                  for i, c in enumerate(cols)]
        )
    else:
        pairs = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                                for c in cols])).alias("_e")
        ).select("_e.*").filter(F.col("v").isNotNull())
        counts = pairs.distinct().groupBy("column_name").agg(
            F.count(F.lit(1)).cast("bigint").alias("distinct_values")
        )
        # Columns that are null on every row still get a row with 0.
        names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        counts = names.join(counts, "column_name", "left").select(
            "column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")
        )
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("distinct_values"), "column_name")).cast("int")
    )
    return ranked.filter(F.col("rank") <= top).select("rank", "column_name", "distinct_values")


def ctr_by(df: DataFrame, dims: Sequence[str], label: str = "click", count_name: str = "impressions") -> DataFrame:
    """Rows and 100 x mean label per value of the dimensions (null its own group)."""
    return df.groupBy(*dims).agg(
        F.count(F.lit(1)).alias(count_name), (F.lit(100.0) * F.avg(F.col(label).cast("double"))).alias("ctr_percent")
    )


def label_counts_by(df: DataFrame, dim: str, label: str = "click", names=("not_clicked", "clicked")) -> DataFrame:
    """Rows per (category, label) as one column per label value; missing pairs give 0."""
    return df.groupBy(dim).agg(
        *[F.sum(F.when(F.col(label) == v, 1).otherwise(0)).cast("bigint").alias(n) for v, n in enumerate(names)]
    )


def missing_rates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Percent of null (or NaN, for floating columns) values per column."""
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        miss = F.col(c).isNull()
        if isinstance(types[c], (T.FloatType, T.DoubleType)):
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.sum(F.when(miss, 1).otherwise(0)).alias(f"_x{i}"))
    row = df.agg(*aggs)
    return _unpivot_one_row(
        row,
        [(F.lit(c).alias("column_name"), (F.lit(100.0) * F.col(f"_x{i}") / F.col("_rows")).alias("missing_percent"))
         for i, c in enumerate(cols)],
    )


def present_values(df: DataFrame, col: str) -> DataFrame:
    """Non-missing values of a numeric column (nulls and NaN dropped)."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~F.isnan(c))


def exact_quantile(values: DataFrame, col: str, q: float) -> float | None:
    """Linearly interpolated quantile (position q * (m - 1) of the sorted values).

    Exact and distributed: values are counted per distinct value, ranked by a
    range-partitioned running count, and only the two neighbours of the
    position are brought back to the driver.
    """
    counts = values.groupBy(F.col(col).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ranked = ordered_prefix(counts, [], "_v", {"_before": F.col("_c")})
    m = values.count()
    if m == 0:
        return None
    pos = q * (m - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    picks = ranked.filter(
        ((F.col("_before") <= lo) & (F.col("_before") + F.col("_c") > lo))
        | ((F.col("_before") <= hi) & (F.col("_before") + F.col("_c") > hi))
    ).orderBy("_v").collect()
    v_lo = next(r["_v"] for r in picks if r["_before"] <= lo < r["_before"] + r["_c"])
    v_hi = next(r["_v"] for r in picks if r["_before"] <= hi < r["_before"] + r["_c"])
    return v_lo + (v_hi - v_lo) * (pos - lo)


def trim_upper_quantile(df: DataFrame, col: str, q: float = 0.99, keep: Sequence[str] = ()) -> DataFrame:
    """Non-missing values strictly below their interpolated ``q`` quantile."""
    vals = present_values(df, col)
    cut = exact_quantile(vals, col, q)
    if cut is None:
        return vals.select(*keep, F.col(col).alias("value")).limit(0)
    return vals.filter(F.col(col) < F.lit(cut)).select(*keep, F.col(col).alias("value"))


def histogram(values: DataFrame, col: str = "value", bins: int = 30) -> DataFrame:
    """Equal-width counts from the minimum to the maximum, last bin closed;
    empty bins included. All-equal values use the range (v - 0.5, v + 0.5)."""
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    spark = values.sparkSession
    if stats["n"] == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins)] + [hi]
    v = F.col(col)
    raw = F.floor((v - F.lit(lo)) / F.lit(step)).cast("int")
    b = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    counts = values.select(b.alias("_b"), v.alias("_v"))
    edge_map = F.create_map(*[x for i, e in enumerate(edges) for x in (F.lit(i), F.lit(float(e)))])
    lower_b = F.element_at(edge_map, F.col("_b"))
    upper_b = F.element_at(edge_map, F.col("_b") + 1)
    fixed = (
        F.when(F.col("_v") < lower_b, F.col("_b") - 1)
        .when((F.col("_b") < bins - 1) & (F.col("_v") >= upper_b), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    agg = counts.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(bins)], "bin int, lower double, upper double"
    )
    return grid.join(F.broadcast(agg), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def density_curve(values: DataFrame, col: str = "value", points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` from min - 3h to
    max + 3h, with Scott's bandwidth h = s * m^(-1/5); empty when s is 0 or m < 2.

    Each value adds its kernel to every grid point inside the task that reads
    it (``explode`` of the point index followed by a partial sum), so only one
    row per grid point and task is shuffled.
    """
    spark = values.sparkSession
    st = values.agg(
        F.count(F.lit(1)).alias("m"), F.stddev_samp(col).alias("s"), F.min(col).alias("lo"), F.max(col).alias("hi")
    ).first()
    empty = spark.createDataFrame([], "point int, x double, density double")
    m = st["m"]
    if m is None or m < 2 or st["s"] is None or st["s"] == 0:
        return empty
    h = float(st["s"]) * m ** (-1.0 / 5.0)
    start, stop = float(st["lo"]) - 3 * h, float(st["hi"]) + 3 * h
    step = (stop - start) / (points - 1)
    pt = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    x = (F.lit(start) + F.col("point").cast("double") * F.lit(step))
    terms = values.select(F.col(col).cast("double").alias("_v"), pt).select(
        "point", F.exp(-F.pow((x - F.col("_v")) / F.lit(h), 2) / 2.0).alias("_k")
    )
    sums = terms.groupBy("point").agg(F.sum("_k").alias("_s"))
    norm = 1.0 / (m * h * sqrt(2 * pi))
    return sums.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(start) + F.col("point").cast("double") * F.lit(step)).alias("x"),
        (F.col("_s") * F.lit(norm)).alias("density"),
    )
