"""Stream order without a single-partition window.

A ``Window`` without ``partitionBy`` sends every row to one task. The stream
operators of this library need global order (positions, trailing windows, per-key
histories), so they use four patterns instead:

* ``with_sequence``: cut the order key into equal-frequency ranges, number rows
  inside each range and add broadcast range offsets (the offsets table has one
  row per range, so its size is bounded by the partition count).
* ``ordered_prefix``: the same idea for weighted running sums over an
  aggregated table (for example counts per distinct score).
* ``overlap_blocks``: cut the stream into blocks of ``seq`` and copy the last
  rows of each block into the next one, so a trailing window of bounded length
  is a window over one block.
* ``keyed_history``: per-key positions and trailing sums that stay balanced when
  one key holds a large share of the rows (partitioned by key *and* block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block of the stream; bounds the size of every window partition.
DEFAULT_BLOCK = 1 << 17
# The same for trailing windows of the whole stream, where each block is one task's work.
TRAILING_BLOCK = 1 << 15


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_buckets(
    df: DataFrame,
    order_col: str,
    partitions: int | None = None,
    bounds_from: DataFrame | None = None,
    bucket_col: str = "_bkt",
) -> DataFrame:
    """Add ``bucket_col``: the equal-frequency range of ``order_col``.

    Bounds are approximate quantiles of ``order_col`` computed once (on
    ``bounds_from`` when given, such as the raw table before cleaning) and
    fixed as literals, so every recomputation of a partition assigns the same
    buckets. The lookup is a binary search on the executors (``Bucketizer``).
    """
    from pyspark.ml.feature import Bucketizer

    n = _partitions(df, partitions)
    src = bounds_from if bounds_from is not None else df
    bounds: list[float] = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        got = src.select(F.col(order_col).cast("double").alias("_o")).agg(
            F.percentile_approx("_o", probs, 10000).alias("_q")
        ).first()
        bounds = sorted({float(b) for b in (got["_q"] or []) if b is not None})
    if not bounds:
        return df.withColumn(bucket_col, F.lit(0))
    splits = [float("-inf")] + bounds + [float("inf")]
    tmp = f"{bucket_col}_in"
    with_in = df.withColumn(tmp, F.col(order_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=bucket_col, handleInvalid="keep").transform(with_in)
    return out.withColumn(bucket_col, F.col(bucket_col).cast("int")).drop(tmp)


def with_sequence(
    df: DataFrame,
    order_by: Sequence[str],
    seq_col: str = "seq",
    partitions: int | None = None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add a dense 0-based position ``seq_col`` in the order of ``order_by``.

    ``order_by`` must be a total order whose leading column is numeric and
    close to unique (a file position, say). Rows are cut into equal-frequency
    ranges of that column (``range_buckets``), numbered inside each range with
    ``row_number``, and shifted by the row counts of all earlier ranges, which
    come from a table with one row per range (broadcast; its size is the
    partition count). No window ever spans more than one range.
    """
    bucketed = range_buckets(df, order_by[0], partitions, bounds_from)
    counts = bucketed.groupBy("_bkt").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bkt",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    numbered = bucketed.withColumn("_rn", F.row_number().over(Window.partitionBy("_bkt").orderBy(*order_by)))
    out = numbered.join(F.broadcast(offsets), "_bkt").withColumn(
        seq_col, (F.col("_off") + F.col("_rn") - 1).cast("bigint")
    )
    return out.drop("_bkt", "_rn", "_off")


def ordered_prefix(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weights: dict[str, str | Column],
    partitions: int | None = None,
) -> DataFrame:
    """Exclusive running sums of ``weights`` within each group, in the order of ``order_col``.

    For each output name ``k`` the column ``k`` holds the sum of the weight over
    the group's rows with a smaller ``order_col``. Meant for aggregated tables
    (one row per group and distinct value). Rows are cut into equal-frequency
    ranges of ``order_col``; running sums run inside (group, range), and the
    totals of earlier ranges come from a small per-(group, range) table, so a
    large group is spread over many tasks.
    """
    group_cols = list(group_cols)
    wcols = {k: (F.col(v) if isinstance(v, str) else v) for k, v in weights.items()}
    bucketed = range_buckets(df, order_col, partitions).select(
        "*", *[w.alias(f"_w_{k}") for k, w in wcols.items()]
    )
    local_w = (
        Window.partitionBy(*group_cols, "_bkt").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = bucketed.select(
        "*", *[F.coalesce(F.sum(f"_w_{k}").over(local_w), F.lit(0)).alias(f"_loc_{k}") for k in wcols]
    )
    totals = bucketed.groupBy(*group_cols, "_bkt").agg(*[F.sum(f"_w_{k}").alias(f"_tot_{k}") for k in wcols])
    before = Window.partitionBy(*group_cols).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_bkt",
        *[F.coalesce(F.sum(f"_tot_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in wcols],
    )
    out = local.join(offsets, [*group_cols, "_bkt"])
    for k in wcols:
        out = out.withColumn(k, F.col(f"_off_{k}") + F.col(f"_loc_{k}"))
    drop = ["_bkt"] + [f"_{p}_{k}" for k in wcols for p in ("w", "loc", "off")]
    return out.drop(*drop)


def overlap_blocks(df: DataFrame, seq_col: str, n_back: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Cut the stream into blocks of ``block`` rows by ``seq_col`` and copy the
    last ``n_back`` rows of each block into the next one.

    Adds ``_blk`` (block id) and ``_copy`` (true on copied rows). A window over
    ``partitionBy('_blk').orderBy(seq)`` then sees at least ``n_back`` earlier
    rows for every original row, and ``filter(~_copy)`` drops the copies.
    """
    if n_back > block:
        raise ValueError(f"block ({block}) must hold the trailing window ({n_back})")
    s = F.col(seq_col)
    pos = F.pmod(s, F.lit(block))
    shifts = F.when(pos >= F.lit(block - n_back), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    out = df.withColumn("_shift", F.explode(shifts))
    out = out.withColumn("_blk", F.floor(s / F.lit(block)).cast("bigint") + F.col("_shift"))
    return out.withColumn("_copy", F.col("_shift") == 1).drop("_shift")


def trailing_sums(
    df: DataFrame,
    seq_col: str,
    values: dict[str, str | Column],
    n: int,
    include_current: bool,
    block: int = TRAILING_BLOCK,
    center: bool = False,
) -> DataFrame:
    """Sums of each value over the trailing ``n`` rows of the whole stream.

    With ``include_current`` the window is rows ``[seq - n + 1, seq]``, else
    ``[seq - n, seq - 1]``; near the start it holds fewer rows. Output columns
    are ``<name>_sum`` and ``<name>_sq`` (sum of squares) plus ``_wn`` (rows in
    the window). Running sums restart at every block, so rounding stays local.
    With ``center`` the values are shifted by their block mean first (the sums
    are then of centered values, and ``<name>_c`` holds the shift); use it for
    variances.
    """
    n_back = n if include_current else n + 1
    blk = overlap_blocks(df, seq_col, n_back, max(block, n_back))
    vals = {k: (F.col(v) if isinstance(v, str) else v) for k, v in values.items()}
    blk = blk.select("*", *[v.cast("double").alias(f"_v_{k}") for k, v in vals.items()])
    part = Window.partitionBy("_blk")
    # Each step takes all values at once, so a block is buffered three times, however many values there are.
    if center:
        blk = blk.select("*", *[F.avg(f"_v_{k}").over(part).alias(f"{k}_c") for k in vals])
        blk = blk.withColumns({f"_v_{k}": F.col(f"_v_{k}") - F.col(f"{k}_c") for k in vals})
    run = part.orderBy(seq_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordw = part.orderBy(seq_col)
    blk = blk.select("*", *[F.sum(f"_v_{k}").over(run).alias(f"_r_{k}") for k in vals],
                     *[F.sum(F.col(f"_v_{k}") * F.col(f"_v_{k}")).over(run).alias(f"_q_{k}") for k in vals])
    s = F.col(seq_col)

    def back(total: str, rows: int) -> Column:
        return F.coalesce(F.lag(total, rows).over(ordw), F.lit(0.0))

    totals = [(f"{k}_{name}", f"_{p}_{k}") for k in vals for name, p in (("sum", "r"), ("sq", "q"))]
    if include_current:
        wn = F.least(s + 1, F.lit(n))
        blk = blk.select("*", *[(F.col(total) - back(total, n)).alias(name) for name, total in totals])
    else:
        wn = F.least(s, F.lit(n))
        blk = blk.select("*", *[(back(total, 1) - back(total, n + 1)).alias(name) for name, total in totals])
    blk = blk.withColumn("_wn", wn.cast("bigint"))
    drop = ["_blk", "_copy"] + [f"_{p}_{k}" for k in vals for p in ("v", "r", "q")]
    return blk.filter(~F.col("_copy")).drop(*drop)


def null_safe_key(c: str | Column) -> Column:
    """A non-null text key that keeps null apart from every value."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), x.cast("string")))


def keyed_history(
    df: DataFrame,
    key: str | Column,
    seq_col: str,
    values: dict[str, str | Column],
    n: int,
    block: int = DEFAULT_BLOCK,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per-key history over the previous ``n`` rows of the same key.

    Returns ``seq_col``, ``_kpos`` (earlier rows of that key, uncapped) and for
    each value ``<name>_prev`` = sum of the value over the key's previous up to
    ``n`` rows, current row excluded. Null keys form their own key. Columns in
    ``keep`` are carried through unchanged.

    A hot key does not land in one task: positions come from per-(key, block)
    counts with running offsets over blocks, running sums are windows over
    (key, block), and the sum ``n`` rows back is an equi-join on
    (key, key position), which hashes evenly because positions are unique.
    """
    kcol = null_safe_key(key)
    vals = {k: (F.col(v) if isinstance(v, str) else v) for k, v in values.items()}
    base = df.select(
        F.col(seq_col).alias("_seq"),
        kcol.alias("_k"),
        F.floor(F.col(seq_col) / F.lit(block)).cast("bigint").alias("_blk"),
        *[v.cast("double").alias(f"_v_{k}") for k, v in vals.items()],
        *keep,
    )
    kb = base.groupBy("_k", "_blk").agg(
        F.count(F.lit(1)).alias("_kb_n"), *[F.sum(f"_v_{k}").alias(f"_kb_{k}") for k in vals]
    )
    earlier = Window.partitionBy("_k").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    kb = kb.select(
        "_k",
        "_blk",
        F.coalesce(F.sum("_kb_n").over(earlier), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_kb_{k}").over(earlier), F.lit(0.0)).alias(f"_off_{k}") for k in vals],
    )
    rows = base.join(kb, ["_k", "_blk"])
    inblk = Window.partitionBy("_k", "_blk").orderBy("_seq")
    run = inblk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "_seq",
        "_k",
        *keep,
        (F.col("_off_n") + F.row_number().over(inblk) - 1).alias("_kpos"),
        *[(F.col(f"_off_{k}") + F.sum(f"_v_{k}").over(run) - F.col(f"_v_{k}")).alias(f"_c_{k}") for k in vals],
    )
    back = rows.select(
        "_k",
        (F.col("_kpos") + F.lit(n)).alias("_kpos"),
        *[F.col(f"_c_{k}").alias(f"_b_{k}") for k in vals],
    )
    joined = rows.join(back, ["_k", "_kpos"], "left")
    return joined.select(
        F.col("_seq").alias(seq_col),
        *keep,
        "_kpos",
        *[(F.col(f"_c_{k}") - F.coalesce(F.col(f"_b_{k}"), F.lit(0.0))).alias(f"{k}_prev") for k in vals],
    )


def stream_prefix(df: DataFrame, n: int, seq_col: str = "seq") -> DataFrame:
    """First ``n`` rows of an ordered stream; ``n <= 0`` keeps all rows."""
    if n <= 0:
        return df
    return df.filter(F.col(seq_col) < F.lit(n))


def snapshot_points(df: DataFrame, seq_col: str, every: int, with_final: bool = True) -> DataFrame:
    """Row counts at which a back-test takes a snapshot (column ``instance``):
    every ``every`` rows, plus the stream length when it is not a multiple.
    Read off the stream rows themselves, so it stays distributed."""
    s = F.col(seq_col)
    pts = df.filter(F.pmod(s + 1, F.lit(every)) == 0).select((s + 1).cast("bigint").alias("instance"))
    if with_final:
        final = (
            df.agg((F.max(s) + 1).cast("bigint").alias("instance"))
            .filter(F.col("instance").isNotNull() & (F.pmod(F.col("instance"), F.lit(every)) != 0))
        )
        pts = pts.unionByName(final)
    return pts
