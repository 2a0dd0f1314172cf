"""Drift operators: the adaptive-window (ADWIN) detector over pane summaries,
and splicing two labelled streams into a back-test stream with a planted drift.

ADWIN is sequential by nature: it folds one value after another into a window
of exponentially growing buckets and drops the oldest buckets while two parts
of the window have significantly different means. Spark reduces the rows of
each stream to *panes* first (count, sum and squared deviations of a run of
consecutive rows, a partial aggregation that shuffles one small row per pane);
only the pane table is folded, one task per stream key, which reads it in order
and never holds more than a batch of it. Cuts therefore fall on pane edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per pane at small scale; the libraries the detector comes from test for a cut every 32 rows.
DEFAULT_PANE = 32
# Most buckets kept per size level of the exponential histogram.
BUCKETS_PER_LEVEL = 5


def pane_summaries(df: DataFrame, signal: str, seq_col: str = "seq", keys: Sequence[str] = (),
                   pane: int = DEFAULT_PANE) -> DataFrame:
    """(keys..., _pane, _n, _sum, _m2, _last): per run of ``pane`` consecutive rows,
    the row count, sum, sum of squared deviations from the pane mean and last position."""
    v = F.col(signal).cast("double")
    return df.groupBy(*keys, F.floor(F.col(seq_col) / F.lit(pane)).cast("bigint").alias("_pane")).agg(
        F.count(v).alias("_n"),
        F.sum(v).alias("_sum"),
        (F.var_pop(v) * F.count(v)).alias("_m2"),
        F.max(seq_col).alias("_last"),
    )


class Adwin:
    """Adaptive window over weighted summaries (count, sum, squared deviations).

    Buckets are kept oldest first with a size level each; at most
    ``BUCKETS_PER_LEVEL`` per level, the two oldest of a full level merge into
    the next one. After each insert the window is cut while some split into an
    older and a newer part has means further apart than
    ``sqrt(2 v L / m) + 2 L / (3 m)``, with v the window variance,
    m = 1 / (1/n0 + 1/n1) and L = ln(2 ln(n) / delta).
    """

    def __init__(self, delta: float = 0.002, min_part: int = 5):
        self.delta = float(delta)
        self.min_part = int(min_part)
        self.level: list[int] = []
        self.n: list[float] = []
        self.s: list[float] = []
        self.m2: list[float] = []

    # (rows, sum, squared deviations) of the whole window; None when buckets were dropped since.
    _whole: tuple[float, float, float] | None = None

    def _totals(self) -> tuple[float, float, float]:
        if self._whole is None:
            n, s = sum(self.n), sum(self.s)
            mean = s / n if n else 0.0
            self._whole = n, s, sum(self.m2) + sum(a * (b / a - mean) ** 2 for a, b in zip(self.n, self.s) if a)
        return self._whole

    @property
    def width(self) -> int:
        return int(round(self._totals()[0]))

    def _merge_levels(self) -> None:
        """Merge the two oldest buckets of each full level, from the newest bucket back (levels never rise with position)."""
        lvl, end = 0, len(self.level)
        while True:
            a = end
            while a and self.level[a - 1] == lvl:
                a -= 1
            if end - a <= BUCKETS_PER_LEVEL:
                return
            b = a + 1
            n = self.n[a] + self.n[b]
            mean_a = self.s[a] / self.n[a] if self.n[a] else 0.0
            mean_b = self.s[b] / self.n[b] if self.n[b] else 0.0
            m2 = self.m2[a] + self.m2[b] + (mean_a - mean_b) ** 2 * self.n[a] * self.n[b] / n if n else 0.0
            self.n[a], self.s[a], self.m2[a], self.level[a] = n, self.s[a] + self.s[b], m2, lvl + 1
            del self.n[b], self.s[b], self.m2[b], self.level[b]
            lvl, end = lvl + 1, b

    def add(self, n: float, s: float, m2: float) -> bool:
        """Fold one summary in; True when the window was cut (a drift)."""
        if n <= 0:
            return False
        all_n, all_s, all_m2 = self._totals()
        apart = (all_s / all_n - s / n) ** 2 * all_n * n / (all_n + n) if all_n else 0.0
        self._whole = all_n + n, all_s + s, all_m2 + m2 + apart
        self.level.append(0)
        self.n.append(float(n))
        self.s.append(float(s))
        self.m2.append(float(m2))
        self._merge_levels()
        cut = False
        while len(self.n) > 1 and self._may_cut() and self._has_cut():
            cut = True
            del self.n[0], self.s[0], self.m2[0], self.level[0]
            self._whole = None
        return cut

    def _may_cut(self) -> bool:
        """False when no split comes near the bound of ``_has_cut``: its first term alone, a little lowered, is out of reach."""
        total_n, total_s, total_m2 = self._totals()
        if total_n < 2 * self.min_part:
            return False
        mean = total_s / total_n
        bound = 2.0 * total_m2 / total_n * math.log(2.0 * math.log(total_n) / self.delta) / total_n * (1 - 1e-6)
        older, ahead = 0.0, 0.0
        for n, s in zip(self.n[:-1], self.s):
            older += n
            ahead += s - n * mean
            if ahead * ahead >= bound * older * (total_n - older):
                return True
        return False

    def _has_cut(self) -> bool:
        n = np.asarray(self.n)
        s = np.asarray(self.s)
        m2 = np.asarray(self.m2)
        total_n = n.sum()
        if total_n < 2 * self.min_part:
            return False
        mean = s.sum() / total_n
        safe = np.where(n > 0, n, 1.0)
        var = (m2.sum() + (n * (s / safe - mean) ** 2).sum()) / total_n
        n0 = np.cumsum(n)[:-1]
        s0 = np.cumsum(s)[:-1]
        n1 = total_n - n0
        ok = (n0 >= self.min_part) & (n1 >= self.min_part)
        if not ok.any():
            return False
        n0, s0, n1 = n0[ok], s0[ok], n1[ok]
        gap = np.abs(s0 / n0 - (s.sum() - s0) / n1)
        m = 1.0 / (1.0 / n0 + 1.0 / n1)
        big_l = math.log(2.0 * math.log(total_n) / self.delta)
        eps = np.sqrt(2.0 * var * big_l / m) + 2.0 * big_l / (3.0 * m)
        return bool((gap > eps).any())


ALARM_FIELDS = [
    T.StructField("instance", T.LongType()),
    T.StructField("window_before", T.LongType()),
    T.StructField("window_after", T.LongType()),
    T.StructField("detector", T.StringType()),
]


def detect_drift(df: DataFrame, signal: str, seq_col: str = "seq", keys: Sequence[str] = (),
                 delta: float = 0.002, pane: int = DEFAULT_PANE, detector: str = "ADWIN") -> DataFrame:
    """ADWIN alarms on a 0/1 or [0, 1] signal, one independent detector per key.

    Returns (keys..., instance, window_before, window_after, detector): the
    0-based position of the last row of the pane whose insertion cut the
    window, and the window width in rows before and after the cut. The
    detector is not reset after an alarm.
    """
    keys = list(keys)
    panes = pane_summaries(df, signal, seq_col, keys, pane)
    key_fields = [f for f in panes.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + ALARM_FIELDS)

    names = keys or ["_stream"]

    def fold(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, det = None, None
        for pdf in parts:
            rows = []
            for key, n, s, m2, last in zip(zip(*(pdf[k] for k in names)), pdf["_n"], pdf["_sum"],
                                           pdf["_m2"].fillna(0.0), pdf["_last"]):
                if key != current:
                    current, det = key, Adwin(delta)
                before = det.width + int(n)
                if det.add(n, s if s == s else 0.0, m2):
                    rows.append((*key[: len(keys)], int(last), before, det.width, detector))
            yield pd.DataFrame(rows, columns=[f.name for f in out_schema])

    # Panes arrive sorted, so a task holds one batch of them however long a stream is.
    if not keys:
        panes = panes.withColumn("_stream", F.lit(0))
    ordered = panes.repartition(*names).sortWithinPartitions(*names, "_pane")
    return ordered.mapInPandas(fold, out_schema)


def inject_drift(before: DataFrame, after: DataFrame, at: int, width: int = 0, seed: int = 1,
                 side_col: str = "side_pos") -> DataFrame:
    """Splice two labelled tables into one stream that switches concept at ``at``.

    ``before`` and ``after`` each carry ``side_pos``, a dense 0-based position
    in their own order; each side is consumed from its own row 0. With
    ``width`` 0 the switch is sudden: positions below ``at`` take before-rows,
    the rest take after-rows. Otherwise position i draws the after side with
    probability rising linearly from 0 at ``at - width/2`` to 1 at
    ``at + width/2``. Draws use systematic sampling: the number of after-rows
    among the first i positions is floor((S_i + U) / (2 width)), with S_i the
    exact integer running sum of 2 width p_j and U uniform on 0 .. 2 width - 1
    from the seed. Each position's marginal probability is exactly p_i, the
    counts are closed-form (no running sum over rows, no shuffle), and the
    share of after-rows in any run of positions is within one row of its
    expectation. Output stops before the first position whose side is used up.

    Returns (position, side, source rows' other columns) joined on
    (side, side_pos).
    """
    spark = before.sparkSession
    n_before = before.count()
    n_after = after.count()
    cols = [c for c in before.columns if c != side_col]
    b = before.select(F.lit("before").alias("side"), F.col(side_col), *cols)
    a = after.select(F.lit("after").alias("side"), F.col(side_col), *cols)
    if width <= 0:
        left = b.filter(F.col(side_col) < at).withColumn("position", F.col(side_col).cast("bigint"))
        right = a.withColumn("position", (F.col(side_col) + F.lit(at)).cast("bigint"))
        return left.unionByName(right).select("position", "side", *cols)
    w = int(width)
    total = at + n_after - w // 2
    dec = T.DecimalType(38, 0)
    two_w = F.lit(2 * w).cast(dec)
    ja = max(0, -(-(2 * at - w) // 2))
    jb = max(ja, -(-(2 * at + w) // 2))
    c = w - 2 * at
    u = int(np.random.default_rng(seed).integers(0, 2 * w))

    def scaled_sum(i):
        hi = F.least(F.greatest(i, F.lit(ja).cast(dec)), F.lit(jb).cast(dec))
        ramp = (hi - F.lit(ja).cast(dec)) * (F.lit(ja).cast(dec) + hi - F.lit(1).cast(dec) + F.lit(c).cast(dec))
        return ramp + two_w * F.greatest(i - F.lit(jb).cast(dec), F.lit(0).cast(dec))

    pos = spark.range(0, max(total, 0)).select(F.col("id").alias("position"))
    i = F.col("position").cast(dec)
    cnt = F.floor((scaled_sum(i) + F.lit(u).cast(dec)) / two_w).cast("bigint")
    cnt_next = F.floor((scaled_sum(i + F.lit(1).cast(dec)) + F.lit(u).cast(dec)) / two_w).cast("bigint")
    drawn = pos.select(
        "position",
        F.when(cnt_next > cnt, F.lit("after")).otherwise(F.lit("before")).alias("side"),
        F.when(cnt_next > cnt, cnt).otherwise(F.col("position") - cnt).alias(side_col),
    )
    exhausted = drawn.filter(
        ((F.col("side") == "after") & (F.col(side_col) >= n_after))
        | ((F.col("side") == "before") & (F.col(side_col) >= n_before))
    ).agg(F.min("position").alias("_stop"))
    drawn = drawn.crossJoin(F.broadcast(exhausted)).filter(
        F.col("_stop").isNull() | (F.col("position") < F.col("_stop"))
    ).drop("_stop")
    rows = b.unionByName(a)
    return drawn.join(rows, ["side", side_col]).select("position", "side", *cols)
