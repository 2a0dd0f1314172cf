"""Feature ranking by information gain and the selectors built on it.

Features are addressed by index. A stream is turned into a long table of
(scope, feature, value, label) where a *scope* is the set of rows one ranking
looks at (the whole stream, the warm-up rows, one re-selection window, the
windows before and after an alarm). Information gain for every scope and
feature is then one aggregation, so all windows are ranked in one job.

Numeric features are discretised per scope into equal-frequency bins: with m
values and b = min(bins, m), cut i is the value at sorted position
floor(i * (m / b)) for i = 1..b-1 (double arithmetic). A value takes the number
of cuts below it, except that a value equal to one or more cuts lands where a
midpoint binary search over the cuts first meets an equal one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwise.operators.ordering import ordered_prefix, with_sequence

# Decimal places IG is rounded to before ranking, so ties do not depend on
# summation order.
RANK_PLACES = 12


def long_features(
    df: DataFrame,
    numeric: Sequence[tuple[int, Column]],
    nominal: Sequence[tuple[int, Column]],
    keep: Sequence[str] = ("seq", "label"),
) -> DataFrame:
    """Unpivot feature columns into (keep..., feature, numeric, num, nom)."""
    entries = [F.struct(F.lit(i).alias("feature"), F.lit(True).alias("numeric"), c.cast("double").alias("num"),
                        F.lit(None).cast("string").alias("nom")) for i, c in numeric]
    entries += [F.struct(F.lit(i).alias("feature"), F.lit(False).alias("numeric"), F.lit(None).cast("double").alias("num"),
                         c.cast("string").alias("nom")) for i, c in nominal]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_f")).select(*keep, "_f.*")


def _landings(bins: int) -> Iterator[tuple[int, int, int, int]]:
    """(n_cuts, lo, hi, landing) of every case that ``landing_table`` holds."""
    for n_cuts in range(1, bins):
        for lo in range(n_cuts):
            for hi in range(lo, n_cuts):
                a, b = 0, n_cuts - 1
                while a <= b:
                    mid = (a + b) // 2
                    if mid < lo:
                        a = mid + 1
                    elif mid > hi:
                        b = mid - 1
                    else:
                        break
                yield n_cuts, lo, hi, mid


def landing_table(spark: SparkSession, bins: int) -> DataFrame:
    """Where a binary search over ``n_cuts`` sorted cuts first meets a value
    equal to the cuts at indices lo..hi (0-based). One row per possible case;
    at most bins^3 / 6 rows, so it is broadcast."""
    return spark.createDataFrame(list(_landings(bins)), "_ncuts int, _lo int, _hi int, _landing int")


def quantile_cuts(long: DataFrame, scope_cols: Sequence[str], bins: int = 10) -> tuple[DataFrame, DataFrame]:
    """Cut points per (scope, numeric feature) and the value counts they came from.

    Returns ``(cuts, values)``: ``cuts`` has (scope..., feature, cut_index,
    cut, _m) and ``values`` has (scope..., feature, num, _cnt, _before), the
    distinct values with their exclusive rank.
    """
    scope_cols = list(scope_cols)
    keys = [*scope_cols, "feature"]
    vals = long.filter(F.col("numeric") & F.col("num").isNotNull()).groupBy(*keys, "num").agg(F.count(F.lit(1)).alias("_cnt"))
    if scope_cols:
        # A scope is a bounded window of rows, so one (scope, feature) group never
        # holds more distinct values than the window has rows: a plain window suffices.
        before = Window.partitionBy(*keys).orderBy("num").rowsBetween(Window.unboundedPreceding, -1)
        ranked = vals.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    else:
        # One feature over the whole table can have as many values as rows: cut into ranges.
        ranked = ordered_prefix(vals, keys, "num", {"_before": F.col("_cnt")})
    sizes = vals.groupBy(*keys).agg(F.sum("_cnt").alias("_m"))
    b = F.least(F.lit(bins), F.col("_m"))
    ranks = sizes.filter(b >= 2).select(
        *keys, "_m", F.explode(F.sequence(F.lit(1), (b - 1).cast("int"))).alias("cut_index")
    ).withColumn("_r", F.floor(F.col("cut_index") * (F.col("_m").cast("double") / b.cast("double"))).cast("bigint"))
    hit = ranked.join(ranks, keys).filter(
        (F.col("_r") >= F.col("_before")) & (F.col("_r") < F.col("_before") + F.col("_cnt"))
    )
    cuts = hit.select(*keys, F.col("cut_index").cast("int"), F.col("num").alias("cut"), "_m")
    return cuts, ranked


def numeric_bins(long: DataFrame, scope_cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Counts per (scope, feature, bin, label) for numeric features."""
    scope_cols = list(scope_cols)
    keys = [*scope_cols, "feature"]
    if scope_cols:
        return _bins_of_windows(long, keys, bins)
    cuts, ranked = quantile_cuts(long, scope_cols, bins)
    ranks = cuts.select(*keys, "cut_index", "_m").withColumn(
        "_r",
        F.floor(F.col("cut_index") * (F.col("_m").cast("double") / F.least(F.lit(bins), F.col("_m")).cast("double"))).cast("bigint"),
    ).withColumn("_ncuts", (F.least(F.lit(bins), F.col("_m")) - 1).cast("int"))
    pairs = ranked.join(ranks, keys, "left")
    eq = (F.col("_r") >= F.col("_before")) & (F.col("_r") < F.col("_before") + F.col("_cnt"))
    per_value = pairs.groupBy(*keys, "num").agg(
        F.sum(F.when(F.col("_r") < F.col("_before"), 1).otherwise(0)).cast("int").alias("_lt"),
        (F.min(F.when(eq, F.col("cut_index"))) - 1).cast("int").alias("_lo"),
        (F.max(F.when(eq, F.col("cut_index"))) - 1).cast("int").alias("_hi"),
        F.max("_ncuts").alias("_ncuts"),
    )
    land = landing_table(long.sparkSession, bins)
    binned = per_value.join(F.broadcast(land), ["_ncuts", "_lo", "_hi"], "left").select(
        *keys, "num", F.coalesce(F.col("_landing"), F.col("_lt"), F.lit(0)).alias("group_id")
    )
    counts = long.filter(F.col("numeric")).groupBy(*keys, "num", "label").agg(F.count(F.lit(1)).alias("cnt"))
    # Missing numeric values keep a row with a null group, so the feature is
    # still reported (they are skipped in the conditional term).
    return counts.join(binned, [*keys, "num"], "left").groupBy(
        *keys, F.col("group_id").cast("string").alias("group"), "label"
    ).agg(F.sum("cnt").alias("cnt"))


def _bins_of_windows(long: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """``numeric_bins`` of scopes that are bounded windows of rows.

    The values of one window and feature fit one task, so their ranks, and from
    these the cuts below and at each value, come from one pass over the counts.
    """
    counts = long.filter("numeric").groupBy(*keys, "num", "label").agg(F.count(F.lit(1)).alias("cnt"))
    present = F.when(F.col("num").isNotNull(), F.col("cnt")).otherwise(0)
    ranked = counts.select(
        "*",
        F.sum(present).over(Window.partitionBy(*keys)).alias("_m"),
        F.sum(present).over(Window.partitionBy(*keys).orderBy("num")).alias("_upto"),
        F.sum(present).over(Window.partitionBy(*keys, "num")).alias("_cnt"),
    )
    b = F.least(F.lit(bins), F.col("_m"))

    def cuts_below(rank: Column) -> Column:
        step = F.col("_m").cast("double") / b.cast("double")
        return sum((F.when((F.lit(i) < b) & (F.floor(F.lit(i) * step) < rank), 1).otherwise(0) for i in range(1, bins)), F.lit(0))

    placed = ranked.select(*keys, "num", "label", "cnt", (b - 1).cast("int").alias("_ncuts"),
                           cuts_below(F.col("_upto") - F.col("_cnt")).alias("_lo"),
                           (cuts_below(F.col("_upto")) - 1).alias("_hi"))
    land = landing_table(long.sparkSession, bins)
    group = F.when(F.col("num").isNotNull(), F.coalesce("_landing", "_lo"))
    return placed.join(F.broadcast(land), ["_ncuts", "_lo", "_hi"], "left").groupBy(
        *keys, group.cast("string").alias("group"), "label").agg(F.sum("cnt").alias("cnt"))


def nominal_counts(long: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Counts per (scope, feature, value, label) for nominal features (null value: null group)."""
    keys = [*scope_cols, "feature"]
    return (
        long.filter(~F.col("numeric"))
        .groupBy(*keys, F.col("nom").alias("group"), "label")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def _xlogx(c: Column) -> Column:
    return F.when(c > 0, c * F.log2(c)).otherwise(F.lit(0.0))


def information_gain_from_counts(group_counts: DataFrame, label_counts: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """IG = max(0, H(Y) - sum_g (n_g / n_valid) H(Y | g)) in bits per (scope, feature).

    ``group_counts``: (scope, feature, group, label, cnt), where a null group
    holds the rows whose value is missing (they count in H(Y) but are skipped
    in the conditional term); ``label_counts``: (scope, label, cnt) over all
    rows of the scope. A feature with no present value gets 0.
    """
    scope_cols = list(scope_cols)
    keys = [*scope_cols, "feature"]
    per_group = group_counts.groupBy(*keys, "group").agg(
        F.sum("cnt").cast("double").alias("_ng"), F.sum(_xlogx(F.col("cnt").cast("double"))).alias("_s")
    )
    present = F.col("group").isNotNull()
    cond = per_group.groupBy(*keys).agg(
        F.sum(F.when(present, F.col("_ng")).otherwise(0.0)).alias("_nvalid"),
        F.sum(F.when(present, _xlogx(F.col("_ng")) - F.col("_s")).otherwise(0.0)).alias("_wsum"),
    )
    hy = label_counts.groupBy(*scope_cols).agg(
        F.sum("cnt").cast("double").alias("_n"), F.sum(_xlogx(F.col("cnt").cast("double"))).alias("_sy")
    ).select(*scope_cols, (F.log2("_n") - F.col("_sy") / F.col("_n")).alias("_hy"))
    if scope_cols:
        out = cond.join(hy, scope_cols)
    else:
        one = F.lit(1).alias("_one")
        out = cond.select("*", one).join(F.broadcast(hy.select("*", one)), "_one")
    ig = F.when(F.col("_nvalid") > 0, F.greatest(F.lit(0.0), F.col("_hy") - F.col("_wsum") / F.col("_nvalid"))).otherwise(
        F.lit(0.0)
    )
    return out.select(*keys, ig.alias("ig"))


def information_gain(
    df: DataFrame,
    numeric: Sequence[tuple[int, Column]],
    nominal: Sequence[tuple[int, Column]],
    scope: Column | None = None,
    label: str = "label",
    bins: int = 10,
) -> DataFrame:
    """IG of every feature about ``label`` for every scope value.

    ``scope`` is a column assigning each row to a ranking scope (null rows are
    left out); without it the whole table is one scope. Returns (scope,
    feature, ig) or (feature, ig).
    """
    scope_cols = ["scope"] if scope is not None else []
    base = df.select(*([scope.alias("scope")] if scope is not None else []), F.col(label).alias("label"), *[c.alias(f"_n{i}") for i, c in numeric], *[c.alias(f"_c{i}") for i, c in nominal])
    if scope is not None:
        base = base.filter(F.col("scope").isNotNull())
    # Each kind is unpivoted alone, so neither makes rows that the other would drop.
    keep = [*scope_cols, "label"]
    parts = []
    if numeric:
        parts.append(numeric_bins(long_features(base, [(i, F.col(f"_n{i}")) for i, _ in numeric], [], keep), scope_cols, bins))
    if nominal:
        parts.append(nominal_counts(long_features(base, [], [(i, F.col(f"_c{i}")) for i, _ in nominal], keep), scope_cols))
    groups = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    labels = base.groupBy(*scope_cols, "label").agg(F.count(F.lit(1)).alias("cnt"))
    return information_gain_from_counts(groups, labels, scope_cols)


def nominal_gains(df: DataFrame, nominal: Sequence[tuple[int, Column]], classes: Sequence[int], label: str = "label") -> DataFrame:
    """(feature, ig) of nominal features about a label that only takes the values in ``classes``.

    Each value is shuffled once with its count per class. The classes' totals
    follow from the same counts, so the rows are read and unpivoted once.
    """
    base = df.select(F.col(label).alias("label"), *[c.alias(f"_c{i}") for i, c in nominal])
    long = long_features(base, [], [(i, F.col(f"_c{i}")) for i, _ in nominal], ["label"])
    counts = [f"_n{i}" for i in range(len(classes))]
    groups = long.groupBy("feature", F.col("nom").alias("group")).agg(
        *[F.count_if(F.col("label") == F.lit(c)).cast("double").alias(n) for n, c in zip(counts, classes)])
    in_group = sum((F.col(n) for n in counts), F.lit(0.0))
    spread = _xlogx(in_group) - sum((_xlogx(F.col(n)) for n in counts), F.lit(0.0))
    present = F.col("group").isNotNull()
    totals = groups.groupBy("feature").agg(
        *[F.sum(n).alias(n) for n in counts],
        F.sum(F.when(present, in_group).otherwise(0.0)).alias("_nvalid"),
        F.sum(F.when(present, spread).otherwise(0.0)).alias("_wsum"))
    gain = spread / in_group - F.col("_wsum") / F.col("_nvalid")
    return totals.select("feature", F.when(F.col("_nvalid") > 0, F.greatest(F.lit(0.0), gain)).otherwise(0.0).alias("ig"))


def rank_features(ig: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Adds ``rank`` (1 = largest IG, ties by smaller feature index) per scope."""
    w = Window.partitionBy(*scope_cols).orderBy(F.desc(F.round("ig", RANK_PLACES)), "feature")
    return ig.withColumn("rank", F.row_number().over(w).cast("int"))


def top_k(ig: DataFrame, k: int, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Top ``k`` features per scope with their rank."""
    return rank_features(ig, scope_cols).filter(F.col("rank") <= k)


def default_k(d: int) -> int:
    """Selection size for d features: max(2, min(20, d div 5))."""
    return max(2, min(20, d // 5))


def default_warmup(limit: int) -> int:
    """Warm-up rows for a run of ``limit`` rows: min(5000, limit div 4)."""
    return min(5000, limit // 4)


def periodic_top_k(
    stream: DataFrame,
    numeric: Sequence[tuple[int, Column]],
    nominal: Sequence[tuple[int, Column]],
    k: int,
    n: int = 5000,
    every: int = 5000,
    initial: Sequence[int] | None = None,
    label: str = "label",
    bins: int = 10,
) -> DataFrame:
    """After every ``every`` rows, the top ``k`` features of the last ``n`` rows.

    One row per re-selection: ``rows_seen``, ``selected`` (sorted) and
    ``changed`` versus the previous set (the first ``k`` indices before the
    first window). Each row is exploded into the ceil(n / every) windows that
    hold it, so every window is ranked in the same aggregation.
    """
    s = F.col("seq")
    span = -(-n // every)
    k_first = F.floor(s / every) + 1
    ends = F.sequence((k_first * every).cast("bigint"), ((k_first + span - 1) * every).cast("bigint"), F.lit(every).cast("bigint"))
    win = stream.select("*", F.explode(ends).alias("_t")).filter(s >= F.col("_t") - F.lit(n))
    # A window is complete when the stream reaches its end.
    sizes = win.groupBy("_t").agg(F.count(F.lit(1)).alias("_wn"), F.max("seq").alias("_last"))
    complete = sizes.filter(F.col("_last") == F.col("_t") - 1).select("_t")
    win = win.join(complete, "_t", "left_semi")
    ig = information_gain(win, numeric, nominal, scope=F.col("_t"), label=label, bins=bins)
    top = top_k(ig, k, ["scope"])
    sets = top.groupBy("scope").agg(F.array_sort(F.collect_list("feature")).alias("selected"))
    init = sorted(initial) if initial is not None else list(range(k))
    prev = sets.select((F.col("scope") + every).alias("scope"), F.col("selected").alias("_prev"))
    out = sets.join(prev, "scope", "left").select(
        F.col("scope").cast("bigint").alias("rows_seen"),
        "selected",
        (F.col("selected") != F.coalesce(F.col("_prev"), F.array(*[F.lit(i) for i in init]))).alias("changed"),
        F.coalesce(F.col("_prev"), F.array(*[F.lit(i) for i in init])).alias("previous"),
    )
    return out


def selection_changes(periodic: DataFrame) -> DataFrame:
    """Features added and removed at each re-selection that changed the set."""
    return periodic.filter("changed").select(
        "rows_seen",
        F.array_sort(F.array_except("selected", "previous")).alias("added"),
        F.array_sort(F.array_except("previous", "selected")).alias("removed"),
    )


def gain_shift(ig_by_side: DataFrame) -> DataFrame:
    """(feature, ig_before, ig_after, delta) from IG scoped 'before'/'after'."""
    piv = ig_by_side.groupBy("feature").agg(
        F.max(F.when(F.col("scope") == "before", F.col("ig"))).alias("ig_before"),
        F.max(F.when(F.col("scope") == "after", F.col("ig"))).alias("ig_after"),
    )
    return piv.select("feature", "ig_before", "ig_after", (F.col("ig_after") - F.col("ig_before")).alias("delta"))


def _bins_of(values: np.ndarray, bins: int, landing: np.ndarray) -> np.ndarray:
    """The equal-frequency bin of each present value of one window."""
    m = len(values)
    b = min(bins, m)
    cuts = np.sort(values)[np.floor(np.arange(1, b) * (m / max(b, 1))).astype(int)]
    lo, above = np.searchsorted(cuts, values, "left"), np.searchsorted(cuts, values, "right")
    return np.where(lo < above, landing[len(cuts), lo, above - 1], lo)


def _gain_of(groups: np.ndarray, labels: np.ndarray, classes: int, entropy: float) -> float:
    """Information gain of the rows with a present value, as ``information_gain_from_counts`` defines it."""
    if not len(groups):
        return 0.0
    counts = np.bincount(groups * classes + labels, minlength=(int(groups.max()) + 1) * classes).reshape(-1, classes)
    return max(0.0, entropy - (_sum_xlogx(counts.sum(axis=1)) - _sum_xlogx(counts)) / len(groups))


def _sum_xlogx(counts: np.ndarray) -> float:
    some = counts[counts > 0].astype(float)
    return float((some * np.log2(some)).sum())


def gain_shifts(
    stream: DataFrame,
    alarms: DataFrame,
    n: int,
    numeric: Sequence[tuple[int, Column]],
    nominal: Sequence[tuple[int, Column]],
    label: str = "label",
    bins: int = 10,
) -> DataFrame:
    """(alarm_at, feature, ig_before, ig_after, delta) for every distinct ``alarm_at`` of ``alarms``.

    The gain is that of the ``n`` rows before the alarm and of the ``n`` rows
    from it on. Alarms with fewer than ``n`` / 4 rows before them or ``n`` after
    them are left out.

    The stream is cut into stretches of ``n`` rows. The alarms of a stretch meet
    its rows and those of both neighbours, 3 ``n`` rows at most. So a row is moved
    three times at most, however many alarms lie around it.
    """
    at, s = F.col("alarm_at"), F.col("seq")
    last = stream.agg(F.max("seq")).first()[0]
    wanted = alarms.select(at.cast("bigint").alias("alarm_at")).distinct().where((at >= n // 4) & (at + n - 1 <= F.lit(last)))
    wanted = wanted.withColumn("_stretch", F.floor(at / n))
    # Numbers travel as one array, which keeps the plan small when there are many features.
    rows = stream.select("seq", F.col(label).alias("label"), F.array(*[c.cast("double") for _, c in numeric]).cast("array<double>").alias("_numbers"),
                         *[c.cast("string").alias(f"_c{i}") for i, c in nominal])
    own = F.floor(s / n)
    near = rows.withColumn("_stretch", F.explode(F.array(own - 1, own, own + 1))).join(wanted.select("_stretch").distinct(), "_stretch", "left_semi")
    landing = np.zeros((bins, bins, bins), np.int64)
    for n_cuts, lo, hi, found in _landings(bins):
        landing[n_cuts, lo, hi] = found
    numbers, names = [i for i, _ in numeric], [i for i, _ in nominal]

    def rank(around: pa.Table, raised: pa.Table) -> pa.Table:
        around = around.sort_by("seq").combine_chunks()
        seq = around["seq"].to_numpy()
        outcomes = pc.dictionary_encode(around["label"], null_encoding="encode").combine_chunks()
        labels, classes = outcomes.indices.to_numpy().astype(np.int64), len(outcomes.dictionary)
        flat, shape = around["_numbers"].combine_chunks().flatten(), (len(seq), len(numbers))
        values, present = (np.ascontiguousarray(x.to_numpy(zero_copy_only=False).reshape(shape).T) for x in (flat, flat.is_valid()))
        features = [(i, True, values[at], present[at]) for at, i in enumerate(numbers)]
        for i in names:
            column = pc.dictionary_encode(around[f"_c{i}"]).combine_chunks()
            indices = column.indices.fill_null(0).to_numpy().astype(np.int64)
            features.append((i, False, indices, column.is_valid().to_numpy(zero_copy_only=False)))
        out = []
        for t in raised["alarm_at"].to_pylist():
            sides = []
            for start, end in np.searchsorted(seq, [(t - n, t), (t, t + n)]).tolist():
                y = labels[start:end]
                entropy = math.log2(len(y)) - _sum_xlogx(np.bincount(y)) / len(y) if len(y) else 0.0
                gains = []
                for _, ordered, values, present in features:
                    held = present[start:end]
                    v = values[start:end][held]
                    gains.append(_gain_of(_bins_of(v, bins, landing) if ordered else v, y[held], classes, entropy) if len(y) else None)
                sides.append(gains)
            out += [(t, i, *gains) for (i, *_), *gains in zip(features, *sides)]
        return pa.table(dict(zip(("alarm_at", "feature", "ig_before", "ig_after"), map(list, zip(*out)))), schema=ranked)

    ranked = pa.schema([("alarm_at", pa.int64()), ("feature", pa.int32()), ("ig_before", pa.float64()), ("ig_after", pa.float64())])
    gains = near.groupBy("_stretch").cogroup(wanted.groupBy("_stretch")).applyInArrow(
        rank, "alarm_at bigint, feature int, ig_before double, ig_after double")
    return gains.withColumn("delta", F.col("ig_after") - F.col("ig_before"))


def drift_top_k(shift: DataFrame, k: int, threshold: float, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Re-selection after a drift from the later ranking and the gain change.

    Start from the top ``k`` by later IG; add features whose gain rose by more
    than ``threshold``; remove those whose gain fell by more than it; keep the
    best ``k`` by later IG when more remain; fall back to the starting set when
    none remain. The set is not refilled to ``k``.
    """
    scope_cols = list(scope_cols)
    order = Window.partitionBy(*scope_cols).orderBy(F.desc(F.round("ig_after", RANK_PLACES)), "feature")
    ranked = shift.withColumn("_r", F.row_number().over(order))
    cand = ranked.filter(
        ((F.col("_r") <= k) | (F.col("delta") > threshold)) & ~(F.col("delta") < -threshold)
    )
    kept = cand.withColumn("_r2", F.row_number().over(order)).filter(F.col("_r2") <= k).drop("_r2")
    any_kept = kept.select(*scope_cols).distinct() if scope_cols else kept.limit(1).select()
    if scope_cols:
        fallback = ranked.filter(F.col("_r") <= k).join(any_kept, scope_cols, "left_anti")
    else:
        has = kept.count() > 0
        fallback = ranked.filter(F.col("_r") <= k) if not has else ranked.limit(0)
    return kept.unionByName(fallback).drop("_r")


def selection_ranges(epochs: DataFrame, last: int, stretch: int) -> DataFrame:
    """(stretch, since, until, selected, epoch): where each selection holds, cut into stretches of rows.

    A selection holds from ``since`` = rows_seen up to the next one, the latest
    up to row ``last``. Selections may lie at any distance from each other. Each
    finds the next by its number, so no window spans all of them.
    """
    numbered = with_sequence(epochs.where(F.col("rows_seen") <= last), ["rows_seen"], "_nth")
    following = numbered.select((F.col("_nth") - 1).alias("_nth"), F.col("rows_seen").alias("until"))
    held = numbered.join(following, "_nth", "left").select(
        F.col("rows_seen").alias("since"), F.coalesce("until", F.lit(last + 1)).alias("until"), "selected", "epoch")
    stretches = F.sequence(F.floor(F.col("since") / stretch), F.floor((F.col("until") - 1) / stretch))
    return held.where("until > since").select(F.explode(stretches).alias("stretch"), "*")


def apply_selections(rows: DataFrame, epochs: DataFrame, stretch: int, initial: Sequence[int], seq_col: str = "seq",
                     land: Callable[[DataFrame], DataFrame] = lambda ranges: ranges) -> DataFrame:
    """Each row with the selection in force when it is scored and its model epoch.

    ``epochs`` has (rows_seen, selected, epoch), at even or uneven positions: a
    set made after t rows applies from seq = t until the next. Rows meet the sets
    of their own stretch of ``stretch`` rows only. Rows before the first set get
    ``initial`` and epoch 0. ``land`` may store the ranges, or mark them for
    broadcast once their size is checked.
    """
    last = rows.agg(F.max(seq_col)).first()[0]
    ranges = land(selection_ranges(epochs, -1 if last is None else int(last), stretch))
    r, s = rows.alias("r"), ranges.alias("s")
    seq = F.col(f"r.{seq_col}")
    meets = (F.floor(seq / stretch) == F.col("s.stretch")) & (seq >= F.col("s.since")) & (seq < F.col("s.until"))
    start = F.array(*[F.lit(int(i)) for i in sorted(initial)])
    return r.join(s, meets, "left").select(
        "r.*",
        F.coalesce(F.col("s.epoch"), F.lit(0)).cast("int").alias("epoch"),
        F.coalesce(F.col("s.selected"), start).alias("selected"),
    )
