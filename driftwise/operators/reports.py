"""Run analytics: tables behind the comparison of back-test runs.

Inputs are the run records: ``runs`` (one row per run), ``run_curves``
(learning-curve snapshots, possibly exported twice) and ``drift_alarms``
(alarms, possibly exported twice). Per-run windows are bounded by the run's
own length; alarms meet snapshots through as-of lookups written as a union
and a per-run window, never as all pairs of a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwise.functions.columns import method_name, nan_to_null, normalized_selector

METRICS = ["accuracy", "log_loss", "auc", "win_accuracy", "win_log_loss"]


def distinct_snapshots(curves: DataFrame) -> DataFrame:
    """One row per (run_id, instance); repeated exports are identical copies."""
    return curves.dropDuplicates(["run_id", "instance"])


def distinct_alarms(alarms: DataFrame) -> DataFrame:
    """One row per (run_id, instance)."""
    return alarms.dropDuplicates(["run_id", "instance"])


def labelled_runs(runs: DataFrame) -> DataFrame:
    """Runs with the selector trimmed and lower-cased."""
    return runs.withColumn("selector", normalized_selector("selector"))


def next_snapshot_of_alarm(snaps: DataFrame, alarms: DataFrame) -> DataFrame:
    """For each alarm, the first snapshot of its run with a larger instance
    (the snapshot whose interval [previous, instance) holds the alarm)."""
    u = snaps.select("run_id", "instance", F.lit(0).alias("_kind")).unionByName(
        alarms.select("run_id", "instance", F.lit(1).alias("_kind"))
    )
    w = Window.partitionBy("run_id").orderBy("instance", "_kind").rowsBetween(1, Window.unboundedFollowing)
    nxt = F.first(F.when(F.col("_kind") == 0, F.col("instance")), ignorenulls=True).over(w)
    return u.select("run_id", "instance", "_kind", nxt.alias("_next")).filter(F.col("_kind") == 1).select(
        "run_id", F.col("instance").alias("alarm_instance"), F.col("_next").alias("instance")
    )


def last_alarm_before(snaps: DataFrame, alarms: DataFrame) -> DataFrame:
    """For each snapshot, the largest alarm instance of its run strictly below it (or null)."""
    u = snaps.select("run_id", "instance", F.lit(1).alias("_kind")).unionByName(
        alarms.select("run_id", "instance", F.lit(2).alias("_kind"))
    )
    w = Window.partitionBy("run_id").orderBy("instance", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(F.col("_kind") == 2, F.col("instance")), ignorenulls=True).over(w)
    return u.select("run_id", "instance", "_kind", prev.alias("last_alarm")).filter(F.col("_kind") == 1).drop("_kind")


def flag_drift_snapshots(runs: DataFrame, curves: DataFrame, alarms: DataFrame) -> DataFrame:
    """Long learning-curve table with run labels and ``drift_detected`` for
    snapshots whose interval [previous instance, instance) holds an alarm."""
    snaps = distinct_snapshots(curves).join(labelled_runs(runs).select("run_id"), "run_id", "left_semi")
    hits = next_snapshot_of_alarm(snaps, distinct_alarms(alarms)).filter(F.col("instance").isNotNull())
    flagged = hits.select("run_id", "instance").distinct().withColumn("_hit", F.lit(True))
    r = labelled_runs(runs).select("run_id", "suite", "dataset", "model", "selector")
    return (
        snaps.join(flagged, ["run_id", "instance"], "left")
        .join(r, "run_id")
        .select(
            "run_id", "suite", "dataset", "model", "selector", "instance", *METRICS,
            F.coalesce(F.col("_hit"), F.lit(False)).alias("drift_detected"),
        )
    )


def run_summary(runs: DataFrame, curves: DataFrame, alarms: DataFrame) -> DataFrame:
    """One row per run: rows processed, elapsed time, alarm count (0 when none), final metrics."""
    snaps = distinct_snapshots(curves)
    last = snaps.groupBy("run_id").agg(
        F.max("instance").alias("instances"),
        F.max_by(F.struct(*METRICS), F.col("instance")).alias("_f"),
    )
    counts = distinct_alarms(alarms).groupBy("run_id").agg(F.count(F.lit(1)).alias("drifts"))
    r = labelled_runs(runs)
    return r.join(last, "run_id", "left").join(counts, "run_id", "left").select(
        "run_id", "suite", "dataset", "model", "selector",
        F.coalesce("instances", F.lit(0)).cast("bigint").alias("instances"),
        "elapsed_ms",
        F.coalesce("drifts", F.lit(0)).cast("bigint").alias("drifts"),
        *[F.col(f"_f.{m}").alias(f"final_{m}") for m in METRICS],
    )


def drift_log(runs: DataFrame, alarms: DataFrame) -> DataFrame:
    """One row per distinct alarm of a known run, with the run's labels."""
    r = labelled_runs(runs).select("run_id", "suite", "dataset", "model", "selector")
    return distinct_alarms(alarms).join(r, "run_id").select(
        "run_id", "suite", "dataset", "model", "selector", "instance", "window_before", "window_after", "detector"
    )


def gate_alarms(alarms: DataFrame, warmup: int = 2000, n: int = 5000, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Alarms a drift-aware selector acts on, per key in ascending instance.

    An alarm at t is accepted when t >= warmup, at least ``n`` rows after the
    last accepted alarm a, and buffered = min(n, t - a) (t when none) >=
    max(2, n div 4). Dropped alarms do not move a. The walk folds each key's
    sorted alarm list with ``aggregate``; a key holds only its own alarms.
    """
    keys = list(keys)
    need = max(2, n // 4)
    per_key = alarms.select(*keys, "instance").distinct().groupBy(*keys).agg(
        F.array_sort(F.collect_list("instance")).alias("_ts")
    )
    init = F.struct(F.array().cast("array<bigint>").alias("acc"), F.lit(None).cast("bigint").alias("last"))

    def step(state, t):
        last = state["last"]
        buffered = F.least(F.lit(n).cast("bigint"), F.coalesce(t - last, t))
        ok = (t >= warmup) & (last.isNull() | (t >= last + n)) & (buffered >= need)
        return F.when(
            ok, F.struct(F.concat(state["acc"], F.array(t.cast("bigint"))).alias("acc"), t.cast("bigint").alias("last"))
        ).otherwise(state)

    folded = per_key.select(*keys, F.aggregate("_ts", init, step)["acc"].alias("_acc"))
    return folded.select(*keys, F.explode("_acc").alias("instance"))


def recovery_weights(curves: DataFrame, alarms: DataFrame, start: float = 0.3, rate: float = 0.001) -> DataFrame:
    """Weight of a member reset at each alarm, per snapshot: 1 without an
    earlier alarm, else min(1, start + rate * (instance - last alarm))."""
    snaps = distinct_snapshots(curves).select("run_id", "instance")
    la = last_alarm_before(snaps, distinct_alarms(alarms).select("run_id", "instance"))
    w = F.when(F.col("last_alarm").isNull(), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.lit(start) + F.lit(rate) * (F.col("instance") - F.col("last_alarm")))
    )
    return la.select("run_id", "instance", w.alias("weight"))


def alarm_counts_by_method(runs: DataFrame, alarms: DataFrame) -> DataFrame:
    """Mean distinct alarms per run for each (dataset, model + selector), zero-alarm runs included."""
    per_run = distinct_alarms(alarms).groupBy("run_id").agg(F.count(F.lit(1)).alias("_a"))
    r = labelled_runs(runs).withColumn("method", F.concat(F.col("model"), F.lit(" "), F.col("selector")))
    j = r.join(per_run, "run_id", "left").withColumn("_a", F.coalesce("_a", F.lit(0)))
    return j.groupBy("dataset", "method").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("_a").cast("bigint").alias("total_alarms")
    ).withColumn("mean_alarms", F.col("total_alarms") / F.col("runs"))


def smooth_curve(
    runs: DataFrame, curves: DataFrame, metric: str, n: int, name: str,
    datasets: Sequence[str] | None = None, between: tuple[int, int] | None = None,
) -> DataFrame:
    """Trailing mean of ``metric`` over the current and ``n - 1`` earlier
    snapshots per (dataset, method), ordered by instance then run; null and NaN
    skipped. ``between`` filters instances first (inclusive)."""
    snaps = distinct_snapshots(curves)
    if between is not None:
        snaps = snaps.filter(F.col("instance").between(*between))
    r = runs.select("run_id", "dataset", method_name("model", "selector").alias("method"))
    if datasets is not None:
        r = r.filter(F.col("dataset").isin(*datasets))
    j = snaps.join(r, "run_id")
    w = Window.partitionBy("dataset", "method").orderBy("instance", "run_id").rowsBetween(-(n - 1), 0)
    return j.select("dataset", "method", "run_id", "instance", F.avg(nan_to_null(metric)).over(w).alias(name))


def adaptation_gap(
    runs: DataFrame, curves: DataFrame, dataset: str = "loans_sudden", drift_at: int = 100000,
    before: int = 20000, after: int = 50000, tolerance: float = 1.0,
) -> DataFrame:
    """Error (100 - percent correct) around a known drift point per run:
    mean error before, peak error after and its instance, and rows from the
    drift to the first later snapshot back within ``tolerance`` of the earlier mean."""
    r = runs.filter(F.col("dataset") == dataset).select("run_id")
    snaps = distinct_snapshots(curves).join(r, "run_id", "left_semi")
    err = snaps.select("run_id", "instance", (F.lit(100.0) * (F.lit(1.0) - F.col("win_accuracy"))).alias("error"))
    err = err.filter(F.col("error").isNotNull() & ~F.isnan("error"))
    i = F.col("instance")
    stats = err.groupBy("run_id").agg(
        F.avg(F.when((i >= drift_at - before) & (i < drift_at), F.col("error"))).alias("before_error"),
        F.max(F.when((i >= drift_at) & (i <= drift_at + after), F.col("error"))).alias("peak_error"),
    ).filter(F.col("before_error").isNotNull() & F.col("peak_error").isNotNull())
    peak_at = err.join(stats, "run_id").filter((i >= drift_at) & (i <= drift_at + after) & (F.col("error") == F.col("peak_error")))
    peak_at = peak_at.groupBy("run_id").agg(F.min("instance").alias("peak_at"))
    s2 = stats.join(peak_at, "run_id")
    rec = err.join(s2, "run_id").filter((i > F.col("peak_at")) & (F.col("error") <= F.col("before_error") + tolerance))
    rec = rec.groupBy("run_id").agg(F.min("instance").alias("_rec"))
    return s2.join(rec, "run_id", "left").select(
        "run_id", "before_error", "peak_error", F.col("peak_at").cast("bigint"),
        (F.col("_rec") - F.lit(drift_at)).cast("bigint").alias("recovery_rows"),
    )


# Kept (model, selector) pairs of the method table, per dataset group.
REPORT_PAIRS = {
    ("impressions_log", "display_log"): [("HT", "none"), ("SRP", "static_topk"), ("SRP", "online_ranking"),
                                          ("DASRP", "drift_aware_srp")],
    ("loans_sudden", "loans_gradual"): [("HAT", "none"), ("HT", "online_ranking"), ("SRP", "none"),
                                        ("DASRP", "drift_aware_srp")],
}
BASELINE_METHOD = "DASRP drift-aware SRP"


def method_table(runs: DataFrame, curves: DataFrame, pairs=None, baseline: str = BASELINE_METHOD) -> DataFrame:
    """Per (dataset, method): runs, mean final log loss, mean elapsed seconds and
    the runtime ratio to the baseline method on the same dataset."""
    spark = runs.sparkSession
    pairs = pairs or REPORT_PAIRS
    keep = spark.createDataFrame(
        [(d, m, s) for ds, ps in pairs.items() for d in ds for m, s in ps], "dataset string, model string, selector string"
    )
    r = labelled_runs(runs.filter(F.col("status") == "ok")).join(F.broadcast(keep), ["dataset", "model", "selector"], "left_semi")
    r = r.withColumn("method", method_name("model", "selector"))
    final = distinct_snapshots(curves).groupBy("run_id").agg(F.max_by("log_loss", "instance").alias("_fl"))
    j = r.join(final, "run_id", "left")
    t = j.groupBy("dataset", "method").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(nan_to_null("_fl")).alias("final_log_loss"),
        (F.avg("elapsed_ms") / 1000.0).alias("elapsed_s"),
    )
    base = t.filter(F.col("method") == baseline).select("dataset", F.col("elapsed_s").alias("_base"))
    return t.join(base, "dataset", "left").select(
        "dataset", "method", "runs", "final_log_loss", "elapsed_s",
        F.try_divide(F.col("elapsed_s"), F.col("_base")).alias("runtime_ratio"),
    )
