"""Jobs over back-test run records (``runs``, ``run_curves``, ``drift_alarms``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.operators import reports as rp
from driftwise.session import job_folder
from driftwise.sources.click_logs import read_table
from driftwise.sources.results import load_results, write_suites


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


_SEL = "lower(trim(selector))"
_LABEL = f"""CASE {_SEL} WHEN 'none' THEN 'none' WHEN 'static_topk' THEN 'static top-k'
    WHEN 'online_ranking' THEN 'online ranking' WHEN 'drift_aware_selector' THEN 'drift-aware selector'
    WHEN 'drift_aware_srp' THEN 'drift-aware SRP' ELSE replace({_SEL}, '_', ' ') END"""
_SNAPS = "snaps AS (SELECT DISTINCT * FROM run_curves)"
_ALARMS = "al AS (SELECT DISTINCT run_id, instance, window_before, window_after, detector FROM drift_alarms)"


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    """One row per run: rows processed, elapsed time, alarms (0 when none) and final metrics."""
    return rp.run_summary(_t(spark, d, "runs"), _t(spark, d, "run_curves"), _t(spark, d, "drift_alarms"))


RUN_SUMMARY_SQL = f"""WITH {_SNAPS}, {_ALARMS},
last AS (SELECT run_id, max(instance) AS instances, arg_max(struct_pack(accuracy, log_loss, auc, win_accuracy, win_log_loss), instance) AS f
         FROM snaps GROUP BY run_id),
cnt AS (SELECT run_id, count(*) AS drifts FROM al GROUP BY run_id)
SELECT r.run_id, suite, dataset, model, {_SEL} AS selector, coalesce(instances, 0) AS instances, elapsed_ms,
       coalesce(drifts, 0) AS drifts, f.accuracy, f.log_loss, f.auc, f.win_accuracy, f.win_log_loss
FROM runs r LEFT JOIN last USING (run_id) LEFT JOIN cnt USING (run_id)"""


def drift_log(spark: SparkSession, d: str) -> DataFrame:
    """One row per distinct alarm, labelled with its run's suite, dataset, model and selector."""
    return rp.drift_log(_t(spark, d, "runs"), _t(spark, d, "drift_alarms"))


DRIFT_LOG_SQL = f"""WITH {_ALARMS}
SELECT al.run_id, suite, dataset, model, {_SEL} AS selector, instance, window_before, window_after, detector
FROM al JOIN runs USING (run_id)"""


def flag_drift_snapshots(spark: SparkSession, d: str) -> DataFrame:
    """Long learning-curve table with run labels and a drift flag per snapshot interval."""
    return rp.flag_drift_snapshots(_t(spark, d, "runs"), _t(spark, d, "run_curves"), _t(spark, d, "drift_alarms"))


FLAG_DRIFT_SNAPSHOTS_SQL = f"""WITH {_SNAPS}, {_ALARMS},
iv AS (SELECT *, coalesce(lag(instance) OVER (PARTITION BY run_id ORDER BY instance), 0) AS lo FROM snaps
       WHERE run_id IN (SELECT run_id FROM runs))
SELECT iv.run_id, suite, dataset, model, {_SEL} AS selector, iv.instance, accuracy, log_loss, auc, win_accuracy, win_log_loss,
       EXISTS (SELECT 1 FROM al WHERE al.run_id = iv.run_id AND al.instance >= iv.lo AND al.instance < iv.instance) AS drift_detected
FROM iv JOIN runs USING (run_id)"""


def gated_alarms(spark: SparkSession, d: str) -> DataFrame:
    """Alarms a drift-aware selector acts on (warm-up 2,000 rows, window 5,000 rows)."""
    return rp.gate_alarms(_t(spark, d, "drift_alarms"), 2000, 5000)


def recovery_weights(spark: SparkSession, d: str) -> DataFrame:
    """Vote weight of a member reset at each alarm, at every snapshot (start 0.3, +0.001 per row)."""
    return rp.recovery_weights(_t(spark, d, "run_curves"), _t(spark, d, "drift_alarms"))


RECOVERY_WEIGHTS_SQL = f"""WITH {_ALARMS}, s AS (SELECT DISTINCT run_id, instance FROM run_curves),
la AS (SELECT s.run_id, s.instance, (SELECT max(a.instance) FROM al a WHERE a.run_id = s.run_id AND a.instance < s.instance) AS t FROM s)
SELECT run_id, instance, (CASE WHEN t IS NULL THEN 1.0 ELSE least(1.0, 0.3 + 0.001 * (instance - t)) END)::DOUBLE AS weight FROM la"""


def alarm_counts_by_method(spark: SparkSession, d: str) -> DataFrame:
    """Mean distinct alarms per run for each dataset and method, zero-alarm runs included."""
    return rp.alarm_counts_by_method(_t(spark, d, "runs"), _t(spark, d, "drift_alarms"))


ALARM_COUNTS_BY_METHOD_SQL = f"""WITH a AS (SELECT run_id, count(DISTINCT instance) AS n FROM drift_alarms GROUP BY run_id)
SELECT dataset, model || ' ' || {_SEL} AS method, count(*) AS runs, sum(coalesce(n, 0))::BIGINT AS total_alarms,
       sum(coalesce(n, 0)) / count(*) AS mean_alarms
FROM runs LEFT JOIN a USING (run_id) GROUP BY 1, 2"""


def smoothed_loss_curves(spark: SparkSession, d: str) -> DataFrame:
    """Trailing mean of the recent-window log loss over five snapshots per dataset and method."""
    return rp.smooth_curve(_t(spark, d, "runs"), _t(spark, d, "run_curves"), "win_log_loss", 5, "smooth_log_loss")


SMOOTHED_LOSS_CURVES_SQL = f"""WITH {_SNAPS},
j AS (SELECT dataset, model || ' ' || {_LABEL} AS method, s.run_id, instance,
             CASE WHEN isnan(win_log_loss) THEN NULL ELSE win_log_loss END AS v
      FROM snaps s JOIN runs USING (run_id))
SELECT dataset, method, run_id, instance,
       avg(v) OVER (PARTITION BY dataset, method ORDER BY instance, run_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smooth_log_loss
FROM j"""


def drift_band_curves(spark: SparkSession, d: str) -> DataFrame:
    """Recent-window accuracy of the synthetic streams between rows 60,000 and 140,000, smoothed over three snapshots."""
    return rp.smooth_curve(
        _t(spark, d, "runs"), _t(spark, d, "run_curves"), "win_accuracy", 3, "smooth_accuracy",
        datasets=["loans_sudden", "loans_gradual"], between=(60000, 140000),
    )


DRIFT_BAND_CURVES_SQL = f"""WITH {_SNAPS},
j AS (SELECT dataset, model || ' ' || {_LABEL} AS method, s.run_id, instance,
             CASE WHEN isnan(win_accuracy) THEN NULL ELSE win_accuracy END AS v
      FROM snaps s JOIN runs USING (run_id)
      WHERE dataset IN ('loans_sudden', 'loans_gradual') AND instance BETWEEN 60000 AND 140000)
SELECT dataset, method, run_id, instance,
       avg(v) OVER (PARTITION BY dataset, method ORDER BY instance, run_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS smooth_accuracy
FROM j"""


def adaptation_gap(spark: SparkSession, d: str) -> DataFrame:
    """Error before, peak error after and recovery rows around the known drift at row 100,000."""
    return rp.adaptation_gap(_t(spark, d, "runs"), _t(spark, d, "run_curves"))


ADAPTATION_GAP_SQL = f"""WITH {_SNAPS},
e AS (SELECT run_id, instance, 100 * (1 - win_accuracy) AS error FROM snaps
      WHERE run_id IN (SELECT run_id FROM runs WHERE dataset = 'loans_sudden') AND win_accuracy IS NOT NULL AND NOT isnan(win_accuracy)),
st AS (SELECT run_id, avg(error) FILTER (WHERE instance >= 80000 AND instance < 100000) AS before_error,
              max(error) FILTER (WHERE instance BETWEEN 100000 AND 150000) AS peak_error FROM e GROUP BY run_id),
pk AS (SELECT st.run_id, before_error, peak_error, min(e.instance) AS peak_at FROM st JOIN e USING (run_id)
       WHERE e.instance BETWEEN 100000 AND 150000 AND e.error = st.peak_error GROUP BY ALL)
SELECT run_id, before_error, peak_error, peak_at,
       (SELECT min(instance) FROM e WHERE e.run_id = pk.run_id AND e.instance > pk.peak_at AND e.error <= pk.before_error + 1) - 100000 AS recovery_rows
FROM pk WHERE before_error IS NOT NULL AND peak_error IS NOT NULL"""


def evaluation_report_tables(spark: SparkSession, d: str) -> DataFrame:
    """Per dataset and kept method: final log loss, runtime and runtime ratio to the drift-aware ensemble."""
    return rp.method_table(_t(spark, d, "runs"), _t(spark, d, "run_curves"))


EVALUATION_REPORT_TABLES_SQL = f"""WITH {_SNAPS},
keep(dataset, model, sel) AS (VALUES
  ('impressions_log','HT','none'),('impressions_log','SRP','static_topk'),('impressions_log','SRP','online_ranking'),('impressions_log','DASRP','drift_aware_srp'),
  ('display_log','HT','none'),('display_log','SRP','static_topk'),('display_log','SRP','online_ranking'),('display_log','DASRP','drift_aware_srp'),
  ('loans_sudden','HAT','none'),('loans_sudden','HT','online_ranking'),('loans_sudden','SRP','none'),('loans_sudden','DASRP','drift_aware_srp'),
  ('loans_gradual','HAT','none'),('loans_gradual','HT','online_ranking'),('loans_gradual','SRP','none'),('loans_gradual','DASRP','drift_aware_srp')),
r AS (SELECT r.*, r.model || ' ' || {_LABEL.replace('selector', 'r.selector')} AS method FROM runs r
      JOIN keep k ON k.dataset = r.dataset AND k.model = r.model AND k.sel = lower(trim(r.selector)) WHERE status = 'ok'),
f AS (SELECT run_id, log_loss AS fl FROM snaps QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY instance DESC) = 1),
t AS (SELECT dataset, method, count(*) AS runs, avg(CASE WHEN isnan(fl) THEN NULL ELSE fl END) AS final_log_loss,
             avg(elapsed_ms) / 1000.0 AS elapsed_s FROM r LEFT JOIN f USING (run_id) GROUP BY 1, 2)
SELECT t.*, t.elapsed_s / b.elapsed_s AS runtime_ratio
FROM t LEFT JOIN (SELECT dataset, elapsed_s FROM t WHERE method = 'DASRP drift-aware SRP') b USING (dataset)"""


def run_results_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Write summaries, long curves and alarm logs per suite as header CSV and read the long table back."""
    runs, curves, alarms = _t(spark, d, "runs"), _t(spark, d, "run_curves"), _t(spark, d, "drift_alarms")
    long = rp.distinct_snapshots(curves).join(runs.select("run_id", "suite", "dataset", "model", "selector"), "run_id")
    long = long.select("run_id", "suite", "dataset", "model", "selector", "instance", *rp.METRICS)
    summary = rp.run_summary(runs, curves, alarms).drop("suite").join(runs.select("run_id", "suite"), "run_id")
    summary = summary.select("run_id", "suite", "dataset", "model", "selector", "instances", "elapsed_ms", "drifts",
                             *[f"final_{m}" for m in rp.METRICS])
    drifts = rp.drift_log(runs, alarms)
    root = job_folder(spark, "run-results")
    suites = write_suites({"summary": summary, "long": long, "drifts": drifts}, root)
    back = load_results(spark, {s: f"{root}/{s}" for s in suites})
    return back["long"].drop("suite")


RUN_RESULTS_ROUNDTRIP_SQL = """SELECT DISTINCT c.run_id, dataset, model, selector, instance, accuracy, log_loss, auc, win_accuracy, win_log_loss
FROM run_curves c JOIN runs USING (run_id)"""
