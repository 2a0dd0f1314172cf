"""Drift jobs: detector alarms on label and error streams, and back-test
streams with a planted concept switch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.functions.columns import error01
from driftwise.operators.drift import detect_drift, inject_drift
from driftwise.operators.selection import gain_shifts
from driftwise.operators.windows import local_ctr
from driftwise.plans.display_log_jobs import FEATURE_NAMES, WINDOW, nominal_features, numeric_features
from driftwise.plans.impressions_jobs import stand_in_predictions
from driftwise.plans.materialize import materialize
from driftwise.plans.sql_common import DISPLAY_LOG_STREAM_SQL
from driftwise.sources.click_logs import CATEGORICAL_LOG_COLUMNS, load_display_log_stream, load_impressions_stream, read_table

# Detector sensitivity used on real click logs.
ADWIN_DELTA = 0.002


def error_drift_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ADWIN alarms on the 0/1 prediction error of the stand-in click model.

    One row per alarm: the 0-based row position, the detector window width
    before and after the cut, and the detector name.
    """
    preds = materialize(spark, stand_in_predictions(load_impressions_stream(spark, tables_dir)), "error-alarm-preds")
    signal = preds.select("seq", error01("p", "label").alias("error"))
    return detect_drift(signal, "error", delta=ADWIN_DELTA)


def label_drift_scan(stream: DataFrame, label: str) -> DataFrame:
    """Local click rate every 5,000 rows (latest 10,000 rows) and ADWIN alarms on the raw label.

    A long table: ``kind`` is 'local_ctr' (``seq``, ``window_rows``,
    ``ctr_percent``) or 'alarm' (``seq`` is the alarm position, with the
    detector's window widths).
    """
    ctr = local_ctr(stream, label, 10000, 5000).select(
        F.lit("local_ctr").alias("kind"), "seq", "window_rows", "ctr_percent",
        F.lit(None).cast("bigint").alias("window_before"), F.lit(None).cast("bigint").alias("window_after"),
    )
    alarms = detect_drift(stream.select("seq", label), label, delta=ADWIN_DELTA).select(
        F.lit("alarm").alias("kind"), F.col("instance").alias("seq"), F.lit(None).cast("bigint").alias("window_rows"),
        F.lit(None).cast("double").alias("ctr_percent"), "window_before", "window_after",
    )
    return ctr.unionByName(alarms)


def label_drift_scan_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift scan of the click label of the categorical log."""
    s = materialize(spark, load_impressions_stream(spark, tables_dir).select("seq", "click"), "label-scan-imp")
    return label_drift_scan(s, "click")


def label_drift_scan_display_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift scan of the label of the mixed log."""
    s = materialize(spark, load_display_log_stream(spark, tables_dir).select("seq", "label"), "label-scan-dl")
    return label_drift_scan(s, "label")


# Seed of the gradual splice's draws.
SPLICE_SEED = 1


def _splice(spark: SparkSession, tables_dir: str, gradual: bool) -> DataFrame:
    s = materialize(spark, load_display_log_stream(spark, tables_dir).select("seq", "label"), "splice-stream")
    n = s.count()
    half = n // 2
    before = s.filter(F.col("seq") < half).select(F.col("seq").alias("side_pos"), F.col("seq").alias("source_seq"),
                                                   "label")
    after = s.filter(F.col("seq") >= half).select((F.col("seq") - half).alias("side_pos"),
                                                  F.col("seq").alias("source_seq"), "label")
    width = n // 10 if gradual else 0
    return inject_drift(before, after, n // 4, width, SPLICE_SEED).select(
        "position", "side", F.col("source_seq").cast("bigint"), "label"
    )


def inject_drift_sudden(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed log's first half spliced onto its second half, switching at a quarter of its length."""
    return _splice(spark, tables_dir, gradual=False)


def inject_drift_gradual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the sudden splice, with a linear switch across a band of a tenth of the stream."""
    return _splice(spark, tables_dir, gradual=True)


INJECT_DRIFT_SUDDEN_SQL = f"""WITH {DISPLAY_LOG_STREAM_SQL},
sz AS (SELECT count(*) AS n FROM dstream)
SELECT seq AS position, 'before' AS side, seq AS source_seq, label FROM dstream, sz
WHERE seq < n // 4
UNION ALL
SELECT n // 4 + seq - n // 2 AS position, 'after' AS side, seq AS source_seq, label FROM dstream, sz
WHERE seq >= n // 2"""


def explain_drift_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each feature told about clicks in the 5,000 rows before and after every alarm of every run on the two logs."""
    alarms = read_table(spark, tables_dir, "drift_alarms").select("run_id", F.col("instance").alias("alarm_at")).distinct()
    alarms = alarms.join(read_table(spark, tables_dir, "runs").select("run_id", "dataset"), "run_id")
    categories = [(i, F.col(c)) for i, c in enumerate(CATEGORICAL_LOG_COLUMNS)]
    logs = [
        ("impressions_log", load_impressions_stream(spark, tables_dir), [], categories, "click", CATEGORICAL_LOG_COLUMNS),
        ("display_log", load_display_log_stream(spark, tables_dir), numeric_features(), nominal_features(), "label", FEATURE_NAMES),
    ]
    explained = []
    for dataset, stream, numeric, nominal, label, names in logs:
        raised = alarms.where(F.col("dataset") == dataset)
        shifts = gain_shifts(materialize(spark, stream, f"{dataset}-stream"), raised, WINDOW, numeric, nominal, label)
        name = F.element_at(F.array(*map(F.lit, names)), F.col("feature") + 1).alias("feature_name")
        explained.append(raised.join(shifts, "alarm_at").select("run_id", "alarm_at", name, "ig_before", "ig_after", "delta"))
    return explained[0].union(explained[1])
