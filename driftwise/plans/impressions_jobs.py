"""Jobs over the categorical click log (``impressions``).

Each public job takes a session and a folder of Parquet tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.functions.columns import error01, log_loss_term
from driftwise.operators import evaluation as ev
from driftwise.operators import profile as _pr
from driftwise.operators.ensemble import weighted_vote_columns
from driftwise.operators.ordering import keyed_history, stream_prefix as take_prefix
from driftwise.operators.segments import click_rate_changes
from driftwise.operators.selection import nominal_gains as _nominal_gains, rank_features as _rank
from driftwise.operators.trees import Leaf, Split, score_tree
from driftwise.operators.windows import local_ctr
from driftwise.plans.materialize import materialize
from driftwise.plans.sql_common import IMPRESSIONS_DEDUP_SQL, IMPRESSIONS_STREAM_SQL, STAND_IN_PREDICTIONS_SQL
from driftwise.sources.click_logs import CATEGORICAL_LOG_COLUMNS, impressions_rows, load_impressions_stream, read_table

# Window of the stand-in predictor: previous rows of the same site.
STAND_IN_WINDOW = 1000


def rolling_key_mean(stream: DataFrame, key: str, label: str = "click", n: int = STAND_IN_WINDOW, name: str = "p",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Mean label over the previous up to ``n`` rows of the same key, current
    excluded, 0 when there is none; also ``_kpos`` (earlier rows of the key)."""
    hist = keyed_history(stream, key, "seq", {"y": F.col(label)}, n, keep=keep)
    cnt = F.least(F.col("_kpos"), F.lit(n))
    return hist.withColumn(name, F.when(cnt > 0, F.col("y_prev") / cnt).otherwise(F.lit(0.0))).drop("y_prev")


def stand_in_predictions(stream: DataFrame) -> DataFrame:
    """(seq, label, p): p is the site's recent click rate, a model that only
    remembers each site's last 1,000 impressions."""
    out = rolling_key_mean(stream.select("seq", "site_id", "click"), "site_id", keep=("click",))
    return out.select("seq", F.col("click").alias("label"), "p")


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_impressions_stream(spark, tables_dir)


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stand_in_predictions(_stream(spark, tables_dir))


# ---------------------------------------------------------------- stream_prefix
STREAM_PREFIX_ROWS = 200000


def stream_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 200,000 rows of the ordered click stream, for a bounded back-test."""
    s = _stream(spark, tables_dir)
    return take_prefix(s, STREAM_PREFIX_ROWS).select("seq", "id", "click", "line_no")


STREAM_PREFIX_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL}
SELECT seq, id, click, line_no FROM stream WHERE seq < {STREAM_PREFIX_ROWS}"""


# ------------------------------------------------------------- local_ctr_series
def local_ctr_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent click rate of the latest 10,000 rows at every 5,000th row."""
    return local_ctr(_stream(spark, tables_dir), "click", 10000, 5000)


LOCAL_CTR_SERIES_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL},
w AS (
    SELECT seq,
           count(*) OVER (ORDER BY seq ROWS BETWEEN 9999 PRECEDING AND CURRENT ROW) AS window_rows,
           sum(click) OVER (ORDER BY seq ROWS BETWEEN 9999 PRECEDING AND CURRENT ROW) AS clicks
    FROM stream
)
SELECT seq, window_rows, 100.0 * clicks / window_rows AS ctr_percent
FROM w WHERE seq > 0 AND seq % 5000 = 0"""


# ------------------------------------------------------------------ error_signal
def error_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row 0/1 error and clipped log loss of the stand-in predictions."""
    p = _predictions(spark, tables_dir)
    return p.select(
        "seq", "label", "p",
        error01("p", "label").alias("error01"),
        log_loss_term("p", "label").alias("log_loss"),
    )


ERROR_SIGNAL_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL}, {STAND_IN_PREDICTIONS_SQL}
SELECT seq, label, p,
       CASE WHEN (CASE WHEN p >= 0.5 THEN 1 ELSE 0 END) <> label THEN 1 ELSE 0 END AS error01,
       CASE WHEN label = 1 THEN -ln(least(greatest(p, 1e-15), 1 - 1e-15))
            ELSE -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)) END AS log_loss
FROM preds"""


# ---------------------------------------------------------- prequential metrics
def prequential_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows whose predicted class (p >= 0.5) matches the label."""
    return ev.accuracy(_predictions(spark, tables_dir))


PREQUENTIAL_ACCURACY_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL}, {STAND_IN_PREDICTIONS_SQL}
SELECT count(*) AS rows,
       coalesce(avg(CASE WHEN (CASE WHEN p >= 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END), 0.0) AS accuracy
FROM preds"""


def prequential_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean natural-log loss over the whole stream, p clipped away from 0 and 1."""
    return ev.log_loss(_predictions(spark, tables_dir))


_LOSS_SQL = """CASE WHEN label = 1 THEN -ln(least(greatest(p, 1e-15), 1 - 1e-15))
                 ELSE -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)) END"""

PREQUENTIAL_LOG_LOSS_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL}, {STAND_IN_PREDICTIONS_SQL}
SELECT count(*) AS rows, coalesce(avg({_LOSS_SQL}), 0.0) AS log_loss FROM preds"""


def trailing_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the last 10,000 predictions, the final AUC a back-test reports."""
    preds = materialize(spark, _predictions(spark, tables_dir), "trailing-auc-preds")
    return ev.trailing_auc(preds, 10000, total=preds.count())


_AUC_SQL = """
counts AS (
    SELECT p, sum(label) AS pos, sum(1 - label) AS neg FROM {src} GROUP BY p
),
ranked AS (
    SELECT p, pos, neg,
           coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM counts
),
totals AS (
    SELECT sum(pos) AS positives, sum(neg) AS negatives, sum(pos * (below + neg / 2.0)) AS u FROM ranked
)"""

TRAILING_AUC_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL}, {STAND_IN_PREDICTIONS_SQL},
lastrows AS (SELECT * FROM preds WHERE seq >= (SELECT count(*) FROM preds) - 10000),
{_AUC_SQL.format(src="lastrows")}
SELECT (SELECT count(*) FROM lastrows) AS rows,
       CASE WHEN coalesce(positives, 0) > 0 AND coalesce(negatives, 0) > 0
            THEN u / (positives * negatives) ELSE 0.5 END AS auc
FROM totals"""


def whole_stream_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC over all predictions of the stream, ties in score averaged."""
    return ev.whole_auc(_predictions(spark, tables_dir), lambda counts: materialize(spark, counts, "score-counts"))


WHOLE_STREAM_AUC_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL}, {STAND_IN_PREDICTIONS_SQL},
{_AUC_SQL.format(src="preds")}
SELECT coalesce(positives, 0)::BIGINT AS positives, coalesce(negatives, 0)::BIGINT AS negatives,
       CASE WHEN coalesce(positives, 0) > 0 AND coalesce(negatives, 0) > 0
            THEN u / (positives * negatives) ELSE 0.5 END AS auc
FROM totals"""


def trailing_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and log loss of each row's latest 1,000 predictions."""
    return ev.trailing_metrics(_predictions(spark, tables_dir), 1000)


TRAILING_WINDOW_METRICS_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL}, {STAND_IN_PREDICTIONS_SQL}
SELECT seq,
       avg(CASE WHEN (CASE WHEN p >= 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END)
           OVER (ORDER BY seq ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS win_accuracy,
       avg({_LOSS_SQL}) OVER (ORDER BY seq ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS win_log_loss
FROM preds"""


def trailing_custom_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and median log loss of each row's latest 1,000 predictions, as an example of metrics that the caller supplies."""
    metrics = {"win_auc": ev.window_auc, "win_median_loss": ev.window_median_loss}
    return ev.trailing_metric(_predictions(spark, tables_dir), metrics, 1000)


# The AUC follows from the sum of the clicked rows' ranks in the window, ties sharing their mean rank.
TRAILING_CUSTOM_METRICS_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL}, {STAND_IN_PREDICTIONS_SQL},
ranked AS (
    SELECT e.seq, r.label, rank() OVER (PARTITION BY e.seq ORDER BY r.p)
           + (count(*) OVER (PARTITION BY e.seq, r.p) - 1) / 2 AS place
    FROM preds e JOIN preds r ON r.seq BETWEEN e.seq - 999 AND e.seq
),
auc AS (
    SELECT seq, sum(label) AS k, count(*) - sum(label) AS m, sum(CASE WHEN label = 1 THEN place ELSE 0 END) AS places
    FROM ranked GROUP BY seq
),
losses AS (
    SELECT seq, median({_LOSS_SQL}) OVER (ORDER BY seq ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS win_median_loss
    FROM preds
)
SELECT seq, CASE WHEN k > 0 AND m > 0 THEN (places - k * (k + 1) / 2) / (k * m) ELSE 0.5 END AS win_auc, win_median_loss
FROM auc JOIN losses USING (seq)"""


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric snapshots every 1,000 rows of the stand-in run, plus a final partial one."""
    preds = materialize(spark, _predictions(spark, tables_dir), "learning-curve-preds")
    return ev.learning_curve(preds, preds.count(), every=1000, auc_window=10000, win=1000)


LEARNING_CURVE_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL}, {STAND_IN_PREDICTIONS_SQL},
n AS (SELECT count(*) AS n FROM preds),
snaps AS (
    SELECT i * 1000 AS instance FROM range(1, (SELECT n FROM n) // 1000 + 1) t(i)
    UNION SELECT n FROM n WHERE n % 1000 <> 0 AND n > 0
),
scored AS (
    SELECT seq, p, label,
           CASE WHEN (CASE WHEN p >= 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END AS c,
           {_LOSS_SQL} AS l
    FROM preds
),
m AS (
    SELECT s.instance,
           avg(c) AS accuracy, avg(l) AS log_loss,
           avg(c) FILTER (WHERE seq >= s.instance - 1000) AS win_accuracy,
           avg(l) FILTER (WHERE seq >= s.instance - 1000) AS win_log_loss
    FROM snaps s JOIN scored ON scored.seq < s.instance
    GROUP BY s.instance
),
wc AS (
    SELECT s.instance, p, sum(label) AS pos, sum(1 - label) AS neg
    FROM snaps s JOIN scored ON scored.seq < s.instance AND scored.seq >= s.instance - 10000
    GROUP BY s.instance, p
),
wr AS (
    SELECT instance, pos, neg,
           coalesce(sum(neg) OVER (PARTITION BY instance ORDER BY p
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM wc
),
a AS (
    SELECT instance,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) ELSE 0.5 END AS auc
    FROM wr GROUP BY instance
)
SELECT m.instance, accuracy, log_loss, auc, win_accuracy, win_log_loss
FROM m JOIN a USING (instance)"""


# ---------------------------------------------------------------- stand_in_vote
VOTE_WEIGHTS = {"p_site": 1.0, "p_app": 0.5, "p_model": 0.25}


def stand_in_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted vote of three per-key recent click rates (site, app, device model)."""
    base = _stream(spark, tables_dir).select("seq", "site_id", "app_id", "device_model", "click")
    site = rolling_key_mean(base.select("seq", "site_id", "click"), "site_id", name="p_site").select("seq", "p_site")
    app = rolling_key_mean(base.select("seq", "app_id", "click"), "app_id", name="p_app").select("seq", "p_app")
    model = rolling_key_mean(base.select("seq", "device_model", "click"), "device_model", name="p_model").select(
        "seq", "p_model"
    )
    members = site.join(app, "seq").join(model, "seq")
    return members.select("seq", "p_site", "p_app", "p_model",
                          weighted_vote_columns([(F.col(k), w) for k, w in VOTE_WEIGHTS.items()]).alias("p"))


STAND_IN_VOTE_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL},
m AS (
    SELECT seq,
      coalesce(avg(click) OVER (PARTITION BY site_id ORDER BY seq ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING), 0.0) AS p_site,
      coalesce(avg(click) OVER (PARTITION BY app_id ORDER BY seq ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING), 0.0) AS p_app,
      coalesce(avg(click) OVER (PARTITION BY device_model ORDER BY seq ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING), 0.0) AS p_model
    FROM stream
)
SELECT seq, p_site, p_app, p_model,
       least(greatest((1.0 * p_site + 0.5 * p_app + 0.25 * p_model) / 1.75, 0.0), 1.0) AS p
FROM m"""


# ------------------------------------------------------------------ profiling


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "impressions")


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the raw log: stored type, row count, non-null count and mean."""
    return _pr.table_profile(_raw(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percent per click value of the raw log (null clicks left out)."""
    return _pr.class_balance(_raw(spark, tables_dir), "click")


CLASS_BALANCE_SQL = """SELECT click, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM impressions WHERE click IS NOT NULL GROUP BY click"""


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values per column of the raw log, largest first, top 50."""
    return _pr.column_cardinality(_raw(spark, tables_dir), 50)


_ALL_IMPRESSION_COLUMNS = ["id", "click", "hour"] + CATEGORICAL_LOG_COLUMNS + ["line_no"]

COLUMN_CARDINALITY_SQL = "SELECT * FROM (SELECT row_number() OVER (ORDER BY distinct_values DESC, column_name)::INT AS rank, column_name, distinct_values FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM impressions" for c in _ALL_IMPRESSION_COLUMNS
) + ")) WHERE rank <= 50"

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, count({c}) AS non_null, "
    + (f"avg({c})::DOUBLE" if t != "string" else "NULL::DOUBLE") + " AS mean FROM impressions"
    for c, t in [("id", "string"), ("click", "int"), ("hour", "string")]
    + [(c, "string") for c in CATEGORICAL_LOG_COLUMNS] + [("line_no", "bigint")]
)


def _deduped(spark: SparkSession, tables_dir: str, require_valid_hour: bool) -> DataFrame:
    return impressions_rows(_raw(spark, tables_dir), require_valid_hour)


def ctr_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate in percent per hour of day (valid hours, repeated ids once)."""
    rows = _deduped(spark, tables_dir, True).withColumn("hour_of_day", F.substring("hour", 7, 2).cast("int"))
    return _pr.ctr_by(rows, ["hour_of_day"], "click")


CTR_BY_HOUR_OF_DAY_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL}
SELECT substr(hour, 7, 2)::INT AS hour_of_day, count(*) AS impressions, 100.0 * avg(click) AS ctr_percent
FROM stream GROUP BY 1"""


def ctr_by_banner_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate in percent per banner position (repeated ids once)."""
    return _pr.ctr_by(_deduped(spark, tables_dir, False), ["banner_pos"], "click")


CTR_BY_BANNER_POSITION_SQL = f"""WITH {IMPRESSIONS_DEDUP_SQL}
SELECT banner_pos, count(*) AS impressions, 100.0 * avg(click) AS ctr_percent FROM impressions_dedup GROUP BY 1"""


def label_counts_by_site_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per site category and click value, one column per click value."""
    return _pr.label_counts_by(_deduped(spark, tables_dir, False), "site_category", "click")


LABEL_COUNTS_BY_SITE_CATEGORY_SQL = f"""WITH {IMPRESSIONS_DEDUP_SQL}
SELECT site_category, count(*) FILTER (WHERE click = 0) AS not_clicked, count(*) FILTER (WHERE click = 1) AS clicked
FROM impressions_dedup GROUP BY 1"""


# A small fixed tree over raw impression columns, used to check scoring end to end.
GIVEN_TREE = Split(
    "banner_pos", "1",
    Leaf("A", (70.0, 30.0)),
    Split("device_conn_type", "0", Leaf("B", (85.0, 15.0)),
          Split("device_conn_type", "2", Leaf("C", (0.0, 0.0)), Leaf("D", None))),
)


def fixed_tree_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf and click probability of every impression under a given decision tree."""
    rows = _deduped(spark, tables_dir, False)
    return score_tree(rows, GIVEN_TREE).select("line_no", "leaf", "p")


FIXED_TREE_SCORING_SQL = f"""WITH {IMPRESSIONS_DEDUP_SQL}
SELECT line_no,
       CASE WHEN banner_pos = '1' THEN 'A' WHEN device_conn_type = '0' THEN 'B'
            WHEN device_conn_type = '2' THEN 'C' ELSE 'D' END AS leaf,
       CASE WHEN banner_pos = '1' THEN 0.3 WHEN device_conn_type = '0' THEN 0.15 ELSE 0.5 END::DOUBLE AS p
FROM impressions_dedup"""


def information_gain_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IG (bits) of each raw categorical column about click, each taken as nominal, ranked."""
    rows = _deduped(spark, tables_dir, False)
    nominal = [(i, F.col(c)) for i, c in enumerate(CATEGORICAL_LOG_COLUMNS)]
    ig = _nominal_gains(rows, nominal, (0, 1), "click")
    names = F.element_at(F.array(*[F.lit(c) for c in CATEGORICAL_LOG_COLUMNS]), F.col("feature") + 1)
    return _rank(ig).select("rank", names.alias("feature_name"), "ig")


def _ig_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT {i} AS feature, '{c}' AS feature_name, {c} AS v, click FROM impressions_dedup"
        for i, c in enumerate(CATEGORICAL_LOG_COLUMNS)
    )
    return f"""WITH {IMPRESSIONS_DEDUP_SQL},
long AS ({parts}),
hy AS (SELECT -sum(c / n * log2(c / n)) AS hy FROM (SELECT count(*) AS c, sum(count(*)) OVER () AS n FROM impressions_dedup GROUP BY click)),
g AS (SELECT feature, feature_name, v, max(ng2) AS ng, -sum(c / ng2 * log2(c / ng2)) AS hg FROM (
        SELECT feature, feature_name, v, click, count(*) AS c, sum(count(*)) OVER (PARTITION BY feature, v) AS ng2
        FROM long WHERE v IS NOT NULL GROUP BY feature, feature_name, v, click) GROUP BY feature, feature_name, v),
c AS (SELECT feature, feature_name, sum(ng * hg) / sum(ng) AS cond FROM (
        SELECT feature, feature_name, v, sum(ng) AS ng, max(hg) AS hg FROM g GROUP BY ALL) GROUP BY feature, feature_name),
f AS (SELECT DISTINCT feature, feature_name FROM long),
ig AS (SELECT f.feature, f.feature_name, CASE WHEN c.cond IS NULL THEN 0.0 ELSE greatest(0.0, (SELECT hy FROM hy) - c.cond) END AS ig
       FROM f LEFT JOIN c USING (feature, feature_name))
SELECT row_number() OVER (ORDER BY round(ig, 12) DESC, feature)::INT AS rank, feature_name, ig FROM ig"""


INFORMATION_GAIN_CATEGORICAL_SQL = _ig_sql()


def segment_click_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site, app, device or other segment whose click rate changed, when, and the rates around it."""
    stream = load_impressions_stream(spark, tables_dir).select("seq", "click", *CATEGORICAL_LOG_COLUMNS)
    return click_rate_changes(materialize(spark, stream, "segment-stream"), CATEGORICAL_LOG_COLUMNS)


_SEGMENT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, seq, click FROM stream" for c in CATEGORICAL_LOG_COLUMNS
)
SEGMENT_CLICK_RATE_CHANGES_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL},
segment_rows AS ({_SEGMENT_ROWS_SQL}),
cuts AS (
    SELECT column_name, value, seq, count(*) OVER s AS n, sum(click) OVER s AS c,
           count(*) OVER b AS n0, sum(click) OVER b AS c0
    FROM segment_rows
    WINDOW s AS (PARTITION BY column_name, value),
           b AS (PARTITION BY column_name, value ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
rates AS (
    SELECT *, c0 / n0 AS r0, (c - c0) / (n - n0) AS r1, c / n AS r,
           1 / (1 / n0 + 1 / (n - n0)) AS m, ln(2 * ln(n) / 0.002) AS l
    FROM cuts WHERE n0 >= 5 AND n - n0 >= 5
),
judged AS (SELECT *, abs(r0 - r1) - sqrt(2 * r * (1 - r) * l / m) - 2 * l / (3 * m) AS excess FROM rates)
SELECT column_name, value, n AS rows, seq AS change_at, r0 AS rate_before, r1 AS rate_after
FROM judged WHERE excess > 0
QUALIFY row_number() OVER (PARTITION BY column_name, value ORDER BY excess DESC, seq) = 1"""
