"""Jobs over the mixed numeric and categorical click log (``display_log``).

The ranking jobs address 39 features by index: 0-12 are ``I1..I13`` (numeric,
null or NaN read as 0) and 13-38 are ``C1..C26`` (nominal, null read as the
text ``'empty'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.functions.columns import missing_to_zero
from driftwise.operators import profile as pr
from driftwise.operators import selection as sel
from driftwise.operators.trees import class_statistics
from driftwise.operators.windows import local_ctr
from driftwise.plans.materialize import materialize
from driftwise.plans.sql_common import DISPLAY_LOG_STREAM_SQL
from driftwise.sources.click_logs import (
    MIXED_CATEGORICAL,
    MIXED_NUMERIC,
    display_log_rows,
    load_display_log_stream,
    read_table,
)

# Parameters of the periodic selector on this log.
TOP_K = 7
WINDOW = 5000
FEATURE_NAMES = MIXED_NUMERIC + MIXED_CATEGORICAL


def numeric_features() -> list[tuple[int, F.Column]]:
    return [(i, missing_to_zero(c)) for i, c in enumerate(MIXED_NUMERIC)]


def nominal_features() -> list[tuple[int, F.Column]]:
    base = len(MIXED_NUMERIC)
    return [(base + j, F.coalesce(F.col(c), F.lit("empty"))) for j, c in enumerate(MIXED_CATEGORICAL)]


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_display_log_stream(spark, tables_dir)


def local_ctr_series_display_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent click rate of the latest 10,000 rows at every 5,000th row of the mixed log."""
    return local_ctr(_stream(spark, tables_dir), "label", 10000, 5000)


LOCAL_CTR_SERIES_DISPLAY_LOG_SQL = f"""WITH {DISPLAY_LOG_STREAM_SQL},
w AS (
    SELECT seq,
           count(*) OVER (ORDER BY seq ROWS BETWEEN 9999 PRECEDING AND CURRENT ROW) AS window_rows,
           sum(label) OVER (ORDER BY seq ROWS BETWEEN 9999 PRECEDING AND CURRENT ROW) AS clicks
    FROM dstream
)
SELECT seq, window_rows, 100.0 * clicks / window_rows AS ctr_percent FROM w WHERE seq > 0 AND seq % 5000 = 0"""


# ------------------------------------------------------------------ profiling
def missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of missing values (null, or NaN in numeric columns) per column of the raw log."""
    return pr.missing_rates(read_table(spark, tables_dir, "display_log"))


MISSING_RATES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    [f"SELECT 'label' AS column_name, 100.0 * count(*) FILTER (WHERE label IS NULL) / count(*) AS missing_percent FROM display_log"]
    + [f"SELECT '{c}', 100.0 * count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) / count(*) FROM display_log" for c in MIXED_NUMERIC]
    + [f"SELECT '{c}', 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) FROM display_log" for c in MIXED_CATEGORICAL]
    + ["SELECT 'line_no', 100.0 * count(*) FILTER (WHERE line_no IS NULL) / count(*) FROM display_log"]
) + ")"


def trim_upper_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present values of I1 strictly below their interpolated 0.99 quantile."""
    return pr.trim_upper_quantile(read_table(spark, tables_dir, "display_log"), "I1", 0.99, keep=["line_no"])


_TRIMMED_I1 = """
present AS (SELECT line_no, I1 AS value FROM display_log WHERE I1 IS NOT NULL AND NOT isnan(I1)),
q AS (SELECT quantile_cont(value, 0.99) AS q FROM present),
kept AS (SELECT line_no, value FROM present WHERE value < (SELECT q FROM q))"""

TRIM_UPPER_QUANTILE_SQL = f"WITH {_TRIMMED_I1} SELECT line_no, value FROM kept"


def _trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(spark, trim_upper_quantile(spark, tables_dir), "trimmed-values")


def value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 equal-width bins over the trimmed I1 values."""
    return pr.histogram(_trimmed(spark, tables_dir), "value", 30)


VALUE_HISTOGRAM_SQL = f"""WITH {_TRIMMED_I1},
st AS (SELECT min(value) AS lo, max(value) AS hi FROM kept),
edges AS (SELECT i AS bin, lo + i * ((hi - lo) / 30) AS lower,
                 CASE WHEN i = 29 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 30) END AS upper
          FROM st, range(30) t(i)),
assigned AS (
    SELECT (SELECT bin FROM edges e WHERE k.value >= e.lower AND (k.value < e.upper OR (e.bin = 29 AND k.value <= e.upper))
            ORDER BY bin LIMIT 1) AS bin
    FROM kept k
)
SELECT e.bin, e.lower, e.upper, count(a.bin) AS count
FROM edges e LEFT JOIN assigned a ON a.bin = e.bin GROUP BY e.bin, e.lower, e.upper"""


def value_density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth) of the trimmed I1 values on 200 points."""
    return pr.density_curve(_trimmed(spark, tables_dir), "value", 200)


VALUE_DENSITY_CURVE_SQL = f"""WITH {_TRIMMED_I1},
st AS (SELECT count(*) AS m, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS lo, max(value) AS hi FROM kept),
grid AS (SELECT i AS point, (lo - 3 * h) + i * (((hi + 3 * h) - (lo - 3 * h)) / 199) AS x, h, m
         FROM st, range(200) t(i) WHERE m >= 2 AND h > 0)
SELECT point::INT AS point, x, sum(exp(-pow((x - value) / h, 2) / 2)) / (m * h * sqrt(2 * pi())) AS density
FROM grid, kept GROUP BY point, x, h, m"""


def class_feature_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (numeric feature, label): count, mean, sample variance, min and max of present values."""
    rows = display_log_rows(read_table(spark, tables_dir, "display_log"))
    return class_statistics(rows, [(c, F.col(c)) for c in MIXED_NUMERIC], "label")


CLASS_FEATURE_STATISTICS_SQL = f"""WITH {DISPLAY_LOG_STREAM_SQL},
long AS (
    {" UNION ALL ".join(f"SELECT '{c}' AS feature, label, {c} AS v FROM display_first" for c in MIXED_NUMERIC)}
)
SELECT feature, label, count(v) AS weight, avg(v) AS mean, var_samp(v) AS variance, min(v) AS min, max(v) AS max
FROM long WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY feature, label"""


# ------------------------------------------------------------------ ranking
def _ranked_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequenced stream, landed once: ranking reads it in several branches."""
    return materialize(spark, _stream(spark, tables_dir), "ranked-stream")


def quantile_bin_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-frequency cut points (10 bins) of each numeric feature over the whole stream."""
    rows = display_log_rows(read_table(spark, tables_dir, "display_log"))
    long = sel.long_features(rows.select("label", *MIXED_NUMERIC), numeric_features(), [], keep=["label"])
    cuts, _ = sel.quantile_cuts(long, [], 10)
    names = F.element_at(F.array(*[F.lit(c) for c in MIXED_NUMERIC]), F.col("feature") + 1)
    return cuts.select(names.alias("feature"), "cut_index", "cut")


QUANTILE_BIN_CUTS_SQL = f"""WITH {DISPLAY_LOG_STREAM_SQL},
long AS (
    {" UNION ALL ".join(f"SELECT '{c}' AS feature, CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS v FROM display_first" for c in MIXED_NUMERIC)}
),
ordered AS (SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS pos, count(*) OVER (PARTITION BY feature) AS m FROM long),
idx AS (SELECT DISTINCT feature, m, i FROM ordered, range(1, 10) t(i) WHERE i < least(10, m))
SELECT idx.feature, idx.i::INT AS cut_index, o.v AS cut
FROM idx JOIN ordered o ON o.feature = idx.feature AND o.pos = floor(idx.i * (idx.m::DOUBLE / least(10, idx.m)::DOUBLE))"""


def information_gain_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Information gain (bits) of each of the 39 features about the label over the whole stream."""
    rows = materialize(spark, display_log_rows(read_table(spark, tables_dir, "display_log")), "ig-rows")
    ig = sel.information_gain(rows, numeric_features(), nominal_features(), label="label", bins=10)
    names = F.element_at(F.array(*[F.lit(c) for c in FEATURE_NAMES]), F.col("feature") + 1)
    return ig.select("feature", names.alias("feature_name"), "ig")


def static_top_k_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 7 most informative features on the first 5,000 rows (warm-up), ranked."""
    s = _ranked_stream(spark, tables_dir)
    d = len(FEATURE_NAMES)
    k = sel.default_k(d)
    warm = sel.default_warmup(200000)
    ig = sel.information_gain(s.filter(F.col("seq") < warm), numeric_features(), nominal_features(), label="label")
    return sel.top_k(ig, k).select("rank", "feature", "ig")


def _periodic(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _ranked_stream(spark, tables_dir)
    return sel.periodic_top_k(s, numeric_features(), nominal_features(), TOP_K, WINDOW, WINDOW, label="label")


def periodic_top_k_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 7 on the last 5,000 rows after every 5,000 rows, and whether the set changed."""
    return _periodic(spark, tables_dir).select("rows_seen", "selected", "changed")


def selection_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features added and removed at each periodic re-selection that changed the set."""
    return sel.selection_changes(_periodic(spark, tables_dir))


def gain_shift_at_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IG of each feature on the 5,000 rows before and after an alarm at the stream midpoint."""
    s = _ranked_stream(spark, tables_dir)
    n_rows = s.count()
    return _gain_shift(s, n_rows)


def _gain_shift(s: DataFrame, n_rows: int) -> DataFrame:
    t, n = n_rows // 2, WINDOW
    if t + n > n_rows:
        return s.sparkSession.createDataFrame([], "feature int, ig_before double, ig_after double, delta double")
    seq = F.col("seq")
    side = (F.when((seq >= max(0, t - n)) & (seq < t), F.lit("before"))
            .when((seq >= t) & (seq < t + n), F.lit("after")))
    ig = sel.information_gain(s, numeric_features(), nominal_features(), scope=side, label="label")
    return sel.gain_shift(ig)


DRIFT_THRESHOLD = 0.005


def drift_top_k_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-selection after the midpoint alarm from the later ranking and the gain change."""
    s = _ranked_stream(spark, tables_dir)
    shift = materialize(spark, _gain_shift(s, s.count()), "drift-topk-shift")
    return sel.drift_top_k(shift, TOP_K, DRIFT_THRESHOLD).select("feature", "ig_after", "delta")
