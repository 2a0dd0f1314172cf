"""Click logs: declared schemas, readers, and the ordered labelled streams built from them.

Two log shapes are supported:

* the *categorical* log (one row per ad shown: ``id``, ``click``, ``hour`` as
  ``YYMMDDHH`` and 21 categorical columns), and
* the *mixed* log (``label``, 13 numeric columns ``I1..I13``, 26 categorical
  columns ``C1..C26``).

Both carry ``line_no``, the position in the delivered file. Stream order is
``line_no``; it is never re-sorted by time, because the order is what carries
the drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwise.functions.columns import hour_digits_valid
from driftwise.operators.ordering import with_sequence
from driftwise.plans.materialize import broadcast_if_small, materialize
from driftwise.session import table_path

# Categorical columns of the categorical log, in table order.
CATEGORICAL_LOG_COLUMNS = [
    "C1", "banner_pos", "site_id", "site_domain", "site_category", "app_id", "app_domain",
    "app_category", "device_id", "device_ip", "device_model", "device_type", "device_conn_type",
    "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21",
]

# Numeric and categorical columns of the mixed log.
MIXED_NUMERIC = [f"I{i}" for i in range(1, 14)]
MIXED_CATEGORICAL = [f"C{i}" for i in range(1, 27)]

IMPRESSIONS_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("click", T.IntegerType()), T.StructField("hour", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CATEGORICAL_LOG_COLUMNS]
    + [T.StructField("line_no", T.LongType())]
)

DISPLAY_LOG_SCHEMA = T.StructType(
    [T.StructField("label", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in MIXED_NUMERIC]
    + [T.StructField(c, T.StringType()) for c in MIXED_CATEGORICAL]
    + [T.StructField("line_no", T.LongType())]
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


# Quotes inside quoted fields are doubled, fields may hold line breaks, and spaces count.
_TEXT_OPTIONS = {"quote": '"', "escape": '"', "multiLine": True, "nullValue": "", "maxCharsPerColumn": -1,
                 "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _empty_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                       for f in df.schema.fields])


def read_click_csv(spark: SparkSession, path: str, schema: T.StructType = IMPRESSIONS_SCHEMA, line_breaks: bool = True) -> DataFrame:
    """Comma-separated log with a header line, read with a declared schema; an empty field is missing.

    Without ``line_breaks`` inside fields, many tasks can read one file.
    """
    return _empty_to_null(spark.read.options(**_TEXT_OPTIONS | {"multiLine": line_breaks}).csv(path, header=True, schema=schema))


def read_click_tsv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = DISPLAY_LOG_SCHEMA,
    columns: list[str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Headerless tab-separated log with supplied column names; an empty field is missing.

    Without ``line_breaks`` inside fields, many tasks can read one file.
    """
    df = _empty_to_null(spark.read.options(**_TEXT_OPTIONS | {"multiLine": line_breaks}).csv(path, sep="\t", header=False, schema=schema))
    return df.select(*columns) if columns else df


def first_delivery_by_id(df: DataFrame, id_col: str = "id", order_col: str = "line_no") -> DataFrame:
    """Keep, per ``id``, the row with the lowest ``line_no``; rows without an id or a ``line_no`` are left out.

    Only some ids are delivered again. They are found first, from these two
    columns alone, and landed with their first ``line_no``. While they are few
    enough to broadcast, whole rows are not shuffled to drop the later deliveries.
    Relies on (id, line_no) naming one row, as it does in a delivered log.
    """
    order = F.col(order_col)
    repeated = df.groupBy(id_col).agg(F.min(order).alias(order_col), F.max(order).alias("_last")).where(F.col("_last") > order).drop("_last")
    landed = materialize(df.sparkSession, repeated, "repeated-ids")
    firsts = broadcast_if_small(landed.select(F.col(id_col).alias("_again"), order.alias("_first")))
    later = (F.col(id_col) == F.col("_again")) & (order > F.col("_first"))
    return df.where(F.col(id_col).isNotNull() & order.isNotNull()).join(firsts, later, "left_anti")


def first_delivery_by_content(df: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Keep one row per distinct content (all columns but ``line_no``), the lowest ``line_no``.

    Nulls and NaN compare equal for this, as in ``GROUP BY``.
    """
    content = [c for c in df.columns if c != order_col]
    return df.groupBy(*content).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def valid_impressions(raw: DataFrame, require_valid_hour: bool = True) -> DataFrame:
    """Rows with click 0 or 1 (and, by default, a valid ``YYMMDDHH`` hour)."""
    ok = raw.filter(F.col("click").isin(0, 1))
    if require_valid_hour:
        ok = ok.filter(hour_digits_valid("hour"))
    return ok


def impressions_rows(raw: DataFrame, require_valid_hour: bool = True) -> DataFrame:
    """Valid impressions, each id kept once at its lowest line_no (unordered)."""
    return first_delivery_by_id(valid_impressions(raw, require_valid_hour))


def impressions_stream(raw: DataFrame, require_valid_hour: bool = True) -> DataFrame:
    """The categorical click stream: valid rows, repeated ids once, ``seq`` by ``line_no``."""
    return with_sequence(impressions_rows(raw, require_valid_hour), ["line_no"], bounds_from=raw)


def display_log_rows(raw: DataFrame) -> DataFrame:
    """Rows of the mixed log with label 0 or 1, full repeats kept once (unordered)."""
    return first_delivery_by_content(raw.filter(F.col("label").isin(0, 1)))


def display_log_stream(raw: DataFrame) -> DataFrame:
    """The mixed click stream: label 0 or 1, repeats once, ``seq`` by ``line_no``."""
    return with_sequence(display_log_rows(raw), ["line_no"], bounds_from=raw)


def load_impressions_stream(spark: SparkSession, tables_dir: str, require_valid_hour: bool = True) -> DataFrame:
    return impressions_stream(read_table(spark, tables_dir, "impressions"), require_valid_hour)


def load_display_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display_log_stream(read_table(spark, tables_dir, "display_log"))
