"""Ingest jobs: load a raw click log with a declared schema, quarantine bad
rows with a reason, drop repeated deliveries and land a sequenced clean table.

Every output goes below one folder given by the caller and is written in
overwrite mode, so rerunning a job (or restarting it after a stop) replaces its
output instead of appending a second copy. The folder holds:

* ``clean``: the sequenced clean table, ordered by ``seq`` across and within files;
* ``quarantine``: the rejected rows with a ``reason`` column;
* ``counts``: one row with the rows read, quarantined, dropped as repeats and kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.functions.columns import hour_digits_valid, hour_timestamp, nan_to_null
from driftwise.operators.ordering import with_sequence
from driftwise.plans.sql_common import DISPLAY_LOG_STREAM_SQL, IMPRESSIONS_STREAM_SQL
from driftwise.session import job_folder, table_path
from driftwise.sources.click_logs import (
    CATEGORICAL_LOG_COLUMNS,
    DISPLAY_LOG_SCHEMA,
    IMPRESSIONS_SCHEMA,
    MIXED_CATEGORICAL,
    MIXED_NUMERIC,
    first_delivery_by_content,
    first_delivery_by_id,
    read_click_csv,
    read_click_tsv,
)


def _land_sorted(df: DataFrame, path: str) -> None:
    """Write a freshly sequenced table ordered by ``seq``. Sequencing leaves
    whole contiguous seq ranges in each partition, so sorting inside the
    partitions gives files with tight seq statistics (later block reads are
    pruned) without a sampling pass over the whole plan."""
    df.sortWithinPartitions("seq").write.mode("overwrite").parquet(path)


def _write_counts(spark: SparkSession, path: str, read: DataFrame, quarantined: DataFrame,
                  valid: DataFrame, clean: DataFrame) -> None:
    """One row of counts, computed by Spark aggregations (no rows reach the driver)."""
    counts = (
        read.agg(F.count(F.lit(1)).alias("rows_read"))
        .crossJoin(quarantined.agg(F.count(F.lit(1)).alias("rows_quarantined")))
        .crossJoin(valid.agg(F.count(F.lit(1)).alias("_valid")))
        .crossJoin(clean.agg(F.count(F.lit(1)).alias("rows_clean")))
        .select("rows_read", "rows_quarantined", (F.col("_valid") - F.col("rows_clean")).alias("repeats_dropped"),
                "rows_clean")
    )
    counts.coalesce(1).write.mode("overwrite").parquet(path)


IMPRESSIONS_CLEAN_COLUMNS = ["seq", "id", "click", "event_hour", *CATEGORICAL_LOG_COLUMNS, "line_no"]


def ingest_impressions_table(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate, quarantine, deduplicate and sequence a categorical click log.

    A row is bad when ``click`` is not 0 or 1 (null included) or ``hour`` is
    not eight digits naming a real date and hour; of valid rows sharing an id
    only the lowest ``line_no`` survives. Returns the landed clean table.
    """
    click_ok = F.coalesce(F.col("click").isin(0, 1), F.lit(False))
    hour_ok = F.coalesce(hour_digits_valid("hour"), F.lit(False))
    reason = F.when(~click_ok, F.lit("click not 0 or 1")).when(~hour_ok, F.lit("hour not a valid YYMMDDHH"))
    tagged = raw.withColumn("reason", reason)
    quarantined = tagged.filter(F.col("reason").isNotNull())
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    first = first_delivery_by_id(valid)
    clean = with_sequence(first, ["line_no"], bounds_from=raw).select(
        "seq", "id", "click", hour_timestamp("hour").alias("event_hour"), *CATEGORICAL_LOG_COLUMNS, "line_no"
    )
    _land_sorted(clean, f"{out_dir}/clean")
    landed = spark.read.parquet(f"{out_dir}/clean")
    _write_counts(spark, f"{out_dir}/counts", raw, spark.read.parquet(f"{out_dir}/quarantine"), valid, landed)
    return landed


def ingest_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sequenced impressions table, landed below the checkpoint folder."""
    raw = spark.read.schema(IMPRESSIONS_SCHEMA).parquet(table_path(tables_dir, "impressions"))
    return ingest_impressions_table(spark, raw, job_folder(spark, "ingest-impressions"))


INGEST_IMPRESSIONS_SQL = f"""WITH {IMPRESSIONS_STREAM_SQL}
SELECT seq, id, click, strptime('20' || hour, '%Y%m%d%H') AS event_hour,
       {", ".join(CATEGORICAL_LOG_COLUMNS)}, line_no
FROM stream"""


DISPLAY_CLEAN_COLUMNS = ["seq", "label", *MIXED_NUMERIC, *MIXED_CATEGORICAL, "line_no"]


def ingest_display_log_table(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate, quarantine, deduplicate and sequence a mixed click log.

    A row is bad when ``label`` is not 0 or 1 (null included). Rows equal in
    every column but ``line_no`` are repeats (nulls compare equal); the lowest
    ``line_no`` survives. NaN in numeric columns becomes null.
    """
    label_ok = F.coalesce(F.col("label").isin(0, 1), F.lit(False))
    tagged = raw.withColumn("reason", F.when(~label_ok, F.lit("label not 0 or 1")))
    quarantined = tagged.filter(F.col("reason").isNotNull())
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    valid = tagged.filter(F.col("reason").isNull()).select("label", *MIXED_NUMERIC, *MIXED_CATEGORICAL, "line_no")
    first = first_delivery_by_content(valid).select(
        "label", *[nan_to_null(c).alias(c) for c in MIXED_NUMERIC], *MIXED_CATEGORICAL, "line_no"
    )
    clean = with_sequence(first, ["line_no"], bounds_from=raw).select(*DISPLAY_CLEAN_COLUMNS)
    _land_sorted(clean, f"{out_dir}/clean")
    landed = spark.read.parquet(f"{out_dir}/clean")
    _write_counts(spark, f"{out_dir}/counts", raw, spark.read.parquet(f"{out_dir}/quarantine"), valid, landed)
    return landed


def ingest_display_log_tsv(spark: SparkSession, tsv_path: str, out_dir: str) -> DataFrame:
    """Ingest a headerless tab-separated mixed log read with the supplied column names."""
    return ingest_display_log_table(spark, read_click_tsv(spark, tsv_path, DISPLAY_LOG_SCHEMA), out_dir)


def load_text_logs(spark: SparkSession, csv_path: str, tsv_path: str, out_dir: str) -> DataFrame:
    """Ingest both click logs from delivered text files and account for every record.

    The categorical log is comma-separated with a header, the mixed log
    tab-separated without one. Clean tables and quarantined records land below
    ``out_dir``; loading again replaces them. Returns one row per ``log``:
    ``rows_read`` = ``bad_label`` + ``bad_hour`` + ``repeats`` + ``kept``.
    """
    ingest_impressions_table(spark, read_click_csv(spark, csv_path), f"{out_dir}/impressions")
    ingest_display_log_tsv(spark, tsv_path, f"{out_dir}/display_log")

    def account(log: str) -> DataFrame:
        reasons = spark.read.parquet(f"{out_dir}/{log}/quarantine").agg(
            F.count_if(F.col("reason").contains("not 0 or 1")).alias("bad_label"),
            F.count_if(F.col("reason").startswith("hour")).alias("bad_hour"),
        )
        counts = spark.read.parquet(f"{out_dir}/{log}/counts")
        return counts.crossJoin(reasons).select(
            F.lit(log).alias("log"), "rows_read", "bad_label", "bad_hour",
            F.col("repeats_dropped").alias("repeats"), F.col("rows_clean").alias("kept"),
        )

    return account("impressions").unionByName(account("display_log"))


def ingest_display_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sequenced mixed log, landed below the checkpoint folder."""
    raw = spark.read.schema(DISPLAY_LOG_SCHEMA).parquet(table_path(tables_dir, "display_log"))
    return ingest_display_log_table(spark, raw, job_folder(spark, "ingest-display-log"))


_NUM_NULLED = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in MIXED_NUMERIC)

# Repeats are found on the stored values; NaN is nulled afterwards.
INGEST_DISPLAY_LOG_SQL = f"""WITH {DISPLAY_LOG_STREAM_SQL}
SELECT seq, label, {_NUM_NULLED}, {", ".join(MIXED_CATEGORICAL)}, line_no FROM dstream"""
