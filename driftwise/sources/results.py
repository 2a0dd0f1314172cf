"""Run results as header CSV files: write per suite, read back with a declared schema.

Text with commas or quotes is quoted with doubled quotes, null is an empty
field, empty text is ``<empty>``, NaN is written as ``NaN``, and leading or
trailing spaces are kept. A text that reads ``<empty>`` itself, or so after
backslashes, gets one more backslash.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwise.session import folder_exists

# Stands for empty text in the files, so that it differs from null.
_EMPTY = "<empty>"
_LIKE_EMPTY = r"^\\*<empty>\z"
_CSV = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _EMPTY,
    "multiLine": True,
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

LONG_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("dataset", T.StringType()),
     T.StructField("model", T.StringType()), T.StructField("selector", T.StringType()),
     T.StructField("instance", T.LongType())]
    + [T.StructField(m, T.DoubleType()) for m in ["accuracy", "log_loss", "auc", "win_accuracy", "win_log_loss"]]
)
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("dataset", T.StringType()),
     T.StructField("model", T.StringType()), T.StructField("selector", T.StringType()),
     T.StructField("instances", T.LongType()), T.StructField("elapsed_ms", T.LongType()),
     T.StructField("drifts", T.LongType())]
    + [T.StructField(f"final_{m}", T.DoubleType()) for m in ["accuracy", "log_loss", "auc", "win_accuracy", "win_log_loss"]]
)
DRIFT_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("dataset", T.StringType()),
     T.StructField("model", T.StringType()), T.StructField("selector", T.StringType()),
     T.StructField("instance", T.LongType()), T.StructField("window_before", T.IntegerType()),
     T.StructField("window_after", T.IntegerType()), T.StructField("detector", T.StringType())]
)
KINDS = {"summary": SUMMARY_SCHEMA, "long": LONG_SCHEMA, "drifts": DRIFT_SCHEMA}


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.StringType)]


def write_results(df: DataFrame, path: str) -> None:
    """One header CSV folder; a rerun replaces it."""
    marked = {c: F.when(F.col(c).rlike(_LIKE_EMPTY), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in _texts(df.schema)}
    df.withColumns(marked).write.mode("overwrite").options(**_CSV).csv(path)


def read_results(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    rows = spark.read.options(**_CSV).schema(schema).csv(path)
    return rows.withColumns({
        c: F.when(F.col(c) == _EMPTY, "").when(F.col(c).rlike(_LIKE_EMPTY), F.substr(c, F.lit(2))).otherwise(F.col(c))
        for c in _texts(schema)
    })


def write_suites(tables: Mapping[str, DataFrame], root: str) -> list[str]:
    """Write each result kind per suite under ``root/<suite>/<kind>``; returns the suites."""
    suites = sorted({r["suite"] for t in tables.values() for r in t.select("suite").distinct().collect()})
    for suite in suites:
        for kind, df in tables.items():
            write_results(df.filter(F.col("suite") == suite).drop("suite"), f"{root}/{suite}/{kind}")
    return suites


def load_results(spark: SparkSession, paths_by_suite: Mapping[str, str]) -> dict[str, DataFrame]:
    """Union of the suites' result files, tagged ``suite``.

    The summary and long files are required (a missing one is an error); the
    drift file may be absent.
    """
    out: dict[str, DataFrame] = {}
    for kind, schema in KINDS.items():
        parts = []
        for suite, root in paths_by_suite.items():
            path = f"{root}/{kind}"
            if not folder_exists(spark, path):
                if kind == "drifts":
                    continue
                raise FileNotFoundError(f"missing {kind} results of suite {suite}: {path}")
            parts.append(read_results(spark, path, schema).withColumn("suite", F.lit(suite)))
        if parts:
            df = parts[0]
            for p in parts[1:]:
                df = df.unionByName(p, allowMissingColumns=True)
            out[kind] = df
    return out
