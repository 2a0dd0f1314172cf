"""Helpers shared by the corpus operators: reading tables, landing results, packed ordering keys."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LONG_RANGE = 2**64
_LONG_LOWEST = -(2**63)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run below the folder that all executors share.

    The cluster names it in ``spark.checkpoint.dir``. A local session without
    that setting gets a temporary folder of its own, which the setting then
    names; a cluster session must have it.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="driftwise-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps restart from the files."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ordering_key(major: Column, minor: Column) -> Column:
    """One decimal that sorts by (major, minor), two longs, with major from 0 to 10^18.

    ``min`` and ``max`` of a decimal stay in hash aggregation, which those of a
    struct do not.
    """
    wide = major.cast("decimal(18,0)").cast("decimal(38,0)") * F.lit(str(_LONG_RANGE)).cast("decimal(20,0)")
    return (wide + (minor.cast("decimal(20,0)") - F.lit(str(_LONG_LOWEST)).cast("decimal(20,0)"))).cast("decimal(38,0)")


def minor_of(key: Column) -> Column:
    """The minor part of an ``ordering_key``."""
    rest = key % F.lit(str(_LONG_RANGE)).cast("decimal(20,0)")
    return (rest.cast("decimal(21,0)") + F.lit(str(_LONG_LOWEST)).cast("decimal(20,0)")).cast("long")


def major_of(key: Column) -> Column:
    """The major part of an ``ordering_key``."""
    rest = key % F.lit(str(_LONG_RANGE)).cast("decimal(20,0)")
    return F.floor((key - rest) / F.lit(str(_LONG_RANGE)).cast("decimal(20,0)")).cast("long")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
