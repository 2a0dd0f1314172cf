"""Landing intermediate tables in the shared checkpoint folder.

A job that reads one intermediate result in several branches (or needs a
scalar such as the stream length first) writes it once as Parquet below the
session's checkpoint folder and reads it back. That cuts the lineage, so a lost
executor recomputes from the landed files instead of from the raw log.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from driftwise.session import has_checkpoint_root, job_folder


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back.

    Without a configured checkpoint folder (a single-machine session) the
    result is kept in executor storage instead, which saves the recomputation
    but not the lineage.
    """
    if not has_checkpoint_root(spark):
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    path = job_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Row bound under which a landed lookup table is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else
    unchanged so the join shuffles both sides. Call it on a landed table: the
    row count is one cheap job over the landed files."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df


# Consecutive rows of a stream that lie together in one file.
STRIPE = 512
# Bytes of a row group of such a file: some 10,000 rows of 109 features.
STRIPED_GROUP = 1 << 20


def land_striped(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a stream so that all tasks share the reading of any longer range of its ``seq``.

    Stripes of ``STRIPE`` rows are dealt to the files in turn, as a learner that
    reads block after block would otherwise find each block in a single file. Rows
    are sorted inside each file and lie in small row groups, whose statistics on seq
    prune reads.
    """
    from pyspark.sql import functions as F

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    file = F.pmod(F.floor(F.col("seq") / F.lit(STRIPE)), F.lit(n)).cast("int")
    striped = df.repartitionById(n, file).sortWithinPartitions("seq")
    striped.write.mode("overwrite").option("parquet.block.size", STRIPED_GROUP).parquet(path)
