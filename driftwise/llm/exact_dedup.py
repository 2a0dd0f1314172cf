"""Exact deduplication of texts with skew-safe combining.

Texts are equal when they are identical after every space, tab, line feed,
vertical tab, form feed and carriage return is deleted. Groups are combined in
three steps, each keyed by the digest and the full normalised text: within a
map task, then within a salt of each digest, then over the salts. A text that
fills a third of the corpus thus reaches the last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.common import minor_of, ordering_key, read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
NO_ID = 2**63 - 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32) -> DataFrame:
    """One row per document with the document that stands for its group of equal texts.

    Of equal texts the one with the most characters before normalisation
    stays, then the one with the smallest id.

    - ``doc_id``, ``keep_id``: the document and the one that stays;
    - ``group_size``: how many documents share the text;
    - ``kept``: whether this document stays;
    - ``text_sha256``: SHA-256 of the normalised text, lower-case hex.

    A null text counts as empty, so all empty texts form one group. A missing
    id sorts after all others. Rows that repeat an id and its text are all
    marked as kept if that id stays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.translate(text, WHITE_SPACE, "").alias("content"),
        F.char_length(text).alias("chars"),
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))

    best = ordering_key(F.col("chars"), F.bitwise_not(F.col("id")))
    salted = keyed.groupBy("digest", "content", F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt")).agg(
        F.max(best).alias("best"), F.count("*").alias("n")
    )
    groups = (
        salted.groupBy("digest", "content")
        .agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
        .select("digest", F.bitwise_not(minor_of(F.col("best"))).alias("keep"), "group_size")
    )
    missing = F.lit(NO_ID)
    return (
        keyed.select("id", "digest")
        .join(groups, "digest")
        .select(
            F.nullif(F.col("id"), missing).alias("doc_id"),
            F.nullif(F.col("keep"), missing).alias("keep_id"),
            "group_size",
            (F.col("id") == F.col("keep")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
