"""Token totals by source, language and tokenizer version, kept up by signed changes.

A ledger is a folder with two partitioned tables:

- ``changes/batch=ID``: signed rows per document. An insert adds its tokens, a
  delete takes back what the document last counted, and a new text does both.
- ``totals/batch=ID``: the batch's changes summed by source, language and
  version.

Totals are additive, so the current totals are the sum over all batches and no
batch reads the documents of earlier ones. A batch counts once its totals are
complete. Applying it again does nothing, and applying it after a failure
replaces what the failed attempt left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.byte_bpe import loaded
from driftwise.llm.common import read_table, shared_folder, tokenizer_file
from driftwise.session import folder_exists

_CHANGE = "document string, source string, lang string, version string, documents long, tokens long"
_TOTAL = "source string, lang string, version string, documents long, tokens long"


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder = loaded(vocabulary)
    for batch in batches:
        *others, texts = batch.columns
        counts = [len(row) // 4 for k in range(0, len(batch), 200) for row in encoder.encode(texts.slice(k, 200).to_pylist())]
        yield pa.record_batch([*others, pa.array(counts, pa.int64())], [*batch.schema.names[:-1], "tokens"])


def _document() -> Column:
    """How a document is named in the ledger."""
    by_text = F.concat(F.lit("text:"), F.xxhash64("text").cast("string"))
    return F.coalesce(F.col("doc_id").cast("string"), by_text).alias("document")


def apply_batch(ledger: str, batch: int, changes: DataFrame, vocabulary: str, version: str) -> bool:
    """Apply the batch numbered ``batch`` to a ledger; False if it was already complete.

    ``changes`` has ``doc_id``, ``source``, ``lang``, ``text`` and ``deleted``.
    Each row states what a document is from now on, or that it is gone. Of
    several rows for one document a delete wins, then the one with the most
    tokens. A document without an id is known by its text. A null text has no
    tokens; null sources and languages have totals of their own. Deleting an
    unknown document changes nothing. Batches are applied one after another.
    """
    spark = changes.sparkSession
    if folder_exists(spark, f"{ledger}/totals/batch={batch}/_SUCCESS"):
        return False
    with open(vocabulary, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())
    gone = F.coalesce(F.col("deleted"), F.lit(False))
    now = (
        changes.select(
            _document(),
            gone.alias("deleted"),
            F.col("source").cast("string").alias("source"),
            F.col("lang").cast("string").alias("lang"),
            F.when(gone, "").otherwise(F.coalesce("text", F.lit(""))).alias("text"),
        )
        .mapInArrow(
            lambda batches: _counted(batches, content.value),
            "document string, deleted boolean, source string, lang string, tokens long",
        )
        .groupBy("document")
        .agg(F.max(F.struct("deleted", "tokens", "source", "lang")).alias("now"))
        .select("document", "now.*")
    )
    added = now.where("not deleted").select(
        "document", "source", "lang", F.lit(version).alias("version"), F.lit(1).cast("long").alias("documents"), "tokens"
    )
    rows = added
    if folder_exists(spark, f"{ledger}/changes"):
        before = (
            spark.read.schema(f"{_CHANGE}, batch long")
            .parquet(f"{ledger}/changes")
            .where(F.col("batch") < batch)
            .join(changes.select(_document()), "document", "left_semi")
            .groupBy("document", "source", "lang", "version")
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0")
        )
        taken = before.withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")})
        rows = taken.unionByName(added)
    path = f"{ledger}/changes/batch={batch}"
    rows.write.mode("overwrite").parquet(path)
    (
        spark.read.schema(_CHANGE)
        .parquet(path)
        .groupBy("source", "lang", "version")
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .write.mode("overwrite")
        .parquet(f"{ledger}/totals/batch={batch}")
    )
    return True


def totals(spark: SparkSession, ledger: str, through: int | None = None) -> DataFrame:
    """(source, lang, version, documents, tokens) over all batches of a ledger, or those up to number ``through``."""
    counted = spark.read.schema(f"{_TOTAL}, batch long").parquet(f"{ledger}/totals")
    if through is not None:
        counted = counted.where(F.col("batch") <= through)
    return (
        counted.groupBy("source", "lang", "version")
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0")
    )


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of ``documents`` as they stand after each of three batches.

    Batch 1 loads all documents. Batch 2 revises those with needless white space:
    runs of blanks become one, and none is left at either end. Batch 3 takes down
    those labelled toxic.
    """
    ledger, vocabulary = shared_folder(spark, "token-ledger"), tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text", F.lit(False).alias("deleted"))
    tidy = docs.withColumn("tidy", F.trim(F.regexp_replace("text", "[ \\t]+", " "))).where("tidy != text")
    toxic = read_table(spark, tables_dir, "labels").where("toxic = 1").select("doc_id")
    down = docs.drop("text").join(toxic, "doc_id", "left_semi")
    batches = [
        docs,
        tidy.drop("text").withColumnRenamed("tidy", "text"),
        down.withColumns({"text": F.lit(None).cast("string"), "deleted": F.lit(True)}),
    ]
    for number, changes in enumerate(batches, 1):
        apply_batch(ledger, number, changes, vocabulary, "byte_bpe_50k")
    after = [totals(spark, ledger, n).select(F.lit(n).alias("batch"), "*") for n in range(1, len(batches) + 1)]
    return reduce(DataFrame.union, after)
