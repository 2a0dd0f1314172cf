"""Preparation of a training corpus: from raw documents to the pieces of clean, distinct ones.

``STAGES`` names the steps in order. Each takes (spark, docs, tables_dir) and
returns a DataFrame; all but the last keep the columns of ``documents``.
``run`` writes what a stage returns and reads it again for the next, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.common import land, read_table, tokenizer_file
from driftwise.llm.decontamination import benchmark_passages
from driftwise.llm.jaccard_join import near_duplicates
from driftwise.llm.line_dedup import remove_repeated_lines
from driftwise.llm.quality_classifier import METADATA, THRESHOLD, fit_quality, held_out, score_quality
from driftwise.llm.sentence_pieces import encode_pieces


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels that aren't held out."""
    machine = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out()), metadata=METADATA)
    return score_quality(docs, machine, metadata=METADATA).where(F.col("score") >= THRESHOLD).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less the passages that occurred earlier; those of which nothing is left go."""
    shorter = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return shorter.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; documents without an id stay."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no item of ``benchmark`` occurs."""
    found = benchmark_passages(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the SentencePiece ids of their texts."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("SentencePiece encoding", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
