"""Removal of passages of three or more lines that occurred earlier in the corpus.

Every run of three consecutive non-blank lines is a window. Windows are hashed
and grouped over the whole corpus; each occurrence after the first (by document
id, then position) covers its three lines, and covered lines are removed.
Windows overlap, so a repeated passage of any length goes as a whole. Each
removed line still stands in an earlier place: the first window's lines are
either kept or covered by a still earlier window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.common import read_table

WINDOW_LINES = 3
_NO_ID = -(2**63)


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("_doc"),
        F.xxhash64(F.col(text_col)).alias("_copy"),
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n").alias("_lines"),
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_LINES) -> DataFrame:
    """(_doc, _copy, _covered): for each document with repeated passages, the positions of their lines."""
    numbered = F.filter(
        F.transform("_lines", lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line"))),
        lambda x: x["line"] != "",
    )
    windows = (
        _identified(docs, id_col, text_col)
        .select("_doc", "_copy", numbered.alias("_l"))
        .where(F.size("_l") >= window)
        .select(
            "_doc",
            "_copy",
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.size("_l") - (window - 1)),
                    lambda i: F.struct(
                        F.transform(F.slice("_l", i, window), lambda x: x["at"]).alias("at"),
                        F.unhex(F.md5(F.concat_ws("\n", F.transform(F.slice("_l", i, window), lambda x: x["line"])))).alias("key"),
                    ),
                )
            ).alias("w"),
        )
        .select("_doc", "_copy", "w.at", "w.key")
    )
    place = F.struct("_doc", "_copy", F.col("at")[0].alias("line"))
    repeated = windows.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (
        windows.join(repeated, "key")
        .where(place != F.col("first"))
        .groupBy("_doc", "_copy")
        .agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("_covered"))
    )


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_LINES
) -> DataFrame:
    """``docs`` with repeated passages removed from the text, plus ``n_lines`` and ``n_removed``.

    Lines are compared without surrounding spaces; blank lines never count and
    are never removed. A document with fewer than ``window`` non-blank lines
    keeps its text. A null text stays null with one empty line. Rows that
    repeat an id and its text are one document and are treated alike. A missing
    id sorts first. Any other columns pass through.
    """
    covered = repeated_lines(docs, id_col, text_col, window)
    keyed = docs.withColumns(
        {
            "_doc": F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)),
            "_copy": F.xxhash64(F.col(text_col)),
        }
    )
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_covered"))
    shorter = F.concat_ws("\n", F.transform(kept, lambda i: F.get(lines, i)))
    return (
        keyed.join(covered, ["_doc", "_copy"], "left")
        .withColumns(
            {
                text_col: F.when(F.col("_covered").isNull(), F.col(text_col)).otherwise(shorter),
                "n_lines": F.size(lines),
                "n_removed": F.coalesce(F.size("_covered"), F.lit(0)),
            }
        )
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with its text after repeated passages are removed."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_removed")
