"""Spelling variants: words of a corpus that differ by one edit, and the form each stands for.

1. Tasks count the words of whole texts. A known share of deletions, chosen by a
   hash of document and word, is planted so that results can be measured.
2. One edit leaves at least two of a word's three parts intact. Words meet in a
   group for each pair of parts they share, so a group only holds words that
   agree in about two thirds of their letters.
3. A group is a sorted list. Each word is compared with those after it by the
   edit matrix, of which only the band within one edit is kept. The rows of the
   prefix shared with the word before are reused, and all words that share a
   prefix already more than one edit away are skipped.
4. Each word takes its most frequent neighbour as its form if that is frequent
   enough, and forms are followed to the last one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.common import land, read_table

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SLICE = 1 << 20
FAR = 2


def _slices(text: str) -> Iterator[str]:
    """The text in parts that end at a space, so that no word is cut."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + SLICE)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _count_words(batches: Iterator[pa.RecordBatch], every: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            start = crc32(f"{'' if doc_id.as_py() is None else doc_id.as_py()}:".encode())
            for part in _slices(text.as_py() or ""):
                for word, n in Counter(RUN.findall(part)).items():
                    word = word.lower() if word.isascii() else word.translate(LOWER)
                    pick = crc32(word.encode(), start)
                    if pick % every == 0:
                        at = pick % len(word)
                        word = word[:at] + word[at + 1 :]
                    counts[word] += n
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def word_counts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 6, least: int = 5, every: int = 199
) -> DataFrame:
    """(word, n): words of at least ``shortest`` letters that occur ``least`` times or more.

    A word is a run of Latin letters with A-Z lowered. Where ``every`` divides
    the CRC-32 of ``<id>:<word>``, one letter is deleted. Null texts have no words.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = rows.mapInArrow(lambda batches: _count_words(batches, every), "word string, n long")
    long_enough = counts.where(F.char_length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _parts(length: int) -> tuple[int, int]:
    """Where the second and third part of a word of this length begin."""
    return length // 3, 2 * length // 3


def _near(words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions of all pairs of a sorted list of distinct words that are one edit apart."""
    shared = [len(commonprefix(pair)) for pair in zip([""] + words, words)]
    for i, query in enumerate(words):
        size = len(query)
        # Row d: edits between the other word's first d letters and the query's first d - 1, d and d + 1.
        rows = [(1, 0, 1)] * (size + 1)
        j, known = i + 1, size
        while j < len(words):
            known = min(known, shared[j])
            other = words[j]
            del rows[known + 1 :]
            beyond = 0
            for d in range(known + 1, len(other) + 1):
                below, same, above = rows[-1]
                letter = other[d - 1]
                a = min(below + (not 2 <= d <= size + 1 or query[d - 2] != letter), same + 1)
                b = min(same + (d > size or query[d - 1] != letter), a + 1, above + 1)
                c = min(above + (d >= size or query[d] != letter), b + 1)
                rows.append((a, b, c))
                if min(a, b, c) >= FAR:
                    beyond = d
                    break
            known = len(rows) - 1
            if beyond:
                j += 1
                while j < len(words) and shared[j] >= beyond:
                    j += 1
                continue
            gap = size - len(other)
            if -1 <= gap <= 1 and rows[len(other)][gap + 1] == 1:
                yield i, j
            j += 1


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each group; the rows of a group follow each other in order of their words."""
    rows = ((r["part"], r["size"], r["rest"], r["word"], r["n"]) for batch in batches for r in batch.to_pylist())
    found: list[tuple[str, str, int]] = []

    def batch() -> pa.RecordBatch:
        word, near, n = zip(*found) if found else ((), (), ())
        found.clear()
        return pa.record_batch({"word": pa.array(word, pa.string()), "near": pa.array(near, pa.string()), "near_n": pa.array(n, pa.int64())})

    for (part, size, _), group in groupby(rows, key=lambda r: r[:3]):
        members = [r[3:] for r in group]
        words = [w for w, _ in members]
        second, third = _parts(size)
        for i, j in _near(words):
            if min(len(words[i]), len(words[j])) != size:
                continue
            # A pair can share more than one group; it counts where the first difference lies.
            at = len(commonprefix([words[i], words[j]]))
            if (at >= second) + (at >= third) == part:
                found.append((words[i], *members[j]))
                found.append((words[j], *members[i]))
        if len(found) > 50_000:
            yield batch()
    yield batch()


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of ``words`` (word, n) that are one edit apart."""
    length = F.char_length("word")
    second, third = F.floor(F.col("size") / 3).cast("int"), F.floor(2 * F.col("size") / 3).cast("int")
    head = F.when(F.col("part") == 0, 0).when(F.col("part") == 1, second).otherwise(third)
    tail = F.when(F.col("part") == 0, F.col("size") - second).when(F.col("part") == 1, F.col("size") - third).otherwise(0)
    grouped = (
        words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
        .select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("part"))
        .withColumn("rest", F.concat(F.substring("word", F.lit(1), head), F.lit(" "), F.right("word", tail)))
    )
    keys = ["part", "size", "rest"]
    return (
        grouped.repartition(*keys).sortWithinPartitions(*keys, "word").mapInArrow(_pairs, "word string, near string, near_n long")
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): forms followed to the last, doubling the steps in each round.

    A form is several times as frequent as its word, so chains are short.
    """
    roots = land(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = land(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-forms")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Each of ``words`` (word, n) with the form it is a variant of.

    - ``form``: the most frequent word one edit away (ties: the first in
      code-point order) if it occurs at least ``times`` as often; else null;
    - ``root``: the last form reached from the word; the word itself without one;
    - ``n_near``: how many words are one edit away; ``form_n``: how often the form occurs.
    """
    words = land(words, "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    )
    enough = -F.col("best.n") >= times * F.col("n")
    linked = land(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, F.col("best.form")).alias("form"),
            F.when(enough, -F.col("best.n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _last_forms(linked.where("form IS NOT NULL"))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of the whole ``documents`` table."""
    return spelling_variants(word_counts(read_table(spark, tables_dir, "documents")))
