"""Collocations: phrases of a corpus that occur far more often than their parts suggest.

1. Word and word-pair counts, keyed by hash, fill a filter of fixed size. A pair
   that occurs too rarely can't be part of a phrase, so pieces are cut there.
2. What is left is a weighted de Bruijn graph: each position starts an edge of the
   longest phrase, which joins two overlapping nodes one word shorter, or at the
   end of a piece a shorter rest. Edges are summed over the corpus.
3. A node occurs as often as edges leave it, plus the rests that end in it. The
   counts of all shorter phrases follow from that flow.
4. A phrase all of whose flow goes through one longer phrase lies on an unary
   path. It is compacted into the longer one.
5. The rest are scored at the cut that explains them best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.bytetext import mix, text_bytes
from driftwise.llm.common import land, read_table
from driftwise.llm.key_filter import FILTER_BITS, key_filter, maybe_in
from driftwise.llm.terms import LOWER, chunks, span_hashes, word_spans

NO_LANGUAGE = "und"
#: Rows held back in a task until they are counted together.
HELD = 3_000_000
SALTS = 64
#: Words and pairs are counted by this part of their hash; if two meet by chance, a rare pair may pass the filter.
COUNTED_BITS = np.uint64((1 << 40) - 1)

_ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_BETWEEN = _ENDS_PIECE | np.isin(np.arange(256), [*b" \t"])


class _Words:
    """The words of one chunk: their places, languages, hashes, and whether a piece goes on after each."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: np.ndarray, language_keys: np.ndarray) -> None:
        self.data = LOWER[data]
        self.starts, self.ends = word_spans(self.data, bounds, _BETWEEN)
        text = np.searchsorted(bounds, self.starts, "right") - 1
        self.language = languages[text]
        self.hashes = mix(span_hashes(self.data, self.starts, self.ends) ^ language_keys[self.language])
        closed = np.r_[0, np.cumsum(_ENDS_PIECE[self.data])][self.starts]
        self.goes_on = np.zeros(len(self.starts), bool)
        self.goes_on[:-1] = (text[1:] == text[:-1]) & (closed[1:] == closed[:-1])

    def pairs(self) -> np.ndarray:
        """A hash of each word with the next one; meaningless where no piece goes on."""
        out = self.hashes.copy()
        out[:-1] = mix(self.hashes[:-1] * np.uint64(3) + self.hashes[1:])
        return out


def _language_keys(names: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(names).encode(), np.uint8)
    ends = np.cumsum([0, *(len(name.encode()) for name in names)])
    return mix(span_hashes(data, ends[:-1], ends[1:]) + np.uint64(1))


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[list[str], _Words]]:
    """The batch's languages and the words of each of its chunks."""
    languages = batch.column(0).fill_null(NO_LANGUAGE).dictionary_encode()
    names = languages.dictionary.to_pylist()
    keys, codes = _language_keys(names), languages.indices.to_numpy(zero_copy_only=False)
    data, bounds = text_bytes(batch.column(1))
    for a, b in chunks(data, bounds, _ENDS_PIECE):
        first = int(np.searchsorted(bounds, a, "right")) - 1
        last = int(np.searchsorted(bounds, b))
        yield names, _Words(data[a:b], np.clip(bounds[first : last + 1] - a, 0, b - a), codes[first:last], keys)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]) & COUNTED_BITS, return_counts=True)
        held.clear()
        return pa.record_batch({"key": pa.array(keys.view(np.int64)), "n": pa.array(n.astype(np.int64))})

    for batch in batches:
        for _, words in _chunks(batch):
            held += [words.hashes, words.pairs()[words.goes_on]]
            if sum(map(len, held)) > HELD:
                yield counted()
    yield counted()


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """Phrases of ``size`` words from the word ``first`` on, joined by single spaces."""
    # The words one after the other, each with a space.
    length = ends - starts + 1
    at = np.r_[0, np.cumsum(length)]
    source = np.repeat(starts - at[:-1], length) + np.arange(at[-1])
    packed = data[np.minimum(source, max(len(data) - 1, 0))]
    packed[at[1:] - 1] = 32
    begin, end = at[first], np.maximum(at[first + size] - 1, at[first])
    offsets = np.r_[0, np.cumsum(end - begin)]
    places = np.repeat(begin - offsets[:-1], end - begin) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_utf8(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(packed[places])])


def _edges(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for names, words in _chunks(batch):
            n = len(words.starts)
            if not n:
                continue
            onward = words.goes_on & maybe_in(frequent, words.pairs())
            stops = np.flatnonzero(~onward)
            left = stops[np.searchsorted(stops, np.arange(n))] - np.arange(n) + 1
            size = np.minimum(left, longest)
            # The hash of an edge is that of its words.
            edge = np.zeros(n, np.uint64)
            for k in range(longest):
                part = np.flatnonzero(size > k)
                edge[part] = mix(edge[part] + words.hashes[part + k] + np.uint64(k))
            used = np.flatnonzero((size > 1) | maybe_in(frequent, words.hashes))
            _, first, times = np.unique(edge[used], return_index=True, return_counts=True)
            first = used[first]
            totals = np.bincount(words.language, minlength=len(names))
            spoken = np.flatnonzero(totals)
            language = np.r_[words.language[first], spoken]
            phrase = _texts(words.data, words.starts, words.ends, first, size[first]).cast(pa.string())
            yield pa.record_batch(
                {
                    "lang": pa.array(names, pa.string()).take(pa.array(language)),
                    "phrase": pa.concat_arrays([phrase, pa.array([""] * len(spoken), pa.string())]),
                    "size": pa.array(np.r_[size[first], np.zeros(len(spoken), np.int64)].astype(np.int32)),
                    "n": pa.array(np.r_[times, totals[spoken]].astype(np.int64)),
                }
            )


def phrase_counts(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 5, least: int = 100, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """(lang, phrase, size, n): phrases of up to ``longest`` words that occur ``least`` times or more.

    Words are lower-cased (A-Z), separated by spaces and tabs, and don't join
    over punctuation or line ends. The empty phrase of a language has the number
    of all its words. Larger filters shuffle less on larger corpora; the result
    is the same with any.
    """
    texts = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    pairs = texts.mapInArrow(_count_pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    table = key_filter(pairs.where(F.col("n") >= least), "key", filter_bits)
    frequent = docs.sparkSession.sparkContext.broadcast(table)
    schema = "lang string, phrase string, size int, n long"
    edges = texts.mapInArrow(lambda batches: _edges(batches, frequent.value, longest), schema)
    summed = edges.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    starts = summed.select("lang", "phrase", "n", F.explode(F.sequence(F.least("size", F.lit(1)), "size")).alias("size"))
    nodes = starts.select("lang", F.expr("substring_index(phrase, ' ', size)").alias("phrase"), "size", "n")
    return nodes.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(counts: DataFrame, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language, ranked, from the ``phrase_counts`` of a corpus.

    A cut of a phrase with ``a`` occurrences into parts with ``l`` and ``r`` gives
    the score floor(1000 a n / (l r)), n being the language's number of words. The
    lowest cut counts, on ties the one after fewest words. Phrases that only
    occur within one longer phrase are left out. Ranks go by score, occurrences
    and the phrase itself.
    """
    counts = land(counts, "phrases")
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    through = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("through"))
    open_phrases = phrases.join(through, ["lang", "phrase"], "left").where("through IS NULL OR through < a")
    cuts = open_phrases.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - size)").alias("rest")
    )
    part = counts.where("size > 0")
    # A language can have most of the phrases, so its total meets them in several tasks.
    totals = counts.where("size = 0").select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    scored = (
        cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumn("salt", F.pmod(F.hash("phrase"), F.lit(SALTS)))
        .join(totals, ["lang", "salt"])
        .withColumn("score", F.expr("(1000bd * cast(a AS decimal(17, 0)) * cast(n AS decimal(17, 0))) div (cast(l AS decimal(17, 0)) * cast(r AS decimal(17, 0)))"))
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return (
        lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)").cast("long"))
        .where(F.col("rank") <= best)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of ``documents``."""
    return collocations(phrase_counts(read_table(spark, tables_dir, "documents")))
