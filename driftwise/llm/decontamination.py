"""Benchmark passages in a corpus, found by embedding edit distance into Hamming distance.

Passages are compared as sequences of lower-case words. A random walk (the CGK
embedding) reads a sequence and copies the word under its pointer at each step;
a random bit of that word decides whether the pointer moves on. Two sequences
that differ by an edit soon walk in step again, so few edits give few different
positions. Sampling some positions of the walk gives a key, and passages with
equal keys in any of several repeats are candidates. Their edit distance to the
item is then computed exactly.

A walk reads only so far, so a long item is cut into equal stretches with walks
of their own. Wherever the edits are, at least one stretch has no more than its
share of them.

Every place in every text where a window of a stretch's size could match is
walked. A place is left out only if too few of its word pairs occur in the
benchmark for any stretch of that size to be within its share of the edits.

Items of fewer than five words would match too much with an edit, so they are
found by equal words alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.bytetext import mix, text_bytes, text_chunks, word_hashes
from driftwise.llm.common import read_table

#: Share of an item's words that may be inserted, deleted or changed.
MOST_EDITS = 0.2
RECALL = 0.98
SAMPLED = 3
#: At the most edits allowed, about this share of a walk's positions still agrees.
AGREEMENT = 0.5
#: Shorter items are found by equal words alone.
LEAST_WORDS = 5
STEPS = 64
#: Items of more words are cut into stretches.
STRETCH_WORDS = 60
#: The benchmark is searched in blocks of at most this many words; each block is sent to every task.
BLOCK_WORDS = 2_000_000
_PAIR_CELLS = 1 << 22


def _size_classes(largest: int) -> list[int]:
    sizes = [LEAST_WORDS]
    while sizes[-1] <= largest:
        sizes.append(sizes[-1] * 3 // 2 + 1)
    return sizes


def _stretches(size: int) -> list[tuple[int, int]]:
    """(begin, end) of the equal parts of an item of ``size`` words."""
    parts = max(1, math.ceil(size / STRETCH_WORDS))
    cuts = [k * size // parts for k in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def _pairs(words: np.ndarray) -> np.ndarray:
    return (mix(words[:-1] * np.uint64(3) + words[1:]) % np.uint64(_PAIR_CELLS)).astype(np.int64)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, where there are as many."""
    count = max(0, len(words) - size + 1)
    run = np.zeros(count, np.uint64)
    for j in range(size):
        run += mix(words[j : j + count] + np.uint64(j + 1))
    return mix(run)


class Benchmark:
    """Items as word hashes, with the keys of their walks."""

    def __init__(self, ids: list, texts: pa.Array, most_edits: float, recall: float) -> None:
        data, bounds = text_bytes(texts)
        words, _, first = word_hashes(data, bounds)
        self.most_edits = most_edits
        self.ids = ids
        self.items = [words[a:b] for a, b in zip(first[:-1], first[1:])]
        self.repeats = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**SAMPLED))
        rng = np.random.default_rng(11)
        self.seeds = rng.integers(1, 2**63, self.repeats, dtype=np.uint64)
        stretches = [(i, a, b) for i, item in enumerate(self.items) for a, b in _stretches(len(item))]
        sizes = _size_classes(max((b - a for _, a, b in stretches), default=0))
        self.short = []
        for size in range(1, LEAST_WORDS):
            members = np.array([i for i, item in enumerate(self.items) if len(item) == size], np.int64)
            if len(members):
                keys = np.concatenate([_runs(self.items[i], size) for i in members])
                order = np.argsort(keys, kind="stable")
                self.short.append((size, keys[order], members[order]))
        self.pairs = np.zeros(_PAIR_CELLS, bool)
        self.classes = []
        bits = self._bits(words)
        for low, high in zip(sizes, sizes[1:]):
            members = np.array([(i, a) for i, a, b in stretches if low <= b - a < high])
            if not len(members):
                continue
            steps = min(STEPS, low * 3 // 2)
            samples = [np.sort(rng.choice(steps, SAMPLED, replace=False)) for _ in range(self.repeats)]
            starts, ends = first[members[:, 0]] + members[:, 1], first[members[:, 0] + 1]
            tables = []
            for r in range(self.repeats):
                keys = self._walk(words, bits[r], starts, ends, samples[r])
                order = np.argsort(keys, kind="stable")
                tables.append((keys[order], members[order]))
            self.classes.append((low, high, samples, tables))
            for i in set(members[:, 0].tolist()):
                self.pairs[_pairs(self.items[i])] = True

    def _bits(self, words: np.ndarray) -> list[np.ndarray]:
        """For each repeat, the random bits of every word."""
        return [mix(words + seed) for seed in self.seeds]

    @staticmethod
    def _walk(words: np.ndarray, bits: np.ndarray, starts: np.ndarray, ends: np.ndarray, sampled: np.ndarray) -> np.ndarray:
        """Keys of the walks from ``starts``; past its end a sequence reads zeros."""
        at, keys = starts.copy(), np.zeros(len(starts), np.uint64)
        last = len(words) - 1
        for step in range(int(sampled[-1]) + 1):
            here = np.minimum(at, last)
            if step in sampled:
                keys = mix(keys + np.where(at < ends, words[here], np.uint64(0)) + np.uint64(step))
            at += ((bits[here] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
        return keys

    def find(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, edits, begin, end), by word positions, of the best match of each item in each text."""
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        yield from self._find_short(words, first, text)
        if len(words) < LEAST_WORDS:
            return
        known = np.r_[self.pairs[_pairs(words)], False]
        known[first[1:-1][first[1:-1] > 0] - 1] = False
        total = np.r_[0, np.cumsum(known)]
        bits = self._bits(words)
        candidates = set()
        for low, high, samples, tables in self.classes:
            edits = int(self.most_edits * low)
            window = np.minimum(np.arange(len(words)) + low + edits, first[1:][text])
            needed = max(1, low - 1 - 2 * int(self.most_edits * (high - 1)))
            near = total[window] - total[: len(words)] >= needed
            starts = np.flatnonzero(near)
            if not len(starts):
                continue
            ends = first[1:][text[starts]]
            for repeat in range(self.repeats):
                keys = self._walk(words, bits[repeat], starts, ends, samples[repeat])
                table, members = tables[repeat]
                left, right = np.searchsorted(table, keys, "left"), np.searchsorted(table, keys, "right")
                for k in np.flatnonzero(right > left):
                    found = members[left[k] : right[k]].tolist()
                    candidates.update((int(text[starts[k]]), i, int(starts[k]) - offset) for i, offset in found)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        searched: dict[tuple[int, int], int] = {}
        for doc, item, start in sorted(candidates):
            size = len(self.items[item])
            slack = max(2, int(2 * self.most_edits * size))
            if start < searched.get((doc, item), start):
                continue
            begin, end = max(first[doc], start - slack), min(first[doc + 1], start + 2 * size + slack)
            searched[doc, item] = start + slack
            edits, a, b = closest(self.items[item], words[begin:end])
            if edits <= self.most_edits * size and (edits, begin + a) < best.get((doc, item), (size, 0))[:2]:
                best[doc, item] = (edits, int(begin + a), int(begin + b))
        for (doc, item), (edits, a, b) in best.items():
            yield doc, item, edits, a, b

    def _find_short(self, words: np.ndarray, first: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """The first place of each short item in each text."""
        for size, table, members in self.short:
            keys = _runs(words, size)
            left, right = np.searchsorted(table, keys, "left"), np.searchsorted(table, keys, "right")
            within = np.arange(len(keys)) + size <= first[1:][text[: len(keys)]]
            seen = set()
            for k in np.flatnonzero((right > left) & within).tolist():
                for item in members[left[k] : right[k]].tolist():
                    if (text[k], item) not in seen:
                        seen.add((text[k], item))
                        yield int(text[k]), item, 0, k, k + size


def closest(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(edits, begin, end) of the part of ``words`` with the least edit distance to ``item``."""

    def ends(item: np.ndarray, words: np.ndarray, free: bool) -> np.ndarray:
        place = np.arange(len(words) + 1)
        row = np.zeros(len(words) + 1, np.int64) if free else place.copy()
        for word in item:
            new = np.minimum(row + 1, np.r_[len(words) + len(item), row[:-1] + (words != word)])
            row = np.minimum.accumulate(new - place) + place
        return row

    row = ends(item, words, True)
    end = int(np.argmin(row))
    back = ends(item[::-1], words[:end][::-1], False)
    return int(row[end]), end - int(np.argmin(back)), end


def _found(batches: Iterator[pa.RecordBatch], benchmark: Benchmark) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column(1))
        ids, rows = batch.column(0).to_pylist(), []
        for a, b in text_chunks(bounds):
            part = data[bounds[a] : bounds[b]]
            offsets = bounds[a : b + 1] - bounds[a]
            words, starts, first = word_hashes(part, offsets)
            for doc, item, edits, begin, end in benchmark.find(words, first):
                close = starts[end] if end < first[doc + 1] else offsets[doc + 1]
                rows.append(
                    (ids[a + doc], benchmark.ids[item], edits, len(benchmark.items[item]), int(starts[begin] - offsets[doc]), int(close - offsets[doc]))
                )
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32())
        columns = zip(*rows) if rows else [()] * 6
        yield pa.record_batch(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "edits", "item_words", "begin", "end"]
        )


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    most_edits: float = MOST_EDITS,
    recall: float = RECALL,
) -> DataFrame:
    """One row for each document and benchmark item of which it has a passage.

    - ``doc_id``, ``item_id``;
    - ``edits``, ``item_words``: the word edit distance and the item's size;
    - ``begin``, ``end``: the passage in the text, as byte positions.

    A passage counts if at most ``most_edits`` of the item's words are changed,
    inserted or deleted; case and white space don't matter. Exact passages are
    always found, and others with a chance of at least about ``recall``. Items
    of fewer than five words are found only unchanged; those without words never.
    Null and empty texts have no passages; repeated rows each have theirs.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "doc_id long, item_id long, edits int, item_words int, begin int, end int")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(text_col, F.lit("")).alias("text"))

    def search(ids: list, items: list) -> DataFrame:
        block = spark.sparkContext.broadcast(Benchmark(ids, pa.array(items, pa.string()), most_edits, recall))
        return texts.mapInArrow(lambda batches: _found(batches, block.value), found.schema)

    ids, items, held = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        ids.append(row.item_id)
        items.append(row.text)
        held += len(row.text.split())
        if held >= BLOCK_WORDS:
            found = found.union(search(ids, items))
            ids, items, held = [], [], 0
    return found.union(search(ids, items)) if ids else found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the items of ``benchmark`` occur in the whole ``documents`` table."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
