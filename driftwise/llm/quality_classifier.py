"""Text quality by a factorisation machine.

The features of a text are its hashed words and statistics of its structure
(shares of kinds of characters, word and line lengths, repetition) and, if
wanted, numeric metadata columns. Besides a weight, each feature has a vector
of ``rank`` numbers; each pair of features adds the product of their vectors.
The sum over pairs is half of (sum)^2 - (sum of squares), so a score takes time
in proportion to the number of features.

The model is fitted on a bounded sample of labelled texts. Scoring reads every
text whole, in tasks of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.bytetext import text_bytes, text_chunks, word_hashes
from driftwise.llm.common import read_table

WORD_CELLS = 1 << 15
RANK = 8
#: At most this many labelled texts of each class are used to fit.
MOST_PER_CLASS = 4000
THRESHOLD = 0.3
#: Columns of ``documents`` that are features besides the text.
METADATA = ("n_chars",)

_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 48) & (_BYTES <= 57),
        _BYTES >= 128,
        _BYTES == 32,
        _BYTES == 10,
        np.isin(_BYTES, [*b".,;:'\"-"]),
        np.isin(_BYTES, [*b"!?#$%&*@^~+=/\\"]),
        np.isin(_BYTES, [*b"|<>{}[]()_`"]),
    ],
    axis=1,
).astype(np.float32)
STATISTICS = _CLASSES.shape[1] + 6


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, word cell, value) of every text's distinct words, and a row of structure statistics per text."""
    n = len(bounds) - 1
    hashes, starts, first = word_hashes(data, bounds)
    words = np.diff(first)
    owner = np.repeat(np.arange(n), words)
    size = np.maximum(np.diff(bounds), 1)
    shares = np.zeros((n, STATISTICS), np.float32)
    for k in range(_CLASSES.shape[1]):
        total = np.r_[0, np.cumsum(_CLASSES[:, k][data], dtype=np.float64)]
        shares[:, k] = np.diff(total[bounds]) / size
    cells = (hashes >> np.uint64(24)) % np.uint64(WORD_CELLS)
    key, times = np.unique(owner * WORD_CELLS + cells.astype(np.int64), return_counts=True)
    text, cell = key // WORD_CELLS, key % WORD_CELLS
    value = np.log1p(times)
    norm = np.sqrt(np.bincount(text, value**2, n))
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])][: len(hashes)]
    some = np.maximum(words, 1)
    lines = shares[:, 5] * size + 1
    shares[:, -6:] = np.stack(
        [
            np.log1p(words),
            size / some,
            np.log1p(words / lines),
            np.bincount(text, minlength=n) / some,
            np.bincount(owner, again, n) / some,
            words == 0,
        ],
        axis=1,
    )
    return text, cell, (value / norm[text]).astype(np.float32), shares


@dataclass
class FactorisationMachine:
    """Weights and vectors of the word cells, then of the statistics and metadata."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def rows(self, features: tuple, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, feature, value) with each text's features together."""
        text, cell, value, shares = features
        dense = np.clip((np.c_[shares, metadata] - self.centre) / self.spread, -5, 5)
        n, m = dense.shape
        text = np.r_[text, np.repeat(np.arange(n), m)]
        order = np.argsort(text, kind="stable")
        feature = np.r_[cell, np.tile(np.arange(WORD_CELLS, WORD_CELLS + m), n)]
        return text[order], feature[order], np.r_[value, dense.ravel()].astype(np.float32)[order]

    def margins(self, text: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score before the logistic function, and each text's summed vectors."""
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        each = self.vectors[feature] * value[:, None]
        sums = np.add.reduceat(each, first)
        pairs = (sums**2 - np.add.reduceat(each**2, first)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[feature] * value, first) + pairs, sums

    def scores(self, features: tuple, metadata: np.ndarray) -> np.ndarray:
        margins, _ = self.margins(*self.rows(features, metadata))
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit_machine(
    column: pa.Array, labels: np.ndarray, metadata: np.ndarray, rank: int = RANK, epochs: int = 12, seed: int = 7
) -> FactorisationMachine:
    """Fit on labelled texts by logistic loss with Adam steps on small batches."""
    features, done, parts = text_bytes(column), 0, []
    data, bounds = features
    for a, b in text_chunks(bounds):
        text, cell, value, shares = text_features(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
        parts.append((text + done, cell, value, shares))
        done += b - a
    features = tuple(np.concatenate(x) for x in zip(*parts))
    dense, rng = np.c_[features[3], metadata], np.random.default_rng(seed)
    size = WORD_CELLS + dense.shape[1]
    share = np.clip(labels.mean(), 0.01, 0.99)
    machine = FactorisationMachine(
        float(np.log(share / (1 - share))),
        np.zeros(size, np.float32),
        rng.normal(0, 0.01, (size, rank)).astype(np.float32),
        dense.mean(0),
        dense.std(0) + 1e-3,
    )
    text, feature, value = machine.rows(features, metadata)
    first = np.r_[np.flatnonzero(np.r_[True, text[1:] != text[:-1]]), len(text)]
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (machine.weights, machine.vectors)]
    step = 0
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])
            rows = np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen])
            f, x = feature[at], value[at]
            margins, sums = machine.margins(rows, f, x)
            error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[chosen]) / len(chosen)
            slope = (error[rows] * x)[:, None]
            gradients = np.zeros_like(machine.weights), np.zeros_like(machine.vectors)
            np.add.at(gradients[0], f, slope[:, 0])
            np.add.at(gradients[1], f, slope * (sums[rows] - machine.vectors[f] * x[:, None]))
            step += 1
            machine.bias -= 0.05 * float(error.sum())
            for values, gradient, (mean, square) in zip((machine.weights, machine.vectors), gradients, state):
                gradient += 1e-5 * values
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                values -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return machine


def _numbers(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    columns = [np.log1p(np.abs(np.nan_to_num(batch[name].cast(pa.float64()).fill_null(0).to_numpy(False)))) for name in names]
    return np.stack(columns, axis=1) if columns else np.zeros((len(batch), 0))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    metadata: Sequence[str] = (),
    most_per_class: int = MOST_PER_CLASS,
) -> FactorisationMachine:
    """Fit on the texts of at most ``most_per_class`` labelled documents of each class, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and the label, 0 or 1. Other labels, missing ids
    and repeats of an id are passed over. Without any label, every text scores
    one half. ``metadata`` names numeric columns of ``docs`` to use.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.min(label_col).alias("label"))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class) for k in (0, 1)]
    counts = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    rows = (
        docs.select("doc_id", F.coalesce(text_col, F.lit("")).alias("text"), *metadata)
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .orderBy("doc_id")
        .toArrow()
        .combine_chunks()
    )
    if not len(rows):
        size = WORD_CELLS + STATISTICS + len(metadata)
        zero = np.zeros(STATISTICS + len(metadata))
        return FactorisationMachine(0.0, np.zeros(size), np.zeros((size, RANK)), zero, zero + 1)
    batch = rows.to_batches()[0]
    machine = fit_machine(batch["text"], batch["label"].to_numpy(), _numbers(batch, metadata))
    used = [min(counts.get(k, 0), most_per_class) for k in (0, 1)]
    if all(used):  # classes sampled at different rates
        machine.bias += float(np.log(counts[1] / counts[0]) - np.log(used[1] / used[0]))
    return machine


def _scored(batches: Iterator[pa.RecordBatch], machine: FactorisationMachine, metadata: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch["_text_to_score"])
        numbers, scores = _numbers(batch, metadata), [np.zeros(0)]
        for a, b in text_chunks(bounds):
            features = text_features(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            scores.append(machine.scores(features, numbers[a:b]))
        yield pa.record_batch(
            [*batch.columns[:-1], pa.array(np.concatenate(scores), pa.float64())], [*batch.schema.names[:-1], "score"]
        )


def score_quality(docs: DataFrame, machine: FactorisationMachine, text_col: str = "text", metadata: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the text is a good one.

    Null and empty texts get the score that their statistics give. An existing
    column ``score`` is replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    kept = docs.drop("score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "score double"])
    return kept.withColumn("_text_to_score", F.coalesce(text_col, F.lit(""))).mapInArrow(
        lambda batches: _scored(batches, shared.value, metadata), schema
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labels of the four fifths that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", *METADATA)
    machine = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out()), metadata=METADATA)
    return score_quality(docs, machine, metadata=METADATA).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
