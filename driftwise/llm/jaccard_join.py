"""Exact near-duplicate join on word shingles by universe partition.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The shingle universe is hashed into segments, more of them for
larger sets. Similar sets differ in at most ``t`` shingles, so of any ``t + 1``
segments at least one is the same in both. The steps:

1. Every text gives its set's size, a key of the set (equal sets are one node
   from here on) and a parity sketch. Frequent shingles are counted as well.
2. Every set indexes all its non-empty segments and probes with ``t + 1`` of
   them, the cheapest: those with the most shingles that aren't frequent. Small
   sets, which differ in few shingles, instead probe and index whole segments
   plus every one-deletion neighbour, which needs half the segments.
3. Sets that meet in a segment are verified exactly in two passes: first each
   against one centre of the segment, which joins most groups of copies; then
   all pairs that still lie in different components and whose parity sketches
   allow the similarity.
4. Components of the links are labelled with their smallest document id.

No pass drops or caps candidates. Frequency only decides which segments probe.
Shingles are compared as 64-bit hashes. The number of segments leaves eight
standard deviations for segments that happen to be empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.bytetext import mix, shingle_sets, text_bytes, text_chunks
from driftwise.llm.common import land, read_table, shuffle_partitions
from driftwise.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SKETCH_WORDS = 32
#: A shingle in this many sets of one input batch counts as frequent; at most this many steer the probes.
FREQUENT_IN_BATCH = 4
FREQUENT_KEPT = 200_000
#: Sets up to this size use one-deletion neighbourhoods.
SMALL_SET = 10
FLUSH_ROWS = 1_500_000
BLOCK_NODES = 2048
NO_ID = 2**63 - 1


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    data, bounds = text_bytes(column)
    for a, b in text_chunks(bounds):
        part = bounds[a : b + 1]
        yield from shingle_sets(data[part[0] : part[-1]], part - part[0], words)


def _node(shingles: np.ndarray) -> int:
    """A 63-bit key of a shingle set."""
    if not len(shingles):
        return -1
    return int(mix(np.array([np.bitwise_xor.reduce(mix(shingles + np.uint64(7))) + np.uint64(len(shingles))]))[0] >> np.uint64(1))


def _sketch(shingles: np.ndarray) -> bytes:
    """The parity of the number of shingles in each of 2,048 cells.

    Two sketches differ in at most as many bits as the sets differ in shingles.
    """
    cells = np.bincount((shingles & np.uint64(SKETCH_WORDS * 64 - 1)).astype(np.int64), minlength=SKETCH_WORDS * 64)
    return np.packbits((cells & 1).astype(bool)).tobytes()


def _profile(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_sets(batch.column(1), words))
        nodes = [_node(s) for s in sets]
        distinct = dict(zip(nodes, sets)).values()
        everything, counts = np.unique(np.concatenate([*distinct, np.zeros(0, np.uint64)]), return_counts=True)
        often = counts >= FREQUENT_IN_BATCH
        n, m = len(sets), int(often.sum())
        yield pa.record_batch(
            {
                "doc_id": pa.concat_arrays([batch.column(0), pa.nulls(m, pa.int64())]),
                "n_shingles": pa.array([len(s) for s in sets] + [0] * m, pa.int64()),
                "node": pa.array(nodes + [-1] * m, pa.int64()),
                "sketch": pa.array([_sketch(s) for s in sets] + [None] * m, pa.binary()),
                "shingle": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(everything[often].view(np.int64))]),
                "times": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(counts[often].astype(np.int64))]),
            }
        )


class Segments:
    """How sets are cut into segments for a similarity of ``percent``."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.edges = [1]
        while self.edges[-1] < 2**40:
            self.edges.append(max(self.edges[-1] + 1, self.edges[-1] * 100 // percent))
        self.counts: dict[int, int] = {}

    def differ(self, a: int, b: int) -> int:
        """The most shingles that sets of these sizes can differ in when they are similar."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def band(self, size: int) -> int:
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def segments(self, band: int) -> int:
        """Enough segments that a set of the band has the segments it probes with, empty ones apart."""
        if band not in self.counts:
            low, high = self.edges[band], self.edges[band + 1] - 1
            if low <= SMALL_SET:
                largest = high * 100 // self.percent
                self.counts[band] = (self.differ(high, largest) + 2) // 2
                return self.counts[band]
            m = self.differ(high, high) + 1
            while True:
                enough = True
                for size in (low, high, high * 100 // self.percent):
                    load = size / m
                    filled = m * (1 - math.exp(-load))
                    spread = math.sqrt(m * math.exp(-load) * (1 - (1 + load) * math.exp(-load)))
                    enough &= filled - 8 * spread >= self.differ(size, min(size, high)) + 1 or m > 40 * size
                if enough:
                    break
                m = m + 1 + m // 40
            self.counts[band] = m
        return self.counts[band]

    def signatures(self, shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """Hashes of this set's segments for every band it can meet another set in; odd ones probe."""
        size, out = len(shingles), []
        at = np.searchsorted(frequent, shingles)
        cold = (frequent[np.minimum(at, len(frequent) - 1)] != shingles) if len(frequent) else np.ones(size, bool)
        mixed = mix(shingles)
        for band in range(self.band(-(-size * self.percent // 100)), self.band(size) + 1):
            m = self.segments(band)
            place = (shingles >> np.uint64(20)) % np.uint64(m)
            order = np.argsort(place, kind="stable")
            place = place[order]
            first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            label = np.uint64(band * 7919 + 1)
            if self.edges[band] <= SMALL_SET:
                sums = np.zeros(m, np.uint64)
                sums[place[first].astype(np.int64)] = np.add.reduceat(mixed[order], first)
                out.append(mix(sums + mix(np.arange(m, dtype=np.uint64) + label)) | np.uint64(1))
                if self.differ(self.edges[band + 1] - 1, (self.edges[band + 1] - 1) * 100 // self.percent):
                    fewer = sums[place.astype(np.int64)] - mixed[order]
                    out.append(mix(fewer + mix(place + label)) | np.uint64(1))
                continue
            signature = mix(np.add.reduceat(mixed[order], first) + mix(place[first] + label)) & ~np.uint64(1)
            held = np.diff(np.r_[first, size])
            worth = np.add.reduceat(cold[order].astype(np.int64), first) * (size + 1) + held
            needed = self.differ(size, min(size, self.edges[band + 1] - 1)) + 1
            probing = np.argsort(-worth, kind="stable")[:needed]
            signature[probing] |= np.uint64(1)
            out.append(signature)
        return np.concatenate(out)


def _signature_blocks(
    batches: Iterator[pa.RecordBatch], words: int, percent: int, buckets: int, frequent: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Signatures packed by bucket; equal sets within a flush are indexed once."""
    segments, found, nodes, rows, seen = Segments(percent), [], [], 0, set()

    def flush() -> pa.RecordBatch:
        signature = np.concatenate(found)
        node = np.repeat(np.array(nodes, np.int64), [len(x) for x in found])
        bucket = (signature >> np.uint64(40)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        signature, node, bucket = signature[order], node[order], bucket[order]
        cut = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        ends = [*cut[1:].tolist(), len(bucket)]
        spans = list(zip(cut.tolist(), ends))
        return pa.record_batch(
            {
                "bucket": pa.array(bucket[cut].astype(np.int32)),
                "signatures": pa.array([signature[a:b].tobytes() for a, b in spans], pa.binary()),
                "nodes": pa.array([node[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    for batch in batches:
        for shingles in _sets(batch.column(0), words):
            node = _node(shingles)
            if node < 0 or node in seen:
                continue
            seen.add(node)
            found.append(segments.signatures(shingles, frequent))
            nodes.append(node)
            rows += len(found[-1])
            if rows >= FLUSH_ROWS:
                yield flush()
                found, nodes, rows, seen = [], [], 0, set()
    if found:
        yield flush()


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every signature that several sets share and one probes with: its sets, their number and a centre.

    The centre is the probing set with the least key.
    """
    signatures, nodes = [], []
    for batch in batches:
        signatures += [np.frombuffer(x, np.uint64) for x in batch.column(1).to_pylist()]
        nodes += [np.frombuffer(x, np.int64) for x in batch.column(2).to_pylist()]
    if not signatures:
        return
    signature, node = np.concatenate(signatures), np.concatenate(nodes)
    del signatures, nodes
    probes = (signature & np.uint64(1)).astype(bool)
    signature = signature >> np.uint64(1)
    order = np.argsort(signature, kind="stable")
    signature, node, probes = signature[order], node[order], probes[order]
    first = np.flatnonzero(np.r_[True, signature[1:] != signature[:-1]])
    held = np.diff(np.r_[first, len(signature)])
    low, high = np.minimum.reduceat(node, first), np.maximum.reduceat(node, first)
    centre = np.minimum.reduceat(np.where(probes, node, NO_ID), first)
    at = np.flatnonzero(np.repeat((low != high) & (centre != NO_ID), held))
    centre, held = np.repeat(centre, held), np.repeat(held, held)
    for k in range(0, len(at), 100_000):
        part = at[k : k + 100_000]
        yield pa.record_batch(
            {
                "signature": signature[part].astype(np.int64),
                "node": node[part],
                "probes": probes[part],
                "centre": centre[part],
                "held": held[part],
            }
        )


def _node_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each node, leaving out other texts that have the same document id."""
    for batch in batches:
        sets = list(_sets(batch.column(1), words))
        own = pa.array([_node(s) for s in sets], pa.int64())
        rows = pa.record_batch({"node": batch.column(0), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
        yield rows.filter(pc.equal(own, batch.column(0)))


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs of sets that reach the similarity."""
    for batch in batches:
        linked = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * common >= percent * (len(x) + len(y) - common))
        yield pa.record_batch({"a": batch.column(0), "b": batch.column(1)}).filter(pa.array(linked, pa.bool_()))


def _separate_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs within a signature that lie in different components and may be similar.

    Rows come sorted by (signature, block pair). A block pair has about twice
    ``BLOCK_NODES`` sets, so memory doesn't grow with a group.
    """

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        signature, part, node, component, size, probes, block = (rows[c].to_numpy() for c in range(7))
        bits = text_bytes(rows.column(7).combine_chunks())[0].view(np.uint64).reshape(len(node), -1)
        first = np.flatnonzero(np.r_[True, (signature[1:] != signature[:-1]) | (part[1:] != part[:-1])])
        held = np.diff(np.r_[first, len(node)])
        last = np.repeat(first + held, held)
        several = np.repeat(np.maximum.reduceat(block, first) != np.minimum.reduceat(block, first), held)
        left, right = [], []
        at, step = np.arange(len(node)), 1
        while len(at := at[at + step < last[at]]):
            to = at + step
            allowed = (size[at] + size[to]) * (100 - percent) // (100 + percent)
            fit = (component[at] != component[to]) & (probes[at] | probes[to]) & (np.abs(size[at] - size[to]) <= allowed)
            fit &= ~several[at] | (block[at] != block[to])
            x, y = at[fit], to[fit]
            near = np.bitwise_count(bits[x] ^ bits[y]).sum(1) <= allowed[fit]
            left.append(node[x[near]])
            right.append(node[y[near]])
            step += 1
        left, right = np.concatenate([*left, node[:0]]), np.concatenate([*right, node[:0]])
        both = np.unique(np.stack([np.minimum(left, right), np.maximum(left, right)]), axis=1)
        return pa.record_batch({"a": both[0], "b": both[1]})

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        signature, part = held[0].to_numpy(), held[1].to_numpy()
        cuts = np.flatnonzero((signature[1:] != signature[:-1]) | (part[1:] != part[:-1])) + 1
        if len(cuts):
            yield pairs(held.slice(0, int(cuts[-1])))
            held = held.slice(int(cuts[-1]))
    if held is not None and len(held):
        yield pairs(held)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """One row per document with its group of near duplicates.

    - ``doc_id``, ``n_shingles``: the document and the size of its shingle set;
    - ``component_id``: the smallest document id reachable over links, itself
      included.

    A document with fewer than ``words`` words has its whole text as its one
    shingle. Null and empty texts have no shingle and no links. Rows that repeat
    an id each get a row. Documents without an id take part as bridges between
    others, and get the smallest id of their group or null.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).alias("text"))
    profile = land(
        texts.mapInArrow(
            lambda batches: _profile(batches, words),
            "doc_id long, n_shingles long, node long, sketch binary, shingle long, times long",
        ),
        "set-profile",
    )
    frequent = (
        profile.where("shingle is not null")
        .groupBy("shingle")
        .agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"), "shingle")
        .limit(FREQUENT_KEPT)
        .select("shingle")
        .toArrow()
        .column(0)
        .to_numpy()
    )
    frequent = spark.sparkContext.broadcast(np.sort(frequent.astype(np.int64).view(np.uint64)))
    documents = profile.where("shingle is null").select("doc_id", "n_shingles", "node")

    buckets = 4 * shuffle_partitions(spark)
    met = land(
        texts.select("text")
        .mapInArrow(
            lambda batches: _signature_blocks(batches, words, percent, buckets, frequent.value),
            "bucket int, signatures binary, nodes binary",
        )
        .repartition(buckets, "bucket")
        .mapInArrow(_meetings, "signature long, node long, probes boolean, centre long, held long"),
        "set-meetings",
    )

    # One text stands for each set that met another.
    chosen = (
        profile.where("shingle is null and node >= 0")
        .join(met.select("node").distinct(), "node", "left_semi")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    )
    chosen = land(chosen, "set-nodes")
    sets = land(
        texts.join(chosen.select("node", "doc_id").hint("merge"), "doc_id")
        .select("node", "text")
        .mapInArrow(lambda batches: _node_sets(batches, words), "node long, shingles binary"),
        "node-sets",
    )

    def verified(pairs: DataFrame) -> DataFrame:
        left, right = sets.toDF("a", "x").hint("merge"), sets.toDF("b", "y").hint("merge")
        return (
            pairs.join(left, "a")
            .join(right, "b")
            .select("a", "b", "x", "y")
            .mapInArrow(lambda batches: _verify(batches, percent), "a long, b long")
        )

    starred = land(
        met.where("node != centre")
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
        .distinct(),
        "star-pairs",
    )
    links = land(verified(starred), "star-links")
    first = components(links, "star-components")

    # Signatures of two sets are settled, and so are those within one component.
    several = met.where("held > 2").drop("centre")
    labelled = several.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = (
        labelled.groupBy("signature")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
        .select("signature")
    )
    spread = (
        labelled.join(apart, "signature")
        .join(chosen.select("node", "size", "sketch"), "node")
        .withColumn("blocks", F.ceil(F.col("held") / BLOCK_NODES).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("part", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
        .select("signature", "part", "node", "component", "size", "probes", "block", "sketch")
    )
    remaining = (
        spread.repartition("signature", "part")
        .sortWithinPartitions("signature", "part")
        .mapInArrow(lambda batches: _separate_pairs(batches, percent), "a long, b long")
        .distinct()
        .join(starred, ["a", "b"], "left_anti")
    )
    more = land(verified(remaining), "further-links")
    groups = components(links.union(more), "components") if more.count() else first

    member = documents.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    member = member.where("node >= 0")
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    empty = documents.where("node < 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    rows = member.join(smallest, "component").select("doc_id", "n_shingles", "component_id").union(empty)
    return rows.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif("component_id", F.lit(NO_ID)).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
