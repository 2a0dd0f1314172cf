"""Exact removal of long repeated byte strings, by suffix sorting spread over the cluster.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else in the corpus. Sorting every suffix of the corpus would need many
times its size, so suffixes are first dealt out by content:

1. Each string of ``length`` bytes has an anchor, its shorter substring with
   the least hash. Equal strings have equal anchors at equal offsets. Anchors
   that occur once rule out the strings around them.
2. Around the other anchors, the text is sent to the task of the anchor. Equal
   pieces within a map task are settled there, and one of them goes on.
3. Each task sorts the suffixes of its pieces deep-shallow: multikey sorting by
   eight-byte keys to a shallow depth, then blind tries for the groups that
   still agree. A trie compares each suffix with the group's first one and
   branches at the key where they part.

Whole texts that are equal are one text from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.bytetext import BASE, BASE_INVERSE, BYTE_VALUE, mix, powers, text_bytes, text_chunks
from driftwise.llm.common import land, read_table, shuffle_partitions

LENGTH = 200
#: Bytes sorted by multikey sorting before blind tries take over.
SHALLOW = 32
PLACE_BITS = np.uint64(28)
FLUSH_ANCHORS = 1_000_000
FLUSH_BYTES = 48 << 20


def _anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, hash, first, count): each anchor and the strings that it stands for, by their starts."""
    gram = length * 2 // 5
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none.astype(np.uint64), none, none
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers(BASE, len(data)), out=total[1:])
    hashes = mix((total[gram:] - total[:-gram]) * powers(BASE_INVERSE, len(data))[: len(data) - gram + 1])
    least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - gram + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= bounds[1:][text])
    if not len(starts):
        return none, none.astype(np.uint64), none, none
    place = (least[starts] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    text = text[starts[first]]
    return text, hashes[place[first]], starts[first] - bounds[text], np.diff(np.r_[first, len(place)])


def _packed(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with each column's values as bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    ends = [*cuts[1:].tolist(), len(bucket)]
    rows = {"bucket": pa.array(bucket[cuts].astype(np.int32))}
    for name, values in columns.items():
        values = values[order]
        rows[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts.tolist(), ends)], pa.binary())
    return pa.record_batch(rows)


def _anchor_blocks(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    found, seen, held = [], set(), 0

    def flush() -> pa.RecordBatch:
        key, anchor, first, count = (np.concatenate(x) for x in zip(*found))
        bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
        halves = first.astype("<u4").view("<u2")
        return _packed(bucket, anchor=anchor, key=key, low=halves[::2], high=halves[1::2], count=count.astype(np.uint8))

    for batch in batches:
        keys = batch.column(0).to_numpy()
        data, bounds = text_bytes(batch.column(1))
        for a, b in text_chunks(bounds):
            part = bounds[a : b + 1]
            text, anchor, first, count = _anchors(data[part[0] : part[-1]], part - part[0], length)
            fresh = np.zeros(b - a, bool)
            for i, k in enumerate(keys[a:b].tolist()):
                fresh[i] = k not in seen
                seen.add(k)
            keep = fresh[text]
            if keep.any():
                found.append((keys[a:b][text[keep]], anchor[keep], first[keep], count[keep]))
                held += int(keep.sum())
            if held >= FLUSH_ANCHORS:
                yield flush()
                found, seen, held = [], set(), 0
    if found:
        yield flush()


def _unpack(batches: Iterator[pa.RecordBatch], kinds: tuple) -> list[np.ndarray]:
    columns = [[] for _ in kinds]
    for batch in batches:
        for column, kind, values in zip(columns, kinds, batch.columns[1:]):
            column += [np.frombuffer(x, kind) for x in values.to_pylist()]
    return [np.concatenate([*column, np.zeros(0, kind)]) for column, kind in zip(columns, kinds)]


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, first, count) of the anchors that occur at several places."""
    anchor, key, low, high, count = _unpack(batches, (np.uint64, np.int64, np.uint16, np.uint16, np.uint8))
    first, count = low + (high.astype(np.int32) << 16), count.astype(np.int32)
    order = np.lexsort((first, key, anchor))
    anchor, key, first, count = anchor[order], key[order], first[order], count[order]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1]) | (first[1:] != first[:-1])][: len(anchor)]
    anchor, key, first, count = anchor[new], key[new], first[new], count[new]
    same = anchor[1:] == anchor[:-1]
    several = np.flatnonzero(np.r_[False, same] | np.r_[same, False]) if len(anchor) else np.zeros(0, np.int64)
    for k in range(0, len(several), 100_000):
        at = several[k : k + 100_000]
        yield pa.record_batch({"key": key[at], "anchor": anchor[at].view(np.int64), "first": first[at], "count": count[at]})


def _pieces(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Text around repeated anchors, by the anchor's bucket; equal pieces of a flush are settled here.

    Rows without text hold pieces that are already known to be repeated.
    """
    pieces: dict[bytes, list] = {}
    settled: list[tuple] = []
    seen, held = set(), 0

    def flush() -> Iterator[pa.RecordBatch]:
        rows = list(pieces.values())
        bucket = np.array([(r[0] >> 32) % buckets for r in rows])
        order = np.argsort(bucket, kind="stable")
        texts = list(pieces)
        for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            yield pa.record_batch(
                {
                    "bucket": pa.array([int(bucket[at[0]])], pa.int32()),
                    "key": pa.array([np.array([rows[i][1] for i in at], np.int64).tobytes()]),
                    "first": pa.array([np.array([rows[i][2] for i in at], np.int32).tobytes()]),
                    "count": pa.array([np.array([rows[i][3] for i in at], np.int32).tobytes()]),
                    "text": pa.array([b"".join(texts[i] for i in at)], pa.binary()),
                }
            )
        if settled:
            key, first, count = (np.array(x) for x in zip(*settled))
            rows = _packed(key.view(np.uint64) % np.uint64(buckets), key=key, first=first.astype(np.int32), count=count.astype(np.int32))
            yield pa.record_batch([*rows.columns, pa.nulls(len(rows), pa.binary())], [*rows.schema.names, "text"])

    for batch in batches:
        for key, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            if key in seen:
                continue
            seen.add(key)
            text = text.as_py().encode()
            for place in places:
                anchor, first, count = place["anchor"] % 2**64, place["first"], place["count"]
                piece = text[first : first + count + length - 1]
                other = pieces.get(piece)
                if other is None:
                    pieces[piece] = [anchor, key, first, count, False]
                    held += len(piece)
                    continue
                if not other[4]:
                    other[4] = True
                    settled.append(tuple(other[1:4]))
                settled.append((key, first, count))
            if held + 24 * len(settled) >= FLUSH_BYTES:
                yield from flush()
                pieces, settled, seen, held = {}, [], set(), 0
    if pieces:
        yield from flush()


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int, shallow: int = SHALLOW) -> np.ndarray:
    """For each start, whether its next ``length`` bytes also follow another of the starts.

    ``data`` must go on for eight bytes after the last string.
    """
    keys = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    offsets = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    repeated = np.zeros(len(starts), bool)
    at, group, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0

    def several(at: np.ndarray, group: np.ndarray, *more: np.ndarray) -> list[np.ndarray]:
        """Number the groups, which lie together, and leave out those of one suffix."""
        if not len(at):
            return [at, group, *more]
        new = np.r_[True, group[1:] != group[:-1]]
        number = np.cumsum(new) - 1
        keep = np.bincount(number)[number] > 1
        return [at[keep], number[keep], *(x[keep] for x in more)]

    while depth < len(offsets) and offsets[depth] < shallow and len(at):
        key = keys[starts[at] + offsets[depth]].astype(np.uint64)
        order = np.lexsort((key, group)) if depth else np.argsort(key, kind="stable")
        at, group, key = at[order], group[order], key[order]
        group = np.cumsum(np.r_[False, (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
        at, group = several(at, group)
        depth += 1

    level = np.full(len(at), depth)
    while len(at):
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        size = np.diff(np.r_[first, len(at)])
        head = np.repeat(at[first], size)
        parted, branch = np.full(len(at), len(offsets)), np.zeros(len(at), np.uint64)
        going = np.arange(len(at))
        for d in range(int(level.min()), len(offsets)):
            key = keys[starts[at[going]] + offsets[d]].astype(np.uint64)
            differs = key != keys[starts[head[going]] + offsets[d]]
            parted[going[differs]], branch[going[differs]] = d, key[differs]
            going = going[~differs]
        whole = parted == len(offsets)
        alike = np.add.reduceat(whole.astype(np.int64), first)
        repeated[at[whole & (np.repeat(alike, size) > 1)]] = True
        rest = np.flatnonzero(~whole)
        order = rest[np.lexsort((branch[rest], parted[rest], group[rest]))]
        at, group, parted, branch = at[order], group[order], parted[order], branch[order]
        if len(at):
            group = np.cumsum(
                np.r_[False, (group[1:] != group[:-1]) | (parted[1:] != parted[:-1]) | (branch[1:] != branch[:-1])]
            )
        at, group, parted = several(at, group, parted)
        level = parted + 1
    return repeated


def _repeated_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(key, begin, end) of runs of repeated strings."""
    held = []
    for batch in batches:
        for _, key, first, count, text in zip(*(c.to_pylist() for c in batch.columns)):
            key, first, count = np.frombuffer(key, np.int64), np.frombuffer(first, np.int32), np.frombuffer(count, np.int32)
            if text is None:
                yield pa.record_batch({"key": key, "begin": first, "end": first + count + np.int32(length - 1)})
            else:
                held.append((key, first, count, np.frombuffer(text, np.uint8)))
    if not held:
        return
    key, first, count, data = (np.concatenate(x) for x in zip(*held))
    begins = np.r_[0, np.cumsum(count.astype(np.int64) + length - 1)][:-1]
    order = np.lexsort((first, key))
    one = order[np.r_[True, (key[order][1:] != key[order][:-1]) | (first[order][1:] != first[order][:-1])]]
    piece = np.repeat(one, count[one])
    within = np.arange(len(piece)) - np.repeat(np.cumsum(count[one]) - count[one], count[one])
    repeated = np.flatnonzero(equal_strings(np.r_[data, np.zeros(8, np.uint8)], begins[piece] + within, length))
    if not len(repeated):
        return
    piece, within = piece[repeated], within[repeated]
    new = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (within[1:] != within[:-1] + 1)])
    last = np.r_[new[1:], len(piece)] - 1
    begin = first[piece[new]] + within[new]
    yield pa.record_batch(
        {"key": key[piece[new]], "begin": begin.astype(np.int32), "end": (begin + within[last] - within[new] + length).astype(np.int32)}
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
            text, merged = text.as_py().encode(), []
            for begin, end in sorted((x["begin"], min(x["end"], len(text))) for x in found or ()):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([begin, end])
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"begin": a, "end": b} for a, b in merged])
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(spans, kind), "kept": pa.array(kept, pa.binary())})


def remove_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """One row per document: ``doc_id``, the removed ``spans`` (byte positions) and the ``kept`` bytes.

    A null text counts as empty. Texts shorter than ``length`` bytes stay
    whole. Every occurrence of a repeated string goes, the first one too; what
    counts is the input, not what is left. Ids may be missing or repeated.
    ``kept`` is binary, as a cut can fall within a character.
    """
    spark = docs.sparkSession
    buckets = 4 * shuffle_partitions(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    long = texts.where(F.octet_length("text") >= length)

    anchors = (
        long.select("key", "text")
        .mapInArrow(
            lambda batches: _anchor_blocks(batches, length, buckets),
            "bucket int, anchor binary, key binary, low binary, high binary, count binary",
        )
        .repartition(buckets, "bucket")
        .mapInArrow(_repeated_anchors, "key long, anchor long, first int, count int")
        .groupBy("key")
        .agg(F.collect_list(F.struct("anchor", "first", "count")).alias("places"))
    )
    spans = (
        long.join(anchors, "key")
        .select("key", "text", "places")
        .mapInArrow(
            lambda batches: _pieces(batches, length, buckets),
            "bucket int, key binary, first binary, count binary, text binary",
        )
        .repartition(buckets, "bucket")
        .mapInArrow(lambda batches: _repeated_spans(batches, length), "key long, begin int, end int")
    )
    copies = long.groupBy("key").count().where("count > 1").select("key", F.lit(0).alias("begin"), F.lit(2**31 - 1).alias("end"))
    spans = spans.union(copies).groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("found"))
    return (
        texts.join(land(spans, "repeated-spans"), "key", "left")
        .select("doc_id", "text", "found")
        .mapInArrow(_cut, f"doc_id {docs.schema[id_col].dataType.simpleString()}, spans array<struct<begin:int,end:int>>, kept binary")
    )


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings of 200 bytes take from each document of ``documents``."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return remove_repeated_strings(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
