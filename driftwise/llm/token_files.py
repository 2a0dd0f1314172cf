"""Token ids on disk: frequency-ranked ids in byte-aligned variable-length coding.

A file set is a folder of Parquet files whose rows are blocks of consecutive
documents, in ascending order of document id. Parquet carries the blocks, so
files are committed, listed and read on any store that Spark reads. A block has

- ``part``, ``offset``: its partition and the ids before it in that partition;
- ``doc_ids``, ``lengths``: its documents and their numbers of ids;
- ``ranked``: the block's distinct ids (unsigned 32-bit), most frequent first;
- ``control``: two bits per id, the number of bytes of its rank less one, four
  ids to a control byte, lowest bits first;
- ``data``: the ranks, little-endian, one to four bytes each.

Control bytes lie apart from the data, so a reader finds where each rank starts
with table lookups and sums, without a branch for each id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.byte_bpe import loaded
from driftwise.llm.common import read_table, shared_folder, tokenizer_file

END_ID = 0
BLOCK_IDS = 2_000_000
BATCH_CHARACTERS = 1_000_000
#: Smaller ids are ranked by a table over all of them, others by sorting.
_TABLE_IDS = 1 << 22
_BLOCK = (
    "part int, offset long, doc_ids array<long>, lengths array<long>, ranked binary, control binary, data binary"
)
#: The byte lengths of the four ids of each control byte.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranked, control, data) of unsigned 32-bit ids."""
    if ids.max(initial=0) < _TABLE_IDS:
        times, place = np.bincount(ids), ids
        distinct = np.flatnonzero(times)
        times = times[distinct]
    else:
        distinct, place, times = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank = np.empty(int(place.max(initial=0)) + 1, "<u4")
    rank[distinct[order] if place is ids else order] = np.arange(len(order))
    ranks = rank[place]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.r_[extra, np.zeros(-len(extra) % 4, np.uint8)].reshape(-1, 4)
    control = (fours << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids of a block."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    data = np.frombuffer(data, np.uint8)
    ranks = np.zeros(count, np.uint32)
    for k in range(int(lengths.max(initial=0))):
        has = np.flatnonzero(lengths > k)
        ranks[has] |= data[starts[has] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[ranks]


def _blocks(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, offset, ids, docs, lengths, held = loaded(vocabulary), 0, [], [], [], 0
    end = np.array([end_id], "<u4").tobytes()
    part = None

    def block() -> pa.RecordBatch:
        ranked, control, data = pack_ids(np.frombuffer(b"".join(ids), "<u4"))
        return pa.record_batch(
            {
                "part": pa.array([part], pa.int32()),
                "offset": pa.array([offset], pa.int64()),
                "doc_ids": pa.array([docs], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "ranked": pa.array([ranked], pa.binary()),
                "control": pa.array([control], pa.binary()),
                "data": pa.array([data], pa.binary()),
            }
        )

    for batch in batches:
        part = batch.column(0)[0].as_py() if len(batch) else part
        doc_ids, texts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        first, size = 0, 0
        for last, text in enumerate(texts, 1):
            size += len(text)
            if size < BATCH_CHARACTERS and last < len(texts):
                continue
            for doc, row in zip(doc_ids[first:last], encoder.encode(texts[first:last])):
                ids.append(row + end)
                docs.append(doc)
                lengths.append(len(ids[-1]) // 4)
                held += lengths[-1]
                if held >= BLOCK_IDS:
                    yield block()
                    offset, ids, docs, lengths, held = offset + held, [], [], [], 0
            first, size = last, 0
    if docs:
        yield block()


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Encode every text, add ``end_id`` to each and write the ids in ascending order of document id.

    ``vocabulary`` is the path of a tokenizer's JSON file. A null text counts
    as empty and gives ``end_id`` alone. A missing id comes first; documents
    that share an id lie side by side.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    ordered.mapInArrow(lambda batches: _blocks(batches, content.value, end_id), _BLOCK).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, ranked, control, data in zip(*(c.to_pylist() for c in batch.columns)):
            ids = unpack_ids(ranked, control, data, sum(lengths))
            ends = np.cumsum(lengths)
            for k in range(0, len(doc_ids), 500):
                own = slice(k, k + 500)
                begins = ends[own] - np.array(lengths[own])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids[own], pa.int64()),
                        "start": pa.array(start + begins, pa.int64()),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends[own])], pa.binary()),
                    }
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document: ``start`` ids lie before it, ``ids`` are its own as bytes."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before, starts = 0, []
    for part, n in sorted(map(tuple, sizes.groupBy("part").sum("n").collect())):  # one row per file partition
        starts.append((part, before))
        before += n
    starts = spark.createDataFrame(starts, "part int, before long")
    return (
        blocks.join(F.broadcast(starts), "part")
        .select((F.col("before") + F.col("offset")).alias("start"), "doc_ids", "lengths", "ranked", "control", "data")
        .mapInArrow(_documents, "doc_id long, start long, ids binary")
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` and describe each document's ids as read back."""
    path = shared_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
