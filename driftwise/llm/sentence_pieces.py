"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

A text is cut into words, each led by its marked spaces. The distinct words of
a batch are sorted, which lays them out as a trie in depth-first order. The
forward pass keeps one state per character of the current path, so a word
starts from the states of the prefix that it shares with the word before.

Unigram models keep the best score of each prefix. Byte-pair models keep the
last piece of each prefix's encoding: a piece may follow another only if merging
the two leaves them as they are, and exactly one piece fits each prefix. Both
give the ids that the ``sentencepiece`` library gives.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from driftwise.llm.common import read_table, tokenizer_file

MARK = "▁"
REMEMBERED = 300_000
BATCH_CHARACTERS = 2_000_000
_UNKNOWN_PENALTY = 10
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6


class Pieces:
    """A SentencePiece model's vocabulary, read from the content of its file."""

    def __init__(self, content: bytes) -> None:
        model = model_format.ModelProto()
        model.ParseFromString(content)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.merges = model.trainer_spec.model_type == model_format.TrainerSpec.BPE
        if not self.merges and model.trainer_spec.model_type != model_format.TrainerSpec.UNIGRAM:
            raise ValueError("only unigram and byte-pair models are supported")
        self.prefixed = model.normalizer_spec.add_dummy_prefix
        self.pieces, self.bytes, self.surface, self.unknown = {}, {}, [], 0
        for i, p in enumerate(model.pieces):
            self.surface.append(p.piece.replace(MARK, " ").encode() if p.type in (_NORMAL, _USER) else b"")
            if p.type == _BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
                self.surface[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == _UNKNOWN:
                self.unknown = i
                self.surface[i] = " ⁇ ".encode()
            elif p.type == _USER or MARK in p.piece.lstrip(MARK):
                raise ValueError(f"pieces that span words aren't supported: {p.piece!r}")
            elif p.type == _NORMAL:
                self.pieces[p.piece] = (i, p.score)
        sizes: dict[str, set[int]] = {}
        for piece in self.pieces:
            sizes.setdefault(piece[-3:], set()).add(len(piece))
        self.sizes = {end: (*sorted(found - {1, 2}, reverse=True), 2, 1) for end, found in sizes.items()}
        self.lowest = min((score for _, score in self.pieces.values()), default=0.0) - _UNKNOWN_PENALTY
        alone = "" if any("\n" in p for p in self.pieces) else "\n"
        self.words = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+")
        self.known: dict[str, bytes] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def _follows(self, last: str, piece: str) -> bool:
        """Whether byte-pair merging of ``last`` and ``piece`` ends with just these two."""
        if (fit := self.fits.get((last, piece))) is None:
            parts = list(last + piece)
            while len(parts) > 1:
                scores = [self.pieces.get(a + b, (0, -np.inf))[1] for a, b in zip(parts, parts[1:])]
                if (best := max(scores)) == -np.inf:
                    break
                at = scores.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            fit = self.fits[last, piece] = parts == ([last, piece] if last else [piece])
        return fit

    def _merged(self, word: str, begin: int, lasts: list[str]) -> None:
        """Extend ``lasts``, the last piece of each prefix's encoding, to all of ``word``."""
        pieces, sizes, fits = self.pieces, self.sizes, self.fits
        for end in range(begin, len(word) + 1):
            for size in sizes.get(word[end - 3 : end], (2, 1)) if end > 2 else (2, 1)[2 - end :]:
                piece = word[end - size : end]
                if (piece in pieces and size <= end) or size == 1:
                    last = lasts[end - size]
                    fit = fits.get((last, piece))
                    if fit or (fit is None and self._follows(last, piece)):
                        lasts.append(piece)
                        break

    def _scored(self, word: str, begin: int, lasts: list[str], scores: list[float]) -> None:
        """Extend ``scores``, the best score of each prefix, and the last pieces that reach them."""
        for end in range(begin, len(word) + 1):
            best, last = None, ""
            for size in self.sizes.get(word[end - 3 : end], (2, 1)) if end > 2 else (2, 1)[2 - end :]:
                piece = word[end - size : end]
                found = self.pieces.get(piece)
                if (found and size <= end) or size == 1:
                    score = scores[end - size] + (found[1] if found else self.lowest)
                    if best is None or score > best:
                        best, last = score, piece
            lasts.append(last)
            scores.append(best)

    def _ids(self, lasts: list[str]) -> bytes:
        found, end, pieces = [], len(lasts) - 1, self.pieces
        while end:
            piece = lasts[end]
            if piece in pieces:
                found.append(pieces[piece][0])
            elif self.bytes:
                found += [self.bytes[b] for b in reversed(piece.encode())]
            elif not found or found[-1] != self.unknown:
                found.append(self.unknown)
            end -= len(piece)
        found.reverse()
        return array("i", found).tobytes()

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of marked words, visited in the depth-first order of their trie."""
        lasts, scores, before, out = [""], [0.0], "", {}
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del lasts[shared + 1 :]
            if self.merges:
                self._merged(word, shared + 1, lasts)
            else:
                del scores[shared + 1 :]
                self._scored(word, shared + 1, lasts, scores)
            out[word], before = self._ids(lasts), word
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.fits) > REMEMBERED:
            self.fits.clear()
        cut = [self.words.findall(self.processor.normalize(text)) for text in texts]
        known = self.known
        known.update(self.encode_words({word for words in cut for word in words if word not in known}))
        return [b"".join([known[word] for word in words]) for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; what a model's normalisation changed stays changed."""
        surface = self.surface
        text = b"".join([surface[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text.startswith(" ") else text


@functools.lru_cache(1)
def _loaded(content: bytes) -> Pieces:
    """The vocabulary with the words that earlier tasks of this process met."""
    return Pieces(content)


def _encoded(batches: Iterator[pa.RecordBatch], content: bytes, decoded: bool) -> Iterator[pa.RecordBatch]:
    pieces = _loaded(content)
    for batch in batches:
        *others, texts = batch.columns
        texts = texts.to_pylist()
        first, size = 0, 0
        for last, text in enumerate(texts, 1):
            size += len(text or "")
            if size < BATCH_CHARACTERS and last < len(texts):
                continue
            rows = pieces.encode([text or "" for text in texts[first:last]])
            ends = np.cumsum([0, *(len(row) // 4 for row in rows)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            columns, names = [*(c.slice(first, last - first) for c in others), ids], [*batch.schema.names[:-1], "token_ids"]
            if decoded:
                columns.append(pa.array([pieces.decode(np.frombuffer(row, np.int32).tolist()) for row in rows], pa.string()))
                names.append("decoded")
            yield pa.record_batch(columns, names)
            first, size = last, 0


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, the SentencePiece ids of its text.

    ``model`` is the path of a model file. Null and empty texts have no ids. An
    existing column ``token_ids`` is replaced; all others pass through. With
    ``decoded``, the column ``decoded`` has the text that the ids give back.
    """
    with open(model, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.drop("token_ids", *["decoded"] * decoded)
    schema = StructType([*kept.schema.fields, StructField("token_ids", ArrayType(IntegerType()))])
    if decoded:
        schema = schema.add("decoded", StringType())
    return kept.withColumn("_text_to_encode", F.col(text_col)).mapInArrow(
        lambda batches: _encoded(batches, content.value, decoded), schema
    )


def _decoded(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    pieces = _loaded(content)
    for batch in batches:
        for k in range(0, len(batch), 200):
            part = batch.slice(k, 200)
            texts = [pieces.decode(ids or ()) for ids in part.columns[-1].to_pylist()]
            yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], [*part.schema.names[:-1], "decoded"])


def decode_pieces(encoded: DataFrame, model: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ids; missing ids give an empty text."""
    with open(model, "rb") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())
    kept = encoded.drop("decoded")
    schema = StructType([*kept.schema.fields, StructField("decoded", StringType())])
    return kept.withColumn("_ids_to_decode", F.col(ids_col)).mapInArrow(
        lambda batches: _decoded(batches, content.value), schema
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of every document of ``documents``, and the text that they give back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("text").alias("_text"))
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), "_text", decoded=True)
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")
