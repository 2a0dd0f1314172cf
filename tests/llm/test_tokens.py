"""Tokenizing operators against the libraries themselves, and exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from driftwise.llm.byte_bpe import ByteBpe
from driftwise.llm.common import shared_folder, tokenizer_file
from driftwise.llm.sentence_pieces import Pieces, decode_pieces, document_pieces, encode_pieces
from driftwise.llm.token_files import document_token_files, pack_ids, read_token_files, unpack_ids, write_token_files

@pytest.fixture(scope="module")
def documents(spark, sf001):
    """The stored documents as rows of (doc_id, text)."""
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


# Made-up texts with unusual spacing, scripts and symbols.
ODD_TEXTS = [
    "",
    " ",
    "  a  b \n\n c\t d ",
    "it's 3.14 — naïve",
    " x  y",
    "日本語 text ☃𐍈",
    "<s> </s> <|endoftext|> x",
    "a" * 3000,
    "▁mark ▁▁",
    "x\r\n y",
    "\x0b\x0c z  ",
]


def test_word_by_word_encoding_equals_that_of_whole_texts(documents):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = ODD_TEXTS + [text for _, text in documents[:300]]
    whole = [row.ids for row in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    with open(path, encoding="utf-8") as file:
        found = ByteBpe(file.read()).encode(texts)
    assert [np.frombuffer(row, "<u4").tolist() for row in found] == whole


def test_token_files_hold_every_document_in_order(spark, sf001, documents):
    tokenizer, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    rows = {r.doc_id: tuple(r)[1:] for r in document_token_files(spark, sf001).collect()}
    assert len(rows) == len(documents)
    for doc_id, text in sorted(documents):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert rows[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_of_odd_rows(spark):
    rows = [(5, "b"), (None, "a"), (2, None), (5, "c"), (-1, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, offset int")
    path = shared_folder(spark, "odd-token-files")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    found = sorted(((r.start, r.doc_id, len(r.ids) // 4) for r in read_token_files(spark, path).collect()))
    assert [x[0] for x in found] == [0, 2, 3, 4, 6]
    assert [x[1:] for x in found] == [(None, 2), (-1, 1), (2, 1), (5, 2), (5, 2)]


@pytest.mark.parametrize("most", [1, 200, 300, 70_000, 2**32 - 1])
def test_packed_ids_return(most):
    ids = np.random.default_rng(most).integers(0, most, 90_001, dtype=np.uint32, endpoint=True)
    ranked, control, data = pack_ids(ids)
    assert np.array_equal(unpack_ids(ranked, control, data, len(ids)), ids)
    assert len(control) == 22_501
    assert len(unpack_ids(*pack_ids(ids[:0]), 0)) == 0


def test_pieces_equal_those_of_the_library(documents):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        pieces = Pieces(file.read())
    texts = ODD_TEXTS + [text for _, text in documents]
    found = [np.frombuffer(row, np.int32).tolist() for row in pieces.encode(texts)]
    assert found == library.encode(texts)
    assert [pieces.decode(ids) for ids in found] == library.decode(found)


def test_unigram_pieces_equal_those_of_the_library():
    """A small unigram vocabulary made up for the test."""
    model = model_format.ModelProto()
    model.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    rng = np.random.default_rng(1)
    for piece, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        model.pieces.add(piece=piece, score=0, type=kind)
    made = {"▁", *"abcd"} | {"▁" * int(rng.integers(2)) + "".join(rng.choice(list("abcd"), rng.integers(1, 5))) for _ in range(150)}
    for piece in sorted(made):
        model.pieces.add(piece=piece, score=-float(rng.uniform(1, 9)) * len(piece) ** 0.5, type=1)
    content = model.SerializeToString()
    texts = ["".join(rng.choice(list("abcd  x"), 60)) for _ in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    found = [np.frombuffer(row, np.int32).tolist() for row in Pieces(content).encode(texts)]
    assert found == library.encode(texts)


def test_pieces_give_the_texts_back(spark, sf001, documents):
    rows = {r.doc_id: r.decoded for r in document_pieces(spark, sf001).collect()}
    assert rows == dict(documents)


def test_pieces_of_odd_rows(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(None, None, "k"), (1, "", None), (1, "a", "k")], "doc_id long, text string, token_ids string")
    found = decode_pieces(encode_pieces(docs, model), model)
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted((len(r.token_ids), r.decoded) for r in found.collect()) == [(0, ""), (0, ""), (1, "a")]
    assert encode_pieces(docs.limit(0), model).count() == 0
