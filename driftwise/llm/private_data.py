"""Personal data in texts, and the terms that give it away.

Mail addresses, network addresses, card and phone numbers are found by their
form. Each distinct one is a protected entity. Words near its mentions may reveal
it as well, such as the name of an address's owner. How much they tell is
estimated from the corpus: a word leaves -log2(p) bits of an entity's information
content open, p being the share of the word's occurrences that lie near the
entity. Words that leave too little open are removed or generalised wherever
they occur.

Words that only accompany an entity in copies of one passage are no evidence;
contexts with the same sampled word count as such copies.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.bytetext import mix, text_bytes
from driftwise.llm.common import land, read_table
from driftwise.llm.key_filter import key_filter, maybe_in
from driftwise.llm.terms import LOWER, chunks, span_hashes, word_spans

KINDS = ["email", "ip", "card", "phone", "removed", "generalised"]
BASE_KINDS = 4

# The part of a mail address from its @ on; the part before it is sought backwards.
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
NETWORK = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

NEAR_WORDS = 10
NEAR_LETTERS = 300
SALTS = 16

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all mail and network addresses, card and phone numbers, in order of place."""
    found = []
    free = 0
    for m in MAIL_HOST.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            free = m.end()
    for m in NETWORK.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _entity(text: str, span: tuple[int, int, int]) -> str:
    """An identifier without differences in spelling."""
    start, kind, end = span
    value = text[start:end]
    return f"{KINDS[kind]}:{value.lower() if kind == 0 else value if kind == 1 else re.sub('[^0-9]', '', value)}"


class _Covered:
    """Tells whether a word touches one of a text's sorted spans."""

    def __init__(self, spans: list[tuple[int, int, int]]) -> None:
        self.spans = spans
        self.reach = list(accumulate((end for _, _, end in spans), max, initial=0))

    def __call__(self, start: int, end: int) -> bool:
        return self.reach[bisect_left(self.spans, (end,))] > start


def _context(text: str, covered: _Covered, span: tuple[int, int, int]) -> list[str]:
    """Up to ten whole words on either side of a mention, without those of other mentions."""
    start, _, end = span
    low, high = max(0, start - NEAR_LETTERS), min(len(text), end + NEAR_LETTERS)
    before = [m for m in WORD.finditer(text, low, start) if m.start() > low or low == 0]
    after = (m for m in WORD.finditer(text, end, high) if m.end() < high or high == len(text))
    near = before[-NEAR_WORDS:] + list(islice(after, NEAR_WORDS))
    return [m[0] for m in near if not covered(m.start(), m.end())]


def _word_keys(words: list[str]) -> np.ndarray:
    spelled = [w.encode() for w in words]
    ends = np.cumsum([0, *map(len, spelled)])
    return span_hashes(LOWER[np.frombuffer(b"".join(spelled), np.uint8)], ends[:-1], ends[1:])


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(entity, term, context) for every word near a mention; the context is the least hash of the other words."""
    for batch in batches:
        entities, terms, contexts = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for value in batch.column(0):
            text = value.as_py() or ""
            spans = identifiers(text)
            covered = _Covered(spans)
            for span in spans:
                keys = np.unique(_word_keys(_context(text, covered, span)))
                if len(keys) < 2:
                    continue
                order = mix(keys)
                least, second = np.partition(order, 1)[:2]
                entities += [_entity(text, span)] * len(keys)
                terms.append(keys)
                contexts.append(np.where(order == least, second, least))
        yield pa.record_batch(
            {
                "entity": pa.array(entities, pa.string()),
                "term": pa.array(np.concatenate(terms).view(np.int64)),
                "context": pa.array(np.concatenate(contexts).view(np.int64)),
            }
        )


def _places(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, first and last code point (end exclusive) and key of all words that may be in a key filter's table."""
    data, bounds = text_bytes(texts)
    points = np.zeros(len(bounds), np.int64)
    seen = 0
    for a, b in chunks(data, bounds, ~_IN_WORD):
        part = data[a:b]
        first, last = np.searchsorted(bounds, (a, b))
        starts, ends = word_spans(part, np.clip(bounds[max(first - 1, 0) : last + 1] - a, 0, b - a), ~_IN_WORD)
        keys = span_hashes(LOWER[part], starts, ends)
        hit = np.flatnonzero(maybe_in(table, keys))
        count = np.r_[0, np.cumsum((part & 0xC0) != 0x80)] + seen
        points[first:last] = count[bounds[first:last] - a]
        seen = int(count[-1])
        text = np.searchsorted(bounds, starts[hit] + a, "right") - 1
        yield text, count[starts[hit]] - points[text], count[ends[hit]] - points[text], keys[hit]


def _count_terms(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, _, keys in _places(batch.column(0), table):
            term, n = np.unique(keys, return_counts=True)
            yield pa.record_batch({"term": pa.array(term.view(np.int64)), "n": pa.array(n.astype(np.int64))})


def revealing_terms(
    docs: DataFrame, text_col: str = "text", contexts: int = 3, remove_bits: float = 1.0, generalise_bits: float = 2.0
) -> DataFrame:
    """(term, kind): hashes of the words that leave too little of some entity's information open.

    Words that leave at most ``remove_bits`` open are removed, others that leave
    at most ``generalise_bits`` are generalised. An entity and a word must meet
    in at least ``contexts`` different contexts, weighed by how often each occurs.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    met = texts.mapInArrow(_mentions, "entity string, term long, context long").groupBy("entity", "term", "context").count()
    n = F.col("count").cast("double")
    pairs = met.groupBy("entity", "term").agg(F.sum(n).alias("near"), (F.sum(n) * F.sum(n) / F.sum(n * n)).alias("contexts"))
    known = land(pairs.where(F.col("contexts") >= contexts - 1e-9).groupBy("term").agg(F.max("near").alias("near")), "terms-near-entities")
    table = spark.sparkContext.broadcast(key_filter(known, "term"))
    totals = texts.mapInArrow(lambda batches: _count_terms(batches, table.value), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    left_open = -F.log2(F.least(F.col("near") / F.col("n"), F.lit(1.0)))
    return (
        known.join(totals, "term")
        .where(left_open <= generalise_bits)
        .select("term", F.when(left_open <= remove_bits, 4).otherwise(5).alias("kind"))
    )


def _spans(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(2)
        base = [identifiers(value.as_py() or "") for value in texts]
        covered = [_Covered(spans) for spans in base]
        terms: list[list[tuple[int, int, int]]] = [[] for _ in base]
        for places in _places(texts, table):
            for text, start, end, key in zip(*(x.tolist() for x in (*places[:3], places[3].view(np.int64)))):
                if not covered[text](start, end):
                    terms[text].append((start, end, key))
        yield pa.record_batch(
            [
                batch.column(0),
                batch.column(1),
                pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in spans] for spans in base], _SPANS),
                pa.array([[{"start": a, "end": b, "term": t} for a, b, t in found] for found in terms], _TERMS),
            ],
            ["id", "copy", "base", "terms"],
        )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
_TERMS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("term", pa.int64())]))
SPANS = "array<struct<start: long, kind: int, end: long>>"


def private_spans(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, copy, spans): one row per row of ``docs``, with all identifiers and revealing ``terms`` of its whole text.

    A span has its first code point, its kind (an index of ``KINDS``) and its end
    (exclusive); spans are sorted. ``copy`` is a hash of the text. Null texts have none.
    """
    spark = docs.sparkSession
    terms = land(terms, "revealing-terms")
    table = spark.sparkContext.broadcast(key_filter(terms, "term"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(
        lambda batches: _spans(batches, table.value),
        f"id long, copy long, base {SPANS}, terms array<struct<start: long, end: long, term: long>>",
    )
    found = land(found.withColumn("row", F.monotonically_increasing_id()), "private-spans")
    # A term can occur in very many documents, so its matches are spread over several tasks.
    hits = found.select("row", F.explode("terms").alias("hit")).select("row", "hit.*", F.pmod("row", F.lit(SALTS)).alias("salt"))
    spread = terms.select("term", "kind", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    real = hits.join(spread, ["term", "salt"]).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("real"))
    return found.join(real, "row", "left").select(
        "id", "copy", F.array_sort(F.concat("base", F.coalesce("real", F.array().cast(SPANS)))).alias("spans")
    )


def _rewritten(text: pd.Series, spans: pd.Series) -> pd.Series:
    def rewrite(text: str | None, spans: list[dict] | None) -> str | None:
        if text is None or spans is None:
            return text
        parts, at = [], 0
        for span in spans:
            if span["start"] >= at:
                word = text[span["start"] : span["end"]]
                shown = "" if span["kind"] == 4 else ("[number]" if word.isdigit() else "[word]") if span["kind"] == 5 else f"[{KINDS[span['kind']]}]"
                parts += [text[at : span["start"]], shown]
            at = max(at, span["end"])
        return "".join([*parts, text[at:]])

    return pd.Series([rewrite(*pair) for pair in zip(text, spans)], dtype=object)


def without_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **thresholds: float) -> DataFrame:
    """``docs`` with its texts sanitised; all other columns stay.

    Identifiers become their kind in brackets, revealing words go or become
    ``[word]`` or ``[number]``. Null texts stay null.
    """
    spans = private_spans(docs, revealing_terms(docs, text_col, **thresholds), id_col, text_col)
    once = spans.where(F.size("spans") > 0).groupBy("id", "copy").agg(F.first("spans")).toDF("_found_id", "_found_copy", "_found_spans")
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_found_id")) & (F.xxhash64(text_col) == F.col("_found_copy"))
    rewritten = F.pandas_udf(_rewritten, "string")(F.col(text_col), F.col("_found_spans"))
    return docs.join(once, same, "left").withColumn(text_col, rewritten).select(*docs.columns)


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    spans = private_spans(docs, revealing_terms(docs))
    base = F.filter("spans", lambda s: s["kind"] < BASE_KINDS)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(BASE_KINDS)]
    return spans.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
