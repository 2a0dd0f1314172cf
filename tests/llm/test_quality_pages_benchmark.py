"""Quality scores, page texts, benchmark passages, token totals and the corpus pipeline."""

from __future__ import annotations

import html
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from driftwise.llm.bytetext import text_bytes, word_hashes
from driftwise.llm.common import shared_folder, tokenizer_file
from driftwise.llm.decontamination import Benchmark, benchmark_passages, closest, contaminated_documents
from driftwise.llm.html_text import _extracted, extract_text, main_text, page_lines, page_texts, shared_lines
from driftwise.llm.quality_classifier import document_quality, fit_quality, score_quality
from driftwise.llm.token_counts import apply_batch, document_token_totals, totals


@pytest.fixture(scope="module")
def documents(spark, sf001):
    """The stored documents as rows of (doc_id, text)."""
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


def test_quality_of_held_out_documents(spark, sf001):
    rows = document_quality(spark, sf001).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [(labels[r.doc_id], r.score, r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = ([s for y, s, _ in held if y == k] for k in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.98
    assert np.mean([y == p for y, _, p in held]) > 0.95


def test_quality_is_learnt_from_metadata_too(spark, tmp_path):
    """Made-up rows of one text, which only ``n_chars`` tells apart."""
    rows = [(i, "the same text", 10 if i % 2 else 100_000) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scores = {r.doc_id: r.score for r in document_quality(spark, str(tmp_path)).collect()}
    assert min(scores[i] for i in range(1, 200, 2)) > max(scores[i] for i in range(0, 200, 2))
    kept = {r.doc_id for r in corpus_pipeline.good_documents(spark, docs, str(tmp_path)).collect()}
    assert kept == {i for i in scores if scores[i] >= 0.3}


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "", None), (2, "word " * 20000, 1)], "doc_id long, text string, n long")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 7)], "doc_id long, quality int")
    untrained = fit_quality(docs, labels)
    assert {r.score for r in score_quality(docs, untrained).collect()} == {0.5}
    one_class = fit_quality(docs, spark.createDataFrame([(1, 1), (2, 1), (2, 1)], labels.schema), metadata=["n"])
    found = score_quality(docs.withColumn("score", docs.n), one_class, metadata=["n"])
    assert found.columns == ["doc_id", "text", "n", "score"]
    assert all(r.score > 0.5 for r in found.collect())
    assert score_quality(docs.limit(0), one_class, metadata=["n"]).count() == 0


def test_page_texts_are_the_articles(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search("<article>(.*?)</article>", pages[r.page_id], re.DOTALL)[1]
        assert r.text == " ".join(html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article))).split())
        assert r.n_chars == len(r.text)


def test_page_markup_that_holds_no_main_text():
    """A page made up for the test."""
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">We use
      cookies</div><div id=sidebar><p>Side</p></div><article class="post"><header><h2>Head&amp;line</h2></header>
      <p>One <b>bo</b>ld<span class="ad">buy</span> &lt;word&gt;&nbsp;here<br>next<div class="advert">Buy</div><p>a < b
      <form><input name=x>Send</form><script>var a = "</p>"; x()</script><!-- no --><ul><li>i<li>j</ul>
      <section class="comments"><p>First!</p></section></article><p>After</p><footer>(c)</footer></body>"""
    assert main_text(page_lines(page), None) == "Head&line One bold <word> here next a < b i j"
    assert page_lines("") == []
    assert main_text(page_lines("<nav>menu<article>text"), None) == "text"


def test_everyday_words_in_class_names_keep_their_text():
    """A page made up for the test."""
    page = """<article><div class="market-share">Share rose</div><p id="related-work">Others</p><div class="job-search-tips">Tips</div>
      <div class="share-buttons">Post</div><div class="social-share">Like</div><div class="search">Find</div><div class="site-menu">Home</div></article>"""
    assert main_text(page_lines(page), None) == "Share rose Others Tips"


def test_pages_without_a_main_element_lose_what_their_neighbour_shares(spark):
    page = "<div>Menu</div><div>Today</div><p>{0} first</p><p>Read on</p><p>{0} last</p><div>Imprint</div>"
    rows = [(i, f"http://a.example/{'xy'[i % 2]}/{i}", page.format(f"n{i}"), "t") for i in range(6)]
    rows += [(10, "http://b.example/", page.format("alone"), "t"), (11, None, None, None), (12, "no url", "", "t"), (12, "no url", "", "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages.coalesce(1))
    assert found.columns == ["page_id", "url", "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    assert all(len(texts[i]) <= len(f"Menu Today n{i} first Read on n{i} last Imprint") for i in range(6))
    assert sum(texts[i] == f"n{i} first n{i} last" for i in range(6)) >= 4
    assert texts[10] == "Menu Today alone first Read on alone last Imprint" and texts[11] == texts[12] == ""
    assert found.count() == 10 and extract_text(pages.limit(0)).count() == 0


def test_repeated_pages_keep_their_main_text(spark):
    """Made-up pages: rows given twice, one page under several URLs, and copies that differ by a counter."""
    page = "<div>Menu</div><p>{0} begins here and goes on for a while</p><p>{0} ends</p><div>Seen {1}</div><div>Imprint</div>"
    rows = [(i, f"http://a.example/x?id={i}", page.format("one", 1)) for i in range(4)]
    rows += [(10 + i, f"http://a.example/y/{i}", page.format("two", i)) for i in range(4)]
    rows += [(20, "http://b.example/", page.format("alone", 1))] * 3
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert sorted(r.page_id for r in found) == sorted(r[0] for r in rows)
    for r in found:
        name = "alone" if r.page_id == 20 else "two" if r.page_id >= 10 else "one"
        assert f"{name} begins here and goes on for a while {name} ends" in r.text


def test_texts_of_runs_of_copies_lose_the_template():
    """Made-up pages of one host in batches of two, as one task reads them."""
    page = "<div>Menu</div><p>{0} begins here</p><div>Imprint</div>"
    names = ["one", "one", "one", "two", "two", "three"]
    columns = [pa.array([*range(6)]), pa.array(["h"] * 6), pa.array([f"/{i}" for i in range(6)]), pa.array([page.format(x) for x in names])]
    table = pa.record_batch(columns, ["page_id", "_host", "_path", "_page"])
    found = pa.Table.from_batches(_extracted(table.slice(i, 2) for i in (0, 2, 4))).to_pylist()
    assert found == [{"page_id": i, "text": f"{x} begins here"} for i, x in enumerate(names)]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = np.random.default_rng(2)
    for n in range(300):
        a, b = (list(rng.choice(list("abcd"), rng.integers(0, 9 if n % 3 else 70))) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[i] for i in sorted(shared_lines(a, b))]
        assert len(found) == best[-1][-1]
        rest = iter(b)
        assert all(x in rest for x in found)


def test_benchmark_passages_with_edits_are_found(spark):
    """Items planted in made-up texts with words changed, left out and put in."""
    rng = np.random.default_rng(4)
    words = [f"w{k}" for k in range(3000)]
    items = [(i, " ".join(rng.choice(words, int(rng.integers(8, 70))))) for i in range(60)]
    rows, planted = [], set()
    for i, item in items:
        for edits in (0, 0.05, 0.1, 0.15):
            passage = item.split()
            for _ in range(int(edits * len(passage))):
                at = int(rng.integers(len(passage)))
                passage[at : at + int(rng.integers(2))] = [str(rng.choice(words))] * int(rng.integers(2))
            around = [" ".join(rng.choice(words, int(rng.integers(0, 200)))) for _ in range(2)]
            rows.append((len(rows), f"{around[0]} {' '.join(passage).upper()}\n{around[1]}", "k"))
            planted.add((rows[-1][0], i))
    rows += [(1000 + i, " ".join(rng.choice(words, 300)), "k") for i in range(100)] + [(2000, None, "k"), (2001, "", "k"), (None, items[0][1], "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items, (90, None), (91, ""), (92, "w1 w2")], "item_id long, text string")
    found = benchmark_passages(docs, bench).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs - {(None, 0)} <= planted and (None, 0) in pairs
    assert len(pairs & planted) >= 0.97 * len(planted)
    assert {(r, i) for r, i in planted if r % 4 == 0} <= pairs
    assert all(r.edits <= 0.2 * r.item_words for r in found)
    assert benchmark_passages(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("size", [70, 200, 300])
@pytest.mark.parametrize("place", ["front", "middle", "end", "spread"])
def test_long_benchmark_passages_are_found_wherever_the_edits_are(size, place):
    """Items of made-up words, a fifth of which are left out or changed."""
    rng = np.random.default_rng(size)
    words, edits = [f"w{k}" for k in range(3000)], size // 5
    items, texts = [list(rng.choice(words, size)) for _ in range(40)], []
    for i, item in enumerate(items):
        first = {"front": 0, "middle": (size - edits) // 2, "end": size - edits}.get(place)
        edited = rng.choice(size, edits, replace=False) if first is None else range(first, first + edits)
        passage = [w if k not in edited else "" if i % 2 else "other" for k, w in enumerate(item)]
        texts.append(" ".join([*rng.choice(words, i), *passage, *rng.choice(words, 20)]))
    benchmark = Benchmark([*range(40)], pa.array([" ".join(item) for item in items]), 0.2, 0.98)
    hashes, _, first = word_hashes(*text_bytes(pa.array(texts)))
    found = {(doc, item) for doc, item, *_ in benchmark.find(hashes, first)}
    assert found <= {(i, i) for i in range(40)} and len(found) >= 39


def test_short_benchmark_items_are_found_unchanged_only(spark):
    texts = ["a Blue\nmoon rose", "blue", "moon", "a blue moons rose", "blue moon blue moon", None, "", "Rose"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue moon"), (2, "ROSE"), (3, "a blue moon rose"), (4, " ")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.edits, r.begin, r.end) for r in benchmark_passages(docs, items).collect())
    assert [x[:3] for x in found] == [(0, 1, 0), (0, 2, 0), (0, 3, 0), (3, 2, 0), (4, 1, 0), (7, 2, 0)]
    assert found[0][3] == 2 and found[4][3] == 0


def test_stored_documents_with_benchmark_items_are_found(spark, sf001, documents):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    exact = {(i, r.item_id) for r in items for i, text in documents if r.text in text}
    assert exact <= {(r.doc_id, r.item_id) for r in contaminated_documents(spark, sf001).collect()}


def test_closest_part_matches_all_parts():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = np.random.default_rng(8)
    for _ in range(60):
        item, words = rng.integers(0, 4, rng.integers(1, 6)), rng.integers(0, 4, rng.integers(1, 9))
        edits, a, b = closest(item, words)
        spans = [(i, j) for i in range(len(words) + 1) for j in range(i, len(words) + 1)]
        assert edits == min(distance(item, words[i:j]) for i, j in spans) == distance(item, words[a:b])


def test_token_totals_of_the_stored_documents(spark, sf001):
    tokenizer, expected = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), {}
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf001}/labels.parquet").where("toxic = 1").collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        text = r.text or ""
        tidy = re.sub("[ \t]+", " ", text).strip(" ")
        for batch, now in enumerate((text, tidy, None if r.doc_id in toxic else tidy), 1):
            if now is not None:
                total = expected.setdefault((batch, r.source, r.lang), [0, 0])
                total[0] += 1
                total[1] += len(tokenizer.encode(now, add_special_tokens=False).ids)
    rows = document_token_totals(spark, sf001).collect()
    assert {(r.batch, r.source, r.lang): [r.documents, r.tokens] for r in rows} == expected


def test_token_totals_follow_inserts_revisions_and_deletes(spark):
    ledger, vocabulary = shared_folder(spark, "ledger"), tokenizer_file("byte_bpe_50k.json")
    schema = "doc_id long, source string, lang string, text string, deleted boolean, tokens string"

    def apply(batch, rows, version="v1"):
        return apply_batch(ledger, batch, spark.createDataFrame([(*r, "x") for r in rows], schema), vocabulary, version)

    def current():
        return {(r.source, r.lang, r.version): (r.documents, r.tokens) for r in totals(spark, ledger).collect()}

    first = [(1, "a", "en", "x y z", False), (2, "a", "en", "x", None), (3, None, "de", None, False), (None, "b", "en", "u v", False)]
    assert apply(1, first + first[:1])
    assert current() == {("a", "en", "v1"): (2, 4), (None, "de", "v1"): (1, 0), ("b", "en", "v1"): (1, 2)}
    assert not apply(1, first)
    assert apply(2, [(1, "b", "en", "x y", False), (2, None, None, None, True), (9, "a", "en", "q", True)], "v2")
    assert current() == {("b", "en", "v2"): (1, 2), (None, "de", "v1"): (1, 0), ("b", "en", "v1"): (1, 2)}
    assert apply(3, [])
    assert apply(4, [(2, "a", "en", "x", False), (None, "b", "en", "u v", True)], "v2")
    assert current() == {("b", "en", "v2"): (1, 2), (None, "de", "v1"): (1, 0), ("a", "en", "v2"): (1, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_keeps_clean_distinct_documents(spark, sf001, folder):
    tables = sf001.replace("sf0.01", folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = corpus_pipeline.run(spark, tables)
    assert found.columns == [*docs.columns, "token_ids"]
    rows = found.collect()
    assert 0.4 * docs.count() < len(rows) < docs.count()
    assert len({r.doc_id for r in rows}) == len(rows)
    items = [r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect() if r.text]
    assert not any(item in (r.text or "") for r in rows for item in items)


def test_pipeline_of_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.count() == 0
