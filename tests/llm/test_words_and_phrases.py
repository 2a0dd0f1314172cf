"""Spelling variants, phrases and personal data against brute-force versions and on odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from driftwise.llm.phrase_mining import collocations, document_collocations, phrase_counts
from driftwise.llm.private_data import document_private_data, identifiers, private_spans, revealing_terms, without_private_data
from driftwise.llm.spelling_variants import document_spelling_variants, spelling_variants, word_counts

SCHEMA = "doc_id long, text string, lang string, word string, n long"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "x", 1) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").collect()
    return [(r.doc_id, r.text or "", r.lang or "und") for r in rows]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute_words(documents):
    counts = Counter()
    for i, text, _ in documents:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text):
            word = lowered(word)
            h = crc32(f"{i}:{word}".encode())
            if h % 199 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def brute_variants(counts):
    gaps = defaultdict(set)
    for w in counts:
        gaps[w].add(w)
        for i in range(len(w)):
            gaps[w[:i] + w[i + 1 :]].add(w)
            gaps[w[:i] + "\0" + w[i + 1 :]].add(w)
    near = defaultdict(set)
    for gap, words in gaps.items():
        for a in words:
            near[a] |= {b for b in words if b != a and ("\0" in gap or gap in (a, b))}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best is not None and counts[best] >= 5 * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return out


def test_spelling_variants_match_a_direct_computation(spark, sf001, documents):
    expected = brute_variants(brute_words(documents))
    rows = [tuple(r) for r in document_spelling_variants(spark, sf001).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(r[1] for r in rows)


def test_spelling_variants_of_odd_words(spark):
    counts = {"farmer": 5000, "farmers": 40, "farmrs": 7, "farmeré": 5, "aaaaaa": 9, "aaaaaaa": 9, "aaaaaaaa": 50, "xfarmer": 5, "zzzzzzz": 6}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants(words).collect()} == brute_variants(counts)
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_of_odd_rows(spark):
    rows = [(1, "Farmer " * 5, "en"), (2, None, None), (None, "", "en"), (3, "farmer" * 400_000, "en"), (1, "FARMER", "en"), (None, "Étéééé " * 6, "fr")]
    found = {r.word: r.n for r in word_counts(table(spark, rows), every=10**12).collect()}
    assert found == {"farmer": 6, "Étéééé": 6}
    assert word_counts(table(spark, [])).count() == 0


def brute_phrases(documents, least=100, best=2000):
    totals, f = Counter(), Counter()
    for _, text, lang in documents:
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lowered(text)):
            words = re.findall("[^ \\t]+", piece)
            totals[lang] += len(words)
            f.update((lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = {
        (lang, *longer[i:j])
        for (lang, *longer), n in candidates.items()
        for i in range(len(longer))
        for j in range(i + 2, len(longer) + 1)
        if j - i < len(longer) and n >= candidates[(lang, *longer[i:j])]
    }
    by_lang = defaultdict(list)
    for (lang, *words), a in candidates.items():
        if (lang, *words) in inside:
            continue
        n = totals[lang]
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])], k) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for x, y, k in cuts)
        by_lang[lang].append((-score, -a, " ".join(words).encode(), left, right, n))
    return {
        (lang, i + 1, phrase.decode(), -a, x, y, n, -score)
        for lang, rows in by_lang.items()
        for i, (score, a, phrase, x, y, n) in enumerate(sorted(rows)[:best])
    }


def test_collocations_match_a_direct_computation(spark, sf001, documents):
    rows = [tuple(r) for r in document_collocations(spark, sf001).collect()]
    expected = brute_phrases(documents)
    assert len(rows) == len(expected) > 0 and set(rows) == expected


def test_collocations_of_odd_rows(spark):
    rows = [
        (1, "New  York\tcity new york City\nnew york", "en"), (1, "new york", None), (2, None, "en"), (3, "", ""), (None, "é é é é é é é", "fr"),
        (4, "a b, a b; a b " * 100_000, "xx"), (5, " \t ,.!", "en"), (6, "New york", "en"),
    ]
    for filter_bits in (26, 6):
        found = collocations(phrase_counts(table(spark, rows), least=2, filter_bits=filter_bits), best=5)
        assert {tuple(r) for r in found.collect()} == brute_phrases([(i, t or "", "und" if lang is None else lang) for i, t, lang in rows], 2, 5)
    assert collocations(phrase_counts(table(spark, []))).count() == 0


def luhn(digits):
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(map(int, str(2 * int(d)))) for d in digits[-2::-2])
    return total % 10 == 0


def brute_identifiers(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_identifiers_match_plain_patterns():
    # Made-up addresses and numbers.
    parts = ["a.b@c.d", "@x.y", "a@b", "1.2.3.4", ".255.", "300", "4111 1111 1111 1111", "+1 (743) 555-3824", "+", " ", "-", "é", "0001", "\n", "w"]
    draw = np.random.default_rng(5)
    for _ in range(4000):
        text = "".join(draw.choice(parts, draw.integers(0, 12)))
        assert identifiers(text) == brute_identifiers(text), text


def test_private_data_of_the_stored_documents(spark, sf001, documents):
    kinds = ["email", "ip", "card", "phone"]
    found = {r.doc_id: r for r in document_private_data(spark, sf001).collect()}
    assert len(found) == len(documents)
    for i, text, _ in documents:
        spans = brute_identifiers(text)
        listed = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)
        assert [found[i][f"n_{kind}"] for kind in kinds] == [sum(s[1] == k for s in spans) for k in range(4)]
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) - {""} <= set(found[i].spans.split(","))


def test_words_that_reveal_an_address_go(spark):
    # Made-up names and addresses.
    draw = np.random.default_rng(1)
    filler = [f"word{i}" for i in range(60)]
    near = [" ".join([*draw.choice(filler, 12), "Zoë", "Quill,", "q@mail.example", *draw.choice(filler, 12)]) for _ in range(8)]
    copies = ["the only Passage with Unusual wording x@mail.example that is copied whole"] * 50
    plain = [" ".join(draw.choice(filler, 50)) for _ in range(40)]
    texts = [*near, *copies, *plain, "Ask Quill.", "", None]
    docs = table(spark, [(None if i == 3 else i, t, "en") for i, t in enumerate(texts)] + [(0, near[0], "en")])
    clean = without_private_data(docs)
    assert clean.columns == docs.columns
    rows = [r.text for r in clean.collect()]
    assert len(rows) == len(texts) + 1 and rows.count(None) == 1
    assert sum(t is not None and "[email]" in t for t in rows) == 59
    assert not any(t and ("Quill" in t or "Zoë" in t or "@" in t) for t in rows)
    assert sum(t is not None and "Unusual wording" in t for t in rows) == 50
    assert "Ask ." in rows and set(plain) <= set(rows)
    assert private_spans(table(spark, []), revealing_terms(table(spark, []))).count() == 0
