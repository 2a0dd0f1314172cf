"""The deduplication operators against brute-force versions and on odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from driftwise.llm.exact_dedup import document_copies, exact_duplicates
from driftwise.llm.jaccard_join import near_duplicate_documents, near_duplicates
from driftwise.llm.line_dedup import documents_without_repeated_lines, remove_repeated_lines
from driftwise.llm.substring_dedup import documents_without_repeated_strings, equal_strings, remove_repeated_strings

@pytest.fixture(scope="module")
def documents(spark, sf001):
    """The stored documents as rows of (doc_id, text)."""
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


SCHEMA = "doc_id long, text string, digest string, n long"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def test_exact_groups_match_a_direct_computation(spark, sf001, documents):
    groups = defaultdict(list)
    for i, text in documents:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i))
    expected = {
        i: (min(members)[1], len(members), i == min(members)[1], hashlib.sha256(content.encode()).hexdigest())
        for content, members in groups.items()
        for _, i in members
    }
    rows = document_copies(spark, sf001).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected
    assert len(rows) == len(documents)


def test_exact_groups_of_odd_rows(spark):
    rows = [(3, "a b"), (1, "ab"), (2, "a\tb"), (4, None), (5, " \n"), (None, "c"), (7, "c"), (8, "a b"), (9, "é"), (9, "é")]
    found = {(r.doc_id, r.text_sha256[:4]): (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(table(spark, rows)).collect()}
    by_id = {k[0]: v for k, v in found.items()}
    assert by_id[1] == by_id[3][:2] + (False,) == (2, 3, False)
    assert by_id[2] == (2, 3, True)
    assert by_id[4] == (5, 2, False) and by_id[5] == (5, 2, True)
    assert by_id[None] == (7, 2, False) and by_id[7] == (7, 2, True)
    assert by_id[8] == (8, 1, True)
    assert by_id[9] == (9, 2, True)
    assert exact_duplicates(table(spark, [])).count() == 0


def shingles(text, words=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def brute_components(rows):
    sets = [(i, shingles(t or "")) for i, t in rows]
    component = {i: i for i, _ in sets}
    holders = defaultdict(list)
    for k, (_, s) in enumerate(sets):
        for x in s:
            holders[x].append(k)
    common = Counter((a, b) for held in holders.values() for n, a in enumerate(held) for b in held[n + 1 :])
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 75 * (len(sets[a][1]) + len(sets[b][1]) - n)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[sets[a][0]], component[sets[b][0]])
            for k in (a, b):
                if component[sets[k][0]] != low:
                    component[sets[k][0]], changed = low, True
    return {i: (len(s), component[i]) for i, s in sets}


def test_near_duplicates_match_all_pairs(spark, sf001, documents):
    rows = near_duplicate_documents(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(documents)
    assert len(rows) == len(documents)


def test_near_duplicates_at_the_threshold_and_every_size(spark):
    """Texts of 1 to 90 words with words changed at one end, so that similarities lie around the threshold."""
    rng = np.random.default_rng(5)
    rows, i = [(0, None), (1, ""), (2, " \n")], 10
    for size in [*range(1, 40), 60, 90]:
        base = [f"w{size}x{k}" for k in range(size)]
        for changed in sorted({0, 1, 2, size // 8, size // 6, size // 5, size // 4}):
            words = base[: size - changed] + [f"n{rng.integers(10**9)}" for _ in range(changed)]
            rows.append((i, " ".join(words).upper() if changed % 2 else "  ".join(words)))
            i += 1
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, rows)).collect()}
    assert found == brute_components(rows)


def test_near_duplicates_join_over_bridges_in_a_large_group(spark):
    """A chain in which only neighbours are similar, beside many texts that share one passage."""
    passage = " ".join(f"p{k}" for k in range(30))
    chain = [(i, " ".join(f"c{k}" for k in range(4 * i, 4 * i + 60))) for i in range(12)]
    crowd = [(100 + i, passage + " " + " ".join(f"u{i}x{k}" for k in range(40))) for i in range(150)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, chain + crowd)).collect()}
    assert found == brute_components(chain + crowd)
    assert {found[i][1] for i in range(12)} == {0}


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    rows = near_duplicates(table(spark, [(None, "a b c d e f"), (4, "a b c d e f"), (4, "other"), (None, "x")])).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(None, 2, 4), (4, 2, 4), (4, 1, 4), (None, 1, None)], key=str)


def brute_lines(rows):
    """Windows of three non-blank lines, scanned in document order."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        at = [k for k, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for a in zip(at, at[1:], at[2:]):
            key = tuple(lines[k].strip(" ") for k in a)
            if key in seen:
                gone.update(a)
            seen.add(key)
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone), len(lines), len(gone)
    return out


def test_repeated_lines_match_a_scan(spark, sf001, documents):
    rows = documents_without_repeated_lines(spark, sf001).collect()
    expected = brute_lines(documents)
    assert {r.doc_id: (r.text or "", r.n_lines, r.n_removed) for r in rows} == expected
    assert sum(x[2] for x in expected.values()) > 0
    kept = {line.strip(" ") for text, _, _ in expected.values() for line in text.split("\n")}
    assert kept >= {line.strip(" ") for _, text in documents for line in text.split("\n")}


def test_repeated_lines_of_odd_rows(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\n\nb\nc"), (3, "a\na\na\na\na"), (4, None), (5, ""), (6, "a\nb"), (7, "b\nc\nd\n")]
    found = remove_repeated_lines(table(spark, rows))
    assert found.columns == ["doc_id", "text", "digest", "n", "n_lines", "n_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == {1: "a\nb\nc\nd", 2: "x\n", 3: "a", 4: None, 5: "", 6: "a\nb", 7: ""}
    assert remove_repeated_lines(table(spark, [])).count() == 0


def brute_strings(rows, length=200):
    data = [(i, (text or "").encode()) for i, text in rows]
    counts = Counter(hash(t[p : p + length]) for _, t in data for p in range(len(t) - length + 1))
    out = {}
    for i, t in data:
        gone = np.zeros(len(t) + 1, int)
        for p in range(len(t) - length + 1):
            if counts[hash(t[p : p + length])] > 1:
                gone[p] += 1
                gone[p + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        runs = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]]))
        out[i] = (len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_strings_match_every_window(spark, sf001, documents):
    rows = documents_without_repeated_strings(spark, sf001).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == brute_strings(documents)


def test_repeated_strings_of_odd_rows(spark):
    rng = np.random.default_rng(3)
    word = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    shared, edge = word(199), word(200)
    rows = [
        (1, word(50) + shared + word(30)),
        (2, shared + word(90)),
        (3, "é" + edge),
        (4, word(7) + edge + word(1)),
        (5, "ab" * 300),
        (6, "z" * 200),
        (7, "y" * 201),
        (8, None),
        (9, ""),
        (10, word(5000)),
    ]
    rows += [(11, rows[9][1]), (12, rows[9][1][3000:3300] + word(60))]
    found = remove_repeated_strings(table(spark, rows)).collect()
    expected = brute_strings(rows)
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in found} == {i: x[3] for i, x in expected.items()}
    assert {r.doc_id: sum(s.end - s.begin for s in r.spans) for r in found} == {i: x[1] for i, x in expected.items()}
    assert remove_repeated_strings(table(spark, [])).count() == 0


@pytest.mark.parametrize("length", [32, 61, 200])
def test_equal_strings_match_a_dictionary(length):
    rng = np.random.default_rng(length)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1000:1500] = data[:500]
    data[2000:2400] = 97
    starts = np.arange(len(data) - length - 8)
    counts = Counter(data[s : s + length].tobytes() for s in starts)
    expected = [counts[data[s : s + length].tobytes()] > 1 for s in starts]
    assert equal_strings(data, starts, length).tolist() == expected
