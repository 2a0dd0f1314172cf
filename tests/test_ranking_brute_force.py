"""Information gain and the periodic selection against a direct NumPy
computation of their definition on the same rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from conftest import data_root
from driftwise.plans import display_log_jobs as dl
from driftwise.sources.click_logs import MIXED_CATEGORICAL, MIXED_NUMERIC, display_log_rows, read_table


def _search(cuts: list[float], v: float) -> int:
    """Bin of v: the index a halving search over the sorted cuts stops at when it
    meets an equal cut, else the insertion point."""
    lo, hi = 0, len(cuts) - 1
    while lo <= hi:
        mid = (lo + hi) // 2
        if cuts[mid] < v:
            lo = mid + 1
        elif cuts[mid] > v:
            hi = mid - 1
        else:
            return mid
    return lo


def _entropy(counts) -> float:
    tot = sum(counts)
    return -sum(c / tot * math.log2(c / tot) for c in counts if c > 0) if tot else 0.0


def _gain(values, labels, numeric: bool, bins: int = 10) -> float:
    h_y = _entropy(np.bincount(labels, minlength=2))
    if numeric:
        ordered = np.sort(values)
        m = len(ordered)
        b = min(bins, m)
        cuts = [float(ordered[int(math.floor(i * (m / b)))]) for i in range(1, b)]
        groups = [_search(cuts, float(v)) for v in values]
    else:
        groups = list(values)
    by = {}
    for g, y in zip(groups, labels):
        by.setdefault(g, [0, 0])[y] += 1
    cond = sum(sum(c) / len(labels) * _entropy(c) for c in by.values())
    return max(0.0, h_y - cond)


def _features(pdf):
    nums = [np.nan_to_num(pdf[c].to_numpy(dtype=float), nan=0.0) for c in MIXED_NUMERIC]
    noms = [pdf[c].fillna("empty").to_numpy() for c in MIXED_CATEGORICAL]
    return nums, noms


def _brute_gains(pdf) -> dict[int, float]:
    y = pdf["label"].to_numpy(dtype=int)
    nums, noms = _features(pdf)
    out = {i: _gain(v, y, True) for i, v in enumerate(nums)}
    out.update({len(nums) + j: _gain(v, y, False) for j, v in enumerate(noms)})
    return out


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def test_information_gain_equals_direct_computation(spark, tables):
    pdf = display_log_rows(read_table(spark, tables, "display_log")).toPandas()
    want = _brute_gains(pdf)
    got = {r["feature"]: r["ig"] for r in dl.information_gain_mixed(spark, tables).collect()}
    assert set(got) == set(want)
    for f, g in want.items():
        assert got[f] == pytest.approx(g, abs=1e-9), f


def test_first_periodic_selection_equals_direct_top_k(spark, tables):
    stream = dl._stream(spark, tables).toPandas().sort_values("seq")
    per = dl.periodic_top_k_features(spark, tables).orderBy("rows_seen").collect()
    assert per and per[0]["rows_seen"] == dl.WINDOW
    gains = _brute_gains(stream[stream["seq"] < dl.WINDOW])
    ranked = sorted(gains, key=lambda f: (-round(gains[f], 12), f))[: dl.TOP_K]
    assert list(per[0]["selected"]) == sorted(ranked)
    assert per[0]["changed"] == (sorted(ranked) != list(range(dl.TOP_K)))


def test_static_selection_equals_direct_top_k(spark, tables):
    stream = dl._stream(spark, tables).toPandas()
    gains = _brute_gains(stream[stream["seq"] < 5000])
    want = sorted(gains, key=lambda f: (-round(gains[f], 12), f))[:7]
    rows = dl.static_top_k_features(spark, tables).orderBy("rank").collect()
    assert [(r["rank"], r["feature"]) for r in rows] == list(enumerate(want, 1))
    assert all(r["ig"] == pytest.approx(gains[r["feature"]], abs=1e-9) for r in rows)


def test_selection_changes_follow_from_the_selections(spark):
    tables = os.path.join(data_root(), "sf0.1")
    held, want = set(range(7)), []
    for r in dl.periodic_top_k_features(spark, tables).orderBy("rows_seen").collect():
        new = set(r["selected"])
        if new != held:
            want.append((r["rows_seen"], sorted(new - held), sorted(held - new)))
        held = new
    got = [tuple(r) for r in dl.selection_changes(spark, tables).orderBy("rows_seen").collect()]
    assert got == want and got


def test_gain_shift_at_midpoint_equals_direct_computation(spark):
    tables = os.path.join(data_root(), "sf0.1")
    stream = dl._stream(spark, tables).toPandas().sort_values("seq")
    n_rows, n = len(stream), dl.WINDOW
    t = n_rows // 2
    got = {r["feature"]: r for r in dl.gain_shift_at_midpoint(spark, tables).collect()}
    if t + n > n_rows:
        assert not got
        return
    before = _brute_gains(stream[(stream["seq"] >= max(0, t - n)) & (stream["seq"] < t)])
    after = _brute_gains(stream[(stream["seq"] >= t) & (stream["seq"] < t + n)])
    assert set(got) == set(before)
    for f in before:
        assert got[f]["ig_before"] == pytest.approx(before[f], abs=1e-9)
        assert got[f]["ig_after"] == pytest.approx(after[f], abs=1e-9)
        assert got[f]["delta"] == pytest.approx(after[f] - before[f], abs=1e-9)


def test_drift_top_k_rule(spark):
    from driftwise.operators.selection import drift_top_k

    # feature, later gain, change: top 3 by later gain are 0, 1, 2
    rows = [(0, 0.9, 0.0), (1, 0.8, -0.2), (2, 0.7, 0.001), (3, 0.1, 0.3), (4, 0.05, 0.02), (5, 0.5, 0.0)]
    shift = spark.createDataFrame(rows, "feature int, ig_after double, delta double")
    got = sorted(r["feature"] for r in drift_top_k(shift, 3, 0.005).collect())
    # start {0,1,2}; add 3 and 4 (rise); remove 1 (fall); {0,2,3,4} capped to best 3 by later gain
    assert got == [0, 2, 3]
    falling = spark.createDataFrame([(0, 0.9, -0.5), (1, 0.8, -0.5), (2, 0.1, -0.5)],
                                    "feature int, ig_after double, delta double")
    assert sorted(r["feature"] for r in drift_top_k(falling, 2, 0.005).collect()) == [0, 1]
