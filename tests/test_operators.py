"""Small exact cases and properties of the operators, on rows the tests build."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from driftwise.operators import ensemble as ens
from driftwise.operators.drift import Adwin, detect_drift, inject_drift
from driftwise.operators.ordering import with_sequence
from driftwise.operators.reports import gate_alarms


def test_gate_alarms_law(spark):
    alarms = spark.createDataFrame([(1, 50), (1, 120), (1, 319), (1, 320), (1, 320)], "run_id bigint, instance bigint")
    kept = sorted(r["instance"] for r in gate_alarms(alarms, warmup=100, n=200).collect())
    assert kept == [120, 320]


def test_with_sequence_is_dense_and_independent_of_partitioning(spark):
    rows = [(int(x),) for x in np.random.default_rng(3).choice(10**9, 5000, replace=False)]
    df = spark.createDataFrame(rows, "line_no bigint")
    a = with_sequence(df.repartition(7), ["line_no"], partitions=5).orderBy("seq").collect()
    b = with_sequence(df.repartition(2), ["line_no"], partitions=3).orderBy("seq").collect()
    assert [r["seq"] for r in a] == list(range(5000))
    assert [r["line_no"] for r in a] == sorted(x for (x,) in rows)
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_adwin_finds_a_jump_and_stays_quiet_without_one():
    rng = np.random.default_rng(7)
    quiet = Adwin(0.002)
    assert not any(quiet.add(1, float(v), 0.0) for v in (rng.random(4000) < 0.2))
    det = Adwin(0.002)
    alarms = [i for i, v in enumerate(np.r_[rng.random(3000) < 0.05, rng.random(3000) < 0.5]) if det.add(1, float(v), 0.0)]
    assert alarms and all(a >= 3000 for a in alarms) and alarms[0] < 3300


def test_detect_drift_on_panes_per_key(spark):
    rng = np.random.default_rng(11)
    rows = []
    for key, jump in (("a", True), ("b", False)):
        for s in range(4000):
            p = 0.5 if jump and s >= 2000 else 0.05
            rows.append((key, s, int(rng.random() < p)))
    df = spark.createDataFrame(rows, "k string, seq bigint, err int")
    out = detect_drift(df, "err", keys=["k"]).collect()
    keys = {r["k"] for r in out}
    assert keys == {"a"}
    assert min(r["instance"] for r in out) >= 2000
    assert all(r["window_after"] < r["window_before"] for r in out)


def _sides(spark, n_before, n_after):
    before = spark.range(n_before).select(F.col("id").alias("side_pos"), F.col("id").alias("src"))
    after = spark.range(n_after).select(F.col("id").alias("side_pos"), (F.col("id") + 10**6).alias("src"))
    return before, after


def test_inject_drift_sudden(spark):
    before, after = _sides(spark, 100, 80)
    out = inject_drift(before, after, at=30).orderBy("position").toPandas()
    assert list(out["position"]) == list(range(110))
    assert list(out["src"][:30]) == list(range(30))
    assert list(out["src"][30:]) == [10**6 + i for i in range(80)]


def test_inject_drift_gradual_order_and_ramp(spark):
    n = 40000
    before, after = _sides(spark, n // 2, n - n // 2)
    at, w = n // 4, n // 10
    out = inject_drift(before, after, at=at, width=w, seed=5).orderBy("position").toPandas()
    assert list(out["position"]) == list(range(len(out)))
    assert len(out) <= at + (n - n // 2) - w // 2
    for side, base in (("before", 0), ("after", 10**6)):
        src = out.loc[out["side"] == side, "src"].to_numpy() - base
        assert np.array_equal(src, np.arange(len(src))), side
    pos = out["position"].to_numpy()
    is_after = (out["side"] == "after").to_numpy()
    assert not is_after[pos < at - w / 2].any()
    assert is_after[(pos >= at + w / 2)].all()
    lo = int(math.ceil(at - w / 2))
    for start in range(lo, int(at + w / 2) - 1000, 250):
        idx = np.arange(start, start + 1000)
        expected = np.clip((idx - (at - w / 2)) / w, 0, 1).mean()
        assert abs(is_after[idx].mean() - expected) <= 0.06


def test_bagging_weights_are_poisson_and_partition_free(spark):
    rows = spark.range(30000).select(F.col("id").alias("line_no"))
    w = ens.bagging_weights(rows, "line_no", members=10, lam=1.0, seed=1)
    stats = w.groupBy("member").agg(F.avg((F.col("weight") == 0).cast("double")).alias("z"),
                                    F.avg("weight").alias("m")).collect()
    assert len(stats) == 10
    for r in stats:
        assert abs(r["z"] - math.exp(-1)) <= 0.01
        assert abs(r["m"] - 1.0) <= 0.02
    again = ens.bagging_weights(rows.repartition(3), "line_no", members=10, lam=1.0, seed=1)
    assert w.exceptAll(again).count() == 0


def test_random_patches_laws(spark):
    members = spark.range(10).select(F.col("id").cast("int").alias("member"))
    a = {r["member"]: r["features"] for r in ens.random_patches(members, 39, 5, 42).collect()}
    b = {r["member"]: r["features"] for r in ens.random_patches(members, 39, 5, 42).collect()}
    assert a == b
    for f in a.values():
        assert len(f) == 5 and len(set(f)) == 5 and f == sorted(f) and all(0 <= x < 39 for x in f)
    assert len({tuple(f) for f in a.values()}) > 1


def test_repair_subspaces_exact_cases(spark):
    members = spark.createDataFrame([(0, [0, 1, 2, 3, 4]), (1, [5, 6, 7, 8, 9]), (2, [0, 5, 6, 7, 8])],
                                    "member int, features array<int>")
    weak, strong = F.array(*[F.lit(i) for i in (0, 1, 2)]), F.array(F.lit(10))
    out = {r["member"]: r for r in ens.repair_subspaces(members, weak, strong, 39, 1, 0.5, 1).collect()}
    assert out[0]["overlap"] == 3 and out[0]["changed"] and out[0]["flagged"]
    new0 = out[0]["new_features"]
    assert len(new0) == 5 and {3, 4, 10} <= set(new0) and not ({0, 1, 2} & set(new0)) and new0 == sorted(new0)
    assert not out[1]["changed"] and out[1]["new_features"] == [5, 6, 7, 8, 9]
    assert out[2]["overlap"] == 1 and out[2]["changed"] and not out[2]["flagged"]
    assert set(out[2]["new_features"]) == {5, 6, 7, 8, 10}


def test_poisson_draw_matches_inverse_cdf(spark):
    u = [0.0, 0.3678, 0.3679, 0.7357, 0.7358, 0.9196, 0.9999999]
    df = spark.createDataFrame([(x,) for x in u], "u double")
    got = [r[0] for r in df.select(ens.poisson_draw(F.col("u"), 1.0)).collect()]
    assert got == [0, 0, 1, 1, 2, 2, 10]


def _concept(spark, n, seed, flip=False):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 3))
    y = (x[:, 0] > 0.5).astype(int)
    if flip:
        y = 1 - y
    pdf = pd.DataFrame({"seq": np.arange(n), "features": [list(map(float, r)) for r in x], "label": y})
    return spark.createDataFrame(pdf, "seq bigint, features array<double>, label int")


def test_weighted_vote(spark):
    df = spark.createDataFrame([(0.2, 0.8, 1.0, 3.0), (0.5, 0.5, 0.0, 0.0)], "p1 double, p2 double, w1 double, w2 double")
    got = [r[0] for r in df.select(ens.weighted_vote_columns([(F.col("p1"), F.col("w1")), (F.col("p2"), F.col("w2"))])).collect()]
    assert got[0] == pytest.approx((0.2 + 2.4) / 4.0) and got[1] == 0.5


def test_apply_selections_matches_brute_force(spark):
    from driftwise.operators.selection import apply_selections

    rows = spark.range(23).select(F.col("id").alias("seq"))
    epochs = spark.createDataFrame([(5, [1, 2], 1), (10, [1, 2], 1), (15, [0, 3], 2), (20, [0, 3], 2)],
                                   "rows_seen bigint, selected array<int>, epoch int")
    got = {r["seq"]: (r["epoch"], list(r["selected"])) for r in apply_selections(rows, epochs, 5, [0, 1]).collect()}
    table = {5: ([1, 2], 1), 10: ([1, 2], 1), 15: ([0, 3], 2), 20: ([0, 3], 2)}
    for s in range(23):
        made = [t for t in table if t <= s]
        want = (table[max(made)][1], table[max(made)][0]) if made else (0, [0, 1])
        assert got[s] == want, s


@pytest.mark.parametrize("starts", [[3, 4, 19, 90], [0], [], [40, 41, 99, 150]])
def test_selections_at_uneven_positions_hold_until_the_next(spark, starts):
    from driftwise.operators.selection import apply_selections

    rows = spark.range(100).select(F.col("id").alias("seq"), (F.col("id") % 3).alias("label"))
    epochs = spark.createDataFrame([(t, [t, t + 1], i + 1) for i, t in enumerate(starts)],
                                   "rows_seen bigint, selected array<int>, epoch int")
    got = apply_selections(rows, epochs, 7, [1, 0]).collect()
    assert len(got) == 100
    for r in got:
        made = [t for t in starts if t <= r["seq"]]
        want = (len(made), [made[-1], made[-1] + 1]) if made else (0, [0, 1])
        assert (r["epoch"], list(r["selected"])) == want and r["label"] == r["seq"] % 3


def test_alarms_stay_when_the_stream_goes_on(spark):
    signal = spark.range(60000).select(F.col("id").alias("seq"), (F.col("id") % 10 < F.when(F.col("id") < 20000, 1).otherwise(6)).cast("double").alias("e"))
    alarms = [{tuple(r) for r in detect_drift(signal.filter(F.col("seq") < n), "e").collect()} for n in (32000, 60000)]
    assert alarms[0] and alarms[0] == {a for a in alarms[1] if a[0] < 32000}


def test_click_rate_changes_do_not_depend_on_the_block_length(spark):
    from driftwise.operators.segments import click_rate_changes

    rows = [(i, int(i % 10 == 0) if i < 600 else int(i % 2 == 0), "hot", None if i % 3 else "a") for i in range(1000)]
    stream = spark.createDataFrame(rows, "seq long, click int, C1 string, C2 string")
    found = {tuple(r) for r in click_rate_changes(stream, ["C1", "C2"]).collect()}
    assert {r[:2] for r in found} == {("C1", "hot"), ("C2", None), ("C2", "a")}
    assert all(abs(r[3] - 600) < 20 for r in found)
    assert {tuple(r) for r in click_rate_changes(stream, ["C1", "C2"], block=64).collect()} == found
    assert click_rate_changes(stream.where("seq < 600"), ["C1", "C2"]).count() == 0


def test_gain_shifts_of_many_alarms_match_each_alone(spark, sf0001):
    from driftwise.operators.selection import gain_shifts, information_gain
    from driftwise.plans.display_log_jobs import nominal_features, numeric_features
    from driftwise.plans.materialize import materialize
    from driftwise.sources.click_logs import load_display_log_stream

    rows = materialize(spark, load_display_log_stream(spark, sf0001), "gain-rows")
    features, last = (numeric_features()[:4], nominal_features()[:4]), rows.count() - 100
    alarms = spark.createDataFrame([(t,) for t in (3, 25, 130, 131, 131, 222, last, last + 1)], "alarm_at long")
    found = {(r.alarm_at, r.feature): (r.ig_before, r.ig_after) for r in gain_shifts(rows, alarms, 100, *features).collect()}
    assert {t for t, _ in found} == {25, 130, 131, 222, last}
    for t in (25, 131, last):
        for side, (low, high) in enumerate([(t - 100, t), (t, t + 100)]):
            part = rows.where((F.col("seq") >= low) & (F.col("seq") < high))
            for r in information_gain(part, *features).collect():
                assert found[t, r.feature][side] == pytest.approx(r.ig, abs=1e-9)


def test_rows_around_alarms_are_not_copied_for_each_alarm(spark):
    """Values made up for the test, some missing. Alarms on every row still meet each row three times at most."""
    from driftwise.operators.selection import gain_shifts, information_gain

    i = F.col("id")
    rows = spark.range(600).select(
        i.alias("seq"), (i % 3 == 0).cast("int").alias("label"), F.when(i % 7 > 0, i % 12).cast("double").alias("x"),
        F.lit(None).cast("double").alias("none"), F.when(i % 5 > 0, i % 6).cast("string").alias("v"))
    features = [(0, F.col("x")), (1, F.col("none"))], [(2, F.col("v"))]
    shifts = gain_shifts(rows, spark.range(600).select(i.alias("alarm_at")), 100, *features)
    plan = shifts._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "Join Inner" not in plan
    found = {(r.alarm_at, r.feature): (r.ig_before, r.ig_after) for r in shifts.collect()}
    assert {t for t, _ in found} == set(range(25, 501))
    for side, part in enumerate([rows.where("seq >= 150 AND seq < 250"), rows.where("seq >= 250 AND seq < 350")]):
        for r in information_gain(part, *features).collect():
            assert found[250, r.feature][side] == pytest.approx(r.ig, abs=1e-9)


def test_trailing_sums_buffer_a_block_as_often_for_many_values_as_for_one(spark):
    from driftwise.operators.windows import rolling_stats

    rows = spark.range(100).select(F.col("id").alias("seq"), *[(F.col("id") * k % 17).cast("double").alias(f"x{k}") for k in range(1, 6)])
    plans = [rolling_stats(rows, {f"x{k}": F.col(f"x{k}") for k in range(1, n + 1)}, 10)._jdf.queryExecution().optimizedPlan().toString() for n in (1, 5)]
    assert [plan.count("Window [") for plan in plans] == [3, 3]


def test_detector_skips_only_tests_that_cannot_cut():
    """Every split that the window's bound would cut is still found, and few summaries need the full test."""
    tests = 0

    class Counted(Adwin):
        def _has_cut(self):
            nonlocal tests
            tests += 1
            return super()._has_cut()

    rng, det, alarms = np.random.default_rng(3), Counted(), 0
    for i in range(4000):
        wrong = float(rng.binomial(32, 0.2 if i // 1000 % 2 == 0 else 0.35))
        alarms += det.add(32, wrong, wrong - wrong * wrong / 32)
        assert not Adwin._has_cut(det) and det.width == sum(det.n)
    assert alarms >= 3 and tests < 2000
