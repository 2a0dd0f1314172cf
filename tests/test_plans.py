"""Physical plans: no row-at-a-time Python, scans read only the columns a job
uses, and stream-range reads push their filter into the Parquet scan."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from driftwise.plans import impressions_jobs as imp


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _read_schemas(df) -> list[set[str]]:
    return [set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<([^\n]*)>", _formatted(df))]


def test_scans_read_only_used_columns(spark):
    tables = os.path.join(data_root(), "sf0.001")
    schemas = _read_schemas(imp.ctr_by_banner_position(spark, tables))
    assert schemas and all(s <= {"id", "click", "banner_pos", "line_no"} for s in schemas)
    schemas = _read_schemas(imp.local_ctr_series(spark, tables))
    assert schemas and all(s <= {"id", "click", "hour", "line_no"} for s in schemas)


def test_whole_rows_are_not_shuffled_to_drop_repeated_ids(spark):
    """Rows made up for the test: ids that come once, twice at different lines, or not at all."""
    from driftwise.sources.click_logs import first_delivery_by_id

    rows = spark.createDataFrame([("a", 3), ("b", 1), ("a", 2), (None, 4), ("c", None), ("b", 5), ("d", 6), ("c", 7)], "id string, line_no long")
    kept = first_delivery_by_id(rows.withColumn("site", F.concat("id", "line_no")))
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.id, r.line_no, r.site) for r in kept.collect()) == [("a", 2, "a2"), ("b", 1, "b1"), ("c", 7, "c7"), ("d", 6, "d6")]


def test_stream_range_reads_push_the_seq_filter(spark):
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), "plan-range")
    spark.range(10000).select(F.col("id").alias("seq"), (F.col("id") % 2).alias("label")) \
        .write.mode("overwrite").parquet(folder)
    block = spark.read.parquet(folder).filter((F.col("seq") >= 2000) & (F.col("seq") < 3000))
    plan = _formatted(block)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and "seq" in pushed.group(1)


def test_windows_are_ranked_without_joining_values(spark):
    """Values made up for the test. Ranks within a window need no join; the one left looks up where a search lands."""
    from driftwise.operators.selection import information_gain, numeric_bins, long_features

    rows = spark.range(300).select((F.col("id") % 3).alias("w"), (F.col("id") % 2).cast("int").alias("label"),
                                   F.when(F.col("id") % 7 > 0, F.col("id") % 11).cast("double").alias("x"))
    long = long_features(rows.withColumn("scope", F.col("w")), [(0, F.col("x"))], [], ["scope", "label"])
    plan = numeric_bins(long, ["scope"])._jdf.queryExecution().sparkPlan().toString()
    assert len(re.findall(r"Join", plan)) == 1
    got = {r["scope"]: r["ig"] for r in information_gain(rows, [(0, F.col("x"))], [], F.col("w")).collect()}
    for w in range(3):
        assert got[w] == pytest.approx(information_gain(rows.where(F.col("w") == w), [(0, F.col("x"))], []).first()["ig"])


def test_nominal_gains_shuffle_each_value_once(spark):
    """Values made up for the test, some missing and one column empty."""
    from driftwise.operators.selection import information_gain, nominal_gains

    rows = spark.range(500).select((F.col("id") % 5 == 0).cast("int").alias("label"), F.lit(None).cast("string").alias("none"),
                                   F.when(F.col("id") % 4 > 0, F.col("id") % 10).cast("string").alias("v"))
    features = [(0, F.col("v")), (1, F.col("none"))]
    gains = nominal_gains(rows, features, (0, 1))
    plan = gains._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2 and "Join" not in plan
    want = {r["feature"]: r["ig"] for r in information_gain(rows, [], features).collect()}
    assert {r["feature"]: r["ig"] for r in gains.collect()} == pytest.approx(want) and want[0] > 0


def test_token_signs_follow_the_digest_without_number_conversion(spark):
    from hashlib import md5

    from driftwise.functions.columns import token_sign

    df = spark.range(40).select(F.concat(F.lit("site="), "id").alias("t")).select("t", token_sign(F.col("t")).alias("sign"))
    assert "conv(" not in df._jdf.queryExecution().analyzed().toString()
    for r in df.collect():
        assert r["sign"] == (1.0 if int(md5(r["t"].encode()).hexdigest()[8:16], 16) % 2 == 0 else -1.0)


def test_hashed_tokens_follow_their_digests_whatever_repeats(spark):
    from driftwise.functions.columns import token_hash, token_sign
    from driftwise.operators.features import hashed_token_columns

    df = spark.range(60).select("id", (F.col("id") % 3).alias("a"), F.when(F.col("id") % 4 > 0, F.concat(F.lit("é"), "id")).alias("b"))
    tokens = [("a", F.col("a")), ("b", F.col("b"))]
    hashed = hashed_token_columns(df, tokens, 7)
    texts = [F.concat(F.lit(f"{t}="), F.coalesce(v.cast("string"), F.lit("nan"))) for t, v in tokens]
    facts = [x for t in texts for x in (token_hash(t) % 7, token_sign(t))]
    for _, got, bucket, sign, other, its in hashed.select("id", "hashed", *facts).collect():
        expected = [0.0] * 7
        expected[bucket] += sign
        expected[other] += its
        assert got == expected
    # One pass over whole batches: no digest of every row's tokens is left in the plan.
    assert "md5" not in hashed._jdf.queryExecution().executedPlan().toString()


def test_all_files_share_a_block_of_a_landed_feature_stream(spark, tmp_path):
    from driftwise.plans.materialize import land_striped

    land_striped(spark.range(20000).select((19999 - F.col("id")).alias("seq")), str(tmp_path / "s"), partitions=8)
    back = spark.read.parquet(str(tmp_path / "s"))
    assert back.count() == back.distinct().count() == 20000
    per_file = back.where("seq >= 5000 AND seq < 10000").groupBy(F.input_file_name()).count().collect()
    assert len(per_file) == 8
    assert max(r["count"] for r in per_file) <= 1024
