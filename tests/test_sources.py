"""Round trips of the file formats: ARFF feature files and tab-separated logs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

import pytest

from conftest import data_root
from driftwise.plans.ingest_jobs import ingest_display_log_table, ingest_display_log_tsv
from driftwise.sources.click_logs import MIXED_CATEGORICAL, MIXED_NUMERIC, read_table


def test_result_texts_come_back_as_written(spark):
    from driftwise.sources.results import read_results, write_results

    texts = ["<empty>", "", None, "\\<empty>", "\\\\<empty>", "a <empty>", "<empty>\n", ' "q", ']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    path = tempfile.mkdtemp(prefix="results-", dir="/tmp") + "/out"
    write_results(df, path)
    assert [r["t"] for r in read_results(spark, path, df.schema).orderBy("id").collect()] == texts


def test_tab_separated_log_ingests_like_the_table(spark):
    raw = read_table(spark, os.path.join(data_root(), "odd"), "display_log")
    work = tempfile.mkdtemp(prefix="tsv-", dir="/tmp")
    cols = ["label", *MIXED_NUMERIC, *MIXED_CATEGORICAL, "line_no"]
    as_text = raw.select(*[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) if c in MIXED_NUMERIC else F.col(c)
                           for c in cols])
    as_text.write.csv(f"{work}/tsv", sep="\t", header=False, nullValue="", emptyValue="")
    from_tsv = ingest_display_log_tsv(spark, f"{work}/tsv", f"{work}/out-tsv")
    from_table = ingest_display_log_table(spark, as_text, f"{work}/out-table")
    a = [tuple(r) for r in from_tsv.orderBy("seq").collect()]
    b = [tuple(r) for r in from_table.orderBy("seq").collect()]
    assert a == b and len(a) > 0
    counts = spark.read.parquet(f"{work}/out-tsv/counts").first()
    assert counts["rows_read"] == raw.count()
    assert counts["rows_read"] == counts["rows_quarantined"] + counts["repeats_dropped"] + counts["rows_clean"]


def test_ingest_rerun_replaces_output(spark):
    from driftwise.plans.ingest_jobs import ingest_impressions_table
    from driftwise.sources.click_logs import IMPRESSIONS_SCHEMA

    raw = spark.read.schema(IMPRESSIONS_SCHEMA).parquet(os.path.join(data_root(), "odd", "impressions.parquet"))
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    first = ingest_impressions_table(spark, raw, out).count()
    second = ingest_impressions_table(spark, raw, out).count()
    from driftwise.functions.columns import hour_digits_valid

    valid_ids = raw.filter(F.col("click").isin(0, 1) & hour_digits_valid("hour")).select("id").distinct().count()
    assert first == second == valid_ids
    reasons = {r[0] for r in spark.read.parquet(f"{out}/quarantine").select("reason").distinct().collect()}
    assert reasons <= {"click not 0 or 1", "hour not a valid YYMMDDHH"} and reasons


def test_result_texts_survive_the_files(spark):
    """Names made up for the test: empty, missing, with line breaks, quotes, commas and spaces."""
    import tempfile

    from driftwise.sources.results import read_results, write_results

    names = ["", None, "a\nb", 'say "x"', "a,b", " c "]
    rows = spark.createDataFrame(list(enumerate(names)), "run_id long, dataset string")
    path = tempfile.mkdtemp(prefix="results-", dir="/tmp") + "/long"
    write_results(rows, path)
    assert sorted(map(tuple, read_results(spark, path, rows.schema).collect())) == list(enumerate(names))


def test_text_logs_keep_every_record_accounted_for(spark, tmp_path):
    from driftwise.plans.ingest_jobs import load_text_logs
    from driftwise.sources.click_logs import DISPLAY_LOG_SCHEMA, IMPRESSIONS_SCHEMA

    def record(sep, schema, **fields):
        return sep.join(fields.get(name, "") for name in schema.fieldNames())

    # Records made up for the test: a quoted line break, spaces, a repeat, bad labels and a bad hour.
    good = dict(id="1", click="0", hour="26030200", device_model='"a ""b"",\nc"', site_id=" x ", line_no="1")
    lines = [good, good | {"line_no": "2"}, good | {"id": "2", "click": "", "line_no": "3"}, good | {"id": "3", "hour": "26133200", "line_no": "4"}]
    csv = "\n".join([",".join(IMPRESSIONS_SCHEMA.fieldNames()), *(record(",", IMPRESSIONS_SCHEMA, **x) for x in lines)])
    rows = [dict(label="1", I1="2.0", C1="u", line_no="1"), dict(label="1", I1="2.0", C1="u", line_no="5"), dict(label="7", line_no="6")]
    (tmp_path / "a.csv").write_text(csv + "\n")
    (tmp_path / "b.tsv").write_text("\n".join(record("\t", DISPLAY_LOG_SCHEMA, **x) for x in rows) + "\n")
    for _ in range(2):
        found = load_text_logs(spark, f"{tmp_path}/a.csv", f"{tmp_path}/b.tsv", f"{tmp_path}/clean").collect()
        assert sorted(map(tuple, found)) == [("display_log", 3, 1, 0, 1, 1), ("impressions", 4, 1, 1, 1, 1)]
    kept = spark.read.parquet(f"{tmp_path}/clean/impressions/clean").first()
    assert (kept["device_model"], kept["site_id"], kept["C14"]) == ('a "b",\nc', " x ", None)
