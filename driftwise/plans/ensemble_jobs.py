"""Jobs that prepare what an ensemble back-test consumes on the mixed log:
projected feature rows, the selection in force per row, bagging weights,
member subspaces and their repair after a selection change.

Features are addressed by index as in the ranking jobs: 0-12 are ``I1..I13``
(null or NaN read as 0) and 13-38 are ``C1..C26`` (null read as 'empty').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.functions.columns import missing_to_zero
from driftwise.operators import ensemble as ens
from driftwise.operators import selection as sel
from driftwise.operators.features import project_features as project_column
from driftwise.operators.ordering import ordered_prefix
from driftwise.plans.display_log_jobs import TOP_K, WINDOW, nominal_features, numeric_features
from driftwise.plans.materialize import broadcast_if_small, materialize
from driftwise.sources.click_logs import MIXED_CATEGORICAL, MIXED_NUMERIC, load_display_log_stream, read_table

# The selection the projection job keeps.
PROJECTED = [10, 1, 6, 4]
N_FEATURES = len(MIXED_NUMERIC) + len(MIXED_CATEGORICAL)


def _labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixed-log rows with label 0 or 1, every row kept as stored."""
    return read_table(spark, tables_dir, "display_log").filter(F.col("label").isin(0, 1))


def project_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's numeric features at the selected indices, ascending, with the label."""
    rows = _labelled_rows(spark, tables_dir)
    numeric = rows.select("line_no", "label", F.array(*[missing_to_zero(c) for c in MIXED_NUMERIC]).alias("_f"))
    return numeric.select("line_no", project_column(numeric, "_f", PROJECTED).alias("features"), "label")


_PROJ = ", ".join(f"CASE WHEN I{i + 1} IS NULL OR isnan(I{i + 1}) THEN 0.0 ELSE I{i + 1} END"
                  for i in sorted(set(PROJECTED)))
PROJECT_FEATURES_SQL = f"""SELECT line_no, [{_PROJ}] AS features, label FROM display_log WHERE label IN (0, 1)"""


def feature_texts() -> F.Column:
    """All 39 features of a row as text: numerics after imputation, nominals with null as 'empty'."""
    return F.array(*[c.cast("string") for _, c in numeric_features()], *[c for _, c in nominal_features()])


def selection_epochs(periodic: DataFrame, k: int) -> DataFrame:
    """(rows_seen, selected, epoch): epoch counts the changes up to and including each re-selection.

    The running count uses range-cut prefix sums, so no window spans the whole table.
    """
    flagged = periodic.select("rows_seen", "selected", F.col("changed").cast("int").alias("_c"),
                              F.lit(0).alias("_g"))
    with_before = ordered_prefix(flagged, ["_g"], "rows_seen", {"_before": F.col("_c")})
    return with_before.select("rows_seen", "selected", (F.col("_before") + F.col("_c")).cast("int").alias("epoch"))


def apply_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream row with the periodic selection in force, its epoch and its selected values.

    A set made after t rows applies from seq = t until the next one; the table of
    sets is broadcast when it is small.
    """
    stream = materialize(spark, load_display_log_stream(spark, tables_dir), "apply-sel-stream")
    periodic = sel.periodic_top_k(stream, numeric_features(), nominal_features(), TOP_K, WINDOW, WINDOW, label="label")
    epochs = materialize(spark, selection_epochs(periodic, TOP_K), "apply-sel-epochs")
    rows = stream.select("seq", "label", feature_texts().alias("_v"))
    applied = sel.apply_selections(rows, epochs, WINDOW, range(TOP_K),
                                   land=lambda ranges: broadcast_if_small(materialize(spark, ranges, "apply-sel-ranges")))
    return applied.select(
        "seq", "epoch", "selected", F.transform("selected", lambda i: F.col("_v")[i]).alias("values"), "label"
    )


# Ensemble parameters of the mixed-log jobs.
MEMBERS = 10
BAGGING_SEED = 1
PATCH_SIZE = 5
PATCH_SEED = 42
REPAIR_SEED = 1


def bagging_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poisson(1) multiplicity of every labelled row for each of 10 ensemble members."""
    return ens.bagging_weights(_labelled_rows(spark, tables_dir), "line_no", MEMBERS, 1.0, BAGGING_SEED)


def _feature_count(spark: SparkSession, tables_dir: str) -> int:
    """Features of the mixed log read off its stored schema (all columns but label and line_no)."""
    cols = read_table(spark, tables_dir, "display_log").columns
    return len([c for c in cols if c not in ("label", "line_no")])


def random_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random 5-feature subspace of each of 10 members over the mixed log's features."""
    members = spark.range(MEMBERS).select(F.col("id").cast("int").alias("member"))
    return ens.random_patches(members, _feature_count(spark, tables_dir), PATCH_SIZE, PATCH_SEED)


def repair_subspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair of ten round-robin member subspaces after the first periodic selection change.

    Member m holds {(5m + i) mod 39 : i = 0..4}. Weak and strong are the
    removed and added features of the first re-selection that changed the
    set; a member holding a weak feature is refilled, and flagged for a
    weight reset when half or more of its features were weak.
    """
    d = _feature_count(spark, tables_dir)
    stream = load_display_log_stream(spark, tables_dir)
    periodic = sel.periodic_top_k(stream, numeric_features(), nominal_features(), TOP_K, WINDOW, WINDOW, label="label")
    changes = sel.selection_changes(periodic)
    first = changes.orderBy("rows_seen").limit(1).select(F.col("removed").alias("_weak"), F.col("added").alias("_strong"))
    members = spark.range(MEMBERS).select(F.col("id").cast("int").alias("member")).withColumn(
        "features", F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(PATCH_SIZE - 1)),
                                             lambda i: F.pmod(F.col("member") * PATCH_SIZE + i, F.lit(d))))
    )
    paired = members.crossJoin(F.broadcast(first))
    return ens.repair_subspaces(paired, F.col("_weak"), F.col("_strong"), d, 1, 0.5, REPAIR_SEED)
