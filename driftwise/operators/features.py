"""Feature construction for click streams: imputation, calendar and cross
features, signed feature hashing, rolling per-key and whole-stream statistics,
and projection onto a selected feature set."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwise.functions.columns import missing_to_zero
from driftwise.operators.ordering import DEFAULT_BLOCK, TRAILING_BLOCK, keyed_history
from driftwise.operators.windows import rolling_stats, row_delta
from driftwise.sources.click_logs import CATEGORICAL_LOG_COLUMNS, MIXED_CATEGORICAL, MIXED_NUMERIC

# Names of the calendar features, in feature-file order.
CALENDAR_FEATURES = ["hour_of_day", "day_of_week", "is_weekend", "time_of_day", "day_of_month"]
# Rolling features of the categorical log, in feature-file order.
CATEGORICAL_ROLLING = ["site_ctr_rolling", "app_ctr_rolling", "site_freq_rolling", "site_freq_delta"]
# Columns crossed with the hour of day, and the names of the crosses.
HOUR_CROSSES = [("site_id", "site_x_hour"), ("app_id", "app_x_hour"), ("device_type", "device_x_hour")]


def impute(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], fill: str = "empty") -> DataFrame:
    """Numeric null or NaN becomes 0; categorical null becomes ``fill``."""
    cols = []
    for c in df.columns:
        if c in numeric:
            cols.append(missing_to_zero(c).alias(c))
        elif c in categorical:
            cols.append(F.coalesce(F.col(c), F.lit(fill)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def calendar_features(df: DataFrame, hour_col: str = "hour") -> DataFrame:
    """From ``YYMMDDHH``: hour of day, day of month, day of week (Monday 0),
    weekend flag (day of week >= 5) and time of day (6-hour blocks 0..3), as doubles."""
    h = F.col(hour_col)
    hod = F.substring(h, 7, 2).cast("int")
    dow = F.weekday(F.to_date(F.concat(F.lit("20"), F.substring(h, 1, 6)), "yyyyMMdd"))
    return df.select(
        "*",
        hod.cast("double").alias("hour_of_day"),
        dow.cast("double").alias("day_of_week"),
        F.when(dow >= 5, 1.0).otherwise(0.0).alias("is_weekend"),
        F.floor(hod / 6).cast("double").alias("time_of_day"),
        F.substring(h, 5, 2).cast("int").cast("double").alias("day_of_month"),
    )


def cross_token_value(value: str | Column, hour_of_day: str | Column) -> Column:
    """``<value>_h<hour>`` with the hour unpadded; a null value reads 'nan'."""
    v = F.col(value) if isinstance(value, str) else value
    h = F.col(hour_of_day) if isinstance(hour_of_day, str) else hour_of_day
    return F.concat(F.coalesce(v.cast("string"), F.lit("nan")), F.lit("_h"), h.cast("int").cast("string"))


def _signed_buckets(n: int):
    """Sums of token signs in ``n`` buckets, for arrays of equally many tokens; each distinct token of a batch is digested once."""

    def scatter(tokens: pa.Array) -> pa.Array:
        codes = tokens.flatten().dictionary_encode()
        digests = b"".join(md5(t.encode(), usedforsecurity=False).digest()[:8] for t in codes.dictionary.to_pylist())
        first, second = np.frombuffer(digests, ">u4").reshape(-1, 2).T
        at, rows = codes.indices.to_numpy(), len(tokens)
        start = np.repeat(np.arange(rows) * n, len(at) // max(rows, 1))
        sums = np.bincount(start + (first % n)[at], np.where(second % 2, -1.0, 1.0)[at], rows * n)
        return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * n), pa.array(sums))

    scatter.__annotations__ = {"tokens": pa.Array, "return": pa.Array}
    return F.arrow_udf(scatter, "array<double>")


def hashed_token_columns(df: DataFrame, tokens: Sequence[tuple[str, Column]], n: int = 100,
                         null_text: str = "nan", name: str = "hashed") -> DataFrame:
    """Signed hashing of ``name=value`` tokens into an array of ``n`` doubles.

    Each token adds +1 or -1 (``token_sign``) to one bucket (``token_hash`` mod
    ``n``); a null value reads ``null_text``. Logs repeat their values, so tokens
    are digested in Arrow batches, where each distinct one costs a digest.
    """
    toks = [F.concat(F.lit(f"{t}="), F.coalesce(v.cast("string"), F.lit(null_text))) for t, v in tokens]
    return df.withColumn(name, _signed_buckets(n)(F.array(*toks)))


def rolling_ctr_and_frequency(stream: DataFrame, key: str, label: str, n: int, prefix: str,
                              block: int = DEFAULT_BLOCK) -> DataFrame:
    """(seq, <prefix>_ctr_rolling, <prefix>_freq_rolling): mean label over the
    previous up to ``n`` rows of the same key (0 if none) and min(earlier rows, n)."""
    hist = keyed_history(stream.select("seq", key, label), key, "seq", {"y": F.col(label)}, n, block)
    cnt = F.least(F.col("_kpos"), F.lit(n))
    return hist.select(
        "seq",
        F.when(cnt > 0, F.col("y_prev") / cnt).otherwise(F.lit(0.0)).alias(f"{prefix}_ctr_rolling"),
        cnt.cast("double").alias(f"{prefix}_freq_rolling"),
    )


def hashed_categories(rows: DataFrame, n_hash: int = 100) -> DataFrame:
    """Adds ``hashed``: the categorical log's 21 columns and three hour crosses; needs ``hour_of_day``."""
    tokens = [(c, F.col(c)) for c in CATEGORICAL_LOG_COLUMNS]
    tokens += [(name, cross_token_value(c, "hour_of_day")) for c, name in HOUR_CROSSES]
    return hashed_token_columns(rows, tokens, n_hash, "nan")


def categorical_log_features(stream: DataFrame, n_hash: int = 100, window: int = 1000,
                             block: int = DEFAULT_BLOCK) -> DataFrame:
    """The 109-feature stream of the categorical log.

    Five calendar features, rolling site and app click rates, the site's
    rolling frequency and its change from the previous stream row, and
    ``n_hash`` signed hash buckets of 24 tokens (21 categorical columns and
    three hour crosses). ``class`` is the click.
    """
    cal = calendar_features(stream)
    site = rolling_ctr_and_frequency(stream, "site_id", "click", window, "site", block)
    app = rolling_ctr_and_frequency(stream, "app_id", "click", window, "app", block).drop("app_freq_rolling")
    feats = cal.join(site, "seq").join(app, "seq")
    feats = row_delta(feats, "site_freq_rolling", "seq", "site_freq_delta", min(block, TRAILING_BLOCK))
    feats = hashed_categories(feats, n_hash)
    return feats.select("seq", *CALENDAR_FEATURES, *CATEGORICAL_ROLLING, "hashed", F.col("click").alias("class"))


def mixed_log_features(stream: DataFrame, rolling: bool = True, n_hash: int = 100, window: int = 1000,
                       rolling_cols: Sequence[str] = ("I1", "I2", "I3", "I4", "I5"),
                       block: int = TRAILING_BLOCK) -> DataFrame:
    """The 128-feature stream of the mixed log (113 without rolling statistics).

    Numerics are imputed (null or NaN to 0) and kept as ``num_Ij``; for the
    rolling columns the mean, sample standard deviation and delta over the
    previous ``window`` rows of the whole stream; categorical columns (null to
    'empty') are hashed into ``n_hash`` signed buckets. ``class`` is the label.
    """
    imp = impute(stream, MIXED_NUMERIC, MIXED_CATEGORICAL, "empty")
    base = imp.select("seq", "label", *[F.col(c).alias(f"num_{c}") for c in MIXED_NUMERIC], *MIXED_CATEGORICAL)
    names = [f"num_{c}" for c in MIXED_NUMERIC]
    if rolling:
        base = rolling_stats(base, {c: F.col(f"num_{c}") for c in rolling_cols}, window, "seq", block)
        for c in rolling_cols:
            base = base.withColumnRenamed(f"{c}_mean", f"{c}_rolling_mean").withColumnRenamed(
                f"{c}_std", f"{c}_rolling_std")
            names += [f"{c}_rolling_mean", f"{c}_rolling_std", f"{c}_delta"]
    hashed_name = "hashed" if rolling else "hashed_C"
    base = hashed_token_columns(base, [(c, F.col(c)) for c in MIXED_CATEGORICAL], n_hash, "empty", hashed_name)
    return base.select("seq", *names, hashed_name, F.col("label").alias("class"))


def assemble_features(named: Sequence[str], hashed: str | None = None) -> Column:
    """One ``array<double>`` of the named numeric columns followed by the hashed block."""
    head = F.array(*[F.col(c).cast("double") for c in named])
    return F.concat(head, F.col(hashed)) if hashed else head


def project_features(df: DataFrame, features: str, selected: Sequence[int] | None) -> Column:
    """Values of the ``features`` array at the selected indices in ascending
    order (duplicates ignored); all of them when ``selected`` is None."""
    if selected is None:
        return F.col(features)
    idx = sorted(set(int(i) for i in selected))
    return F.array(*[F.col(features)[i] for i in idx])
