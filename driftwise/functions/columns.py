"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and pushes down where Catalyst can push it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest probability distance from 0 and 1 used when a loss takes a logarithm.
LOG_LOSS_EPS = 1e-15


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_probability(p: str | Column, eps: float = LOG_LOSS_EPS) -> Column:
    """p clipped to [eps, 1 - eps]."""
    return F.least(F.greatest(col(p), F.lit(eps)), F.lit(1.0 - eps))


def predicted_class(p: str | Column, threshold: float = 0.5) -> Column:
    """1 when p is at least the threshold, else 0."""
    return F.when(col(p) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def is_correct(p: str | Column, label: str | Column, threshold: float = 0.5) -> Column:
    """1.0 when the predicted class equals the label, else 0.0."""
    return F.when(predicted_class(p, threshold) == col(label), F.lit(1.0)).otherwise(F.lit(0.0))


def error01(p: str | Column, label: str | Column, threshold: float = 0.5) -> Column:
    """0/1 prediction error: 1 when the predicted class differs from the label."""
    return F.when(predicted_class(p, threshold) != col(label), F.lit(1)).otherwise(F.lit(0))


def log_loss_term(p: str | Column, label: str | Column, eps: float = LOG_LOSS_EPS) -> Column:
    """Natural-log loss of one prediction, p clipped away from 0 and 1."""
    q = clip_probability(p, eps)
    return F.when(col(label) == 1, -F.log(q)).otherwise(-F.log(F.lit(1.0) - q))


def hour_digits_valid(hour: str | Column) -> Column:
    """True when the text is eight digits YYMMDDHH naming a real date and hour in 20YY."""
    h = col(hour)
    return (
        h.isNotNull()
        & h.rlike("^[0-9]{8}$")
        & F.try_to_timestamp(F.concat(F.lit("20"), h), F.lit("yyyyMMddHH")).isNotNull()
    )


def hour_timestamp(hour: str | Column) -> Column:
    """YYMMDDHH text read as a timestamp (null when not valid)."""
    h = col(hour)
    return F.when(h.rlike("^[0-9]{8}$"), F.try_to_timestamp(F.concat(F.lit("20"), h), F.lit("yyyyMMddHH")))


def token_hash(token: Column) -> Column:
    """First 32 bits of the token's MD5 digest as a non-negative integer.

    MD5 is used on purpose: any engine can recompute it, so feature files built
    here can be checked or extended elsewhere with identical bucket numbers.
    """
    return F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint")


def token_sign(token: Column) -> Column:
    """+1.0 or -1.0 from the next 32 bits of the token's MD5 digest."""
    last_digit = F.substring(F.md5(token), 16, 1)
    return F.when(last_digit.isin(*"02468ace"), F.lit(1.0)).otherwise(F.lit(-1.0))


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def missing_to_zero(c: str | Column) -> Column:
    """Null or NaN becomes 0.0."""
    x = col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x).cast("double")


def normalized_selector(c: str | Column) -> Column:
    """Selector name trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


# Display labels of the feature selectors, as shown in method names of reports.
SELECTOR_LABELS = {
    "none": "none",
    "static_topk": "static top-k",
    "online_ranking": "online ranking",
    "drift_aware_selector": "drift-aware selector",
    "drift_aware_srp": "drift-aware SRP",
}


def selector_label(normalized: str | Column) -> Column:
    """Display label of a normalized selector name; unknown names show underscores as spaces."""
    s = col(normalized)
    expr = None
    for key, label in SELECTOR_LABELS.items():
        expr = (F.when(s == key, F.lit(label)) if expr is None else expr.when(s == key, F.lit(label)))
    return expr.otherwise(F.regexp_replace(s, "_", " "))


def method_name(model: str | Column, selector: str | Column) -> Column:
    """'<model> <selector label>' from a raw selector value."""
    return F.concat(col(model), F.lit(" "), selector_label(normalized_selector(selector)))


def unit_hash(*parts: Column) -> Column:
    """Uniform double in [0, 1) derived from a hash of the parts.

    Draws made this way depend only on their inputs, never on partitioning or
    task order, so a recomputed partition draws the same numbers.
    """
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
