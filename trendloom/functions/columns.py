"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Interest level of a single score (strict comparisons, tested in order).
INTEREST_LEVELS = [(80, "VERY_HIGH"), (60, "HIGH"), (40, "MEDIUM"), (20, "LOW")]
INTEREST_LEVEL_DEFAULT = "VERY_LOW"

# Severity of an absolute z-score.
SEVERITIES = [(3, "SEVERE"), (2, "MODERATE")]
SEVERITY_DEFAULT = "MILD"

# Two-sided 95% normal quantile used for forecast intervals.
Z_95 = 1.959963984540054


def ladder(value: Column, steps: Sequence[tuple[float, str]], default: str) -> Column:
    """Label ``value`` by the first ``(threshold, label)`` with ``value > threshold``.

    A null value matches no step and gets ``default``.
    """
    expr = None
    for threshold, label in steps:
        cond = value > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` that is null instead of failing on zero."""
    return F.try_divide(numerator, denominator)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation aggregate that is null for constant or short input.

    Only rows where both sides are non-null take part. Spark's ``corr`` raises
    on a zero-variance column under ANSI mode; this form returns null.
    """
    return F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    ).cast("double")


def week_timestamp(week: Column) -> Column:
    """The week's date at 00:00 UTC, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(week).cast("bigint") * F.lit(86400))


def as_date(value: str | date | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, date) else date.fromisoformat(str(value)))


def days_before(as_of: str | date | Column, days: int) -> Column:
    """``as_of - days`` as a date; folded to a literal by the optimizer."""
    return F.date_sub(as_date(as_of), days)


def top_k(df: DataFrame, metric: str, keys: Sequence[str], k: int | None) -> DataFrame:
    """Rows with the largest ``metric`` (nulls last), ties broken by ``keys`` ascending.

    With ``k`` the plan is a single ``TakeOrderedAndProject``: every partition
    keeps its own k best rows and only those reach the final merge.
    """
    ordered = df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(c).asc() for c in keys])
    return ordered if k is None else ordered.limit(k)


def one_decimal_text(value: Column) -> Column:
    """``value`` rounded half away from zero, written with exactly one decimal."""
    return F.round(value.cast("decimal(38,10)"), 1).cast("decimal(38,1)").cast("string")
