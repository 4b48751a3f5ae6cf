"""Numeric helpers: rounding, safe division, score ladders and score sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def r(col, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, as a double."""
    return F.round(_c(col), digits).cast("double")


def div(num, den) -> Column:
    """Division that gives NULL instead of failing on a zero denominator."""
    return F.try_divide(_c(num), _c(den))


def div0(num, den) -> Column:
    """Division that gives 0 on a zero or NULL denominator (metric convention)."""
    return F.coalesce(F.try_divide(_c(num).cast("double"), _c(den).cast("double")), F.lit(0.0))


def ladder(col, steps, op: str = ">", default=None) -> Column:
    """First matching step wins: ``steps`` is [(threshold, value), ...].

    ``op`` is '>' or '<' (value when col > threshold / col < threshold) and the
    result is ``default`` when none matches (NULL input matches none).
    """
    col = _c(col)
    expr = None
    for threshold, value in steps:
        cond = col > threshold if op == ">" else col < threshold
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default) if default is not None else expr


def hundredths_sum(terms) -> Column:
    """Add integer hundredths and divide once, so equal outcomes give equal doubles."""
    total = None
    for t in terms:
        total = t if total is None else total + t
    return (total / F.lit(100.0)).cast("double")


def points(cond: Column, hundredths: int) -> Column:
    """``hundredths`` when ``cond`` is true, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(hundredths)).otherwise(F.lit(0))


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL is not true), as a long."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")
