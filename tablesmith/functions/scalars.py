"""Scalar column helpers: bands, safe arithmetic, row folds, weekend flags."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: under 18, 18 to 64, 65 and over; a NULL age is unknown.
AGE_BANDS = [(None, 18, "minor"), (18, 65, "adult"), (65, None, "senior")]


def band(col: Column, bands: Sequence[tuple[float | None, float | None, str]], unknown: str = "unknown") -> Column:
    """Label a value by half-open ranges ``[low, high)``; NULL gets ``unknown``."""
    expr = F.when(col.isNull(), F.lit(unknown))
    for low, high, label in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (col >= low)
        if high is not None:
            cond = cond & (col < high)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(unknown))


def age_band(col: Column) -> Column:
    return band(col, AGE_BANDS)


def safe_divide(numerator: Column, denominator: Column, integral: bool = False) -> Column:
    """Quotient, NULL on a zero or NULL divisor; ``integral`` truncates toward zero."""
    q = F.try_divide(numerator, denominator)
    return q.try_cast("long") if integral else q


def row_sum(cols: Sequence[Column]) -> Column:
    """Sum across columns of one row; any NULL gives NULL."""
    return reduce(lambda a, b: a + b, cols)


def is_weekend(col: Column) -> Column:
    """Saturday or Sunday in the session time zone."""
    return F.dayofweek(col).isin(1, 7)


def exact_sum(col: str) -> Column:
    """Sum of doubles that does not depend on the order of rows, as a double.

    Amounts are added as decimals with eleven digits after the point; a sum with
    an amount too large for that (from 10^17 on), or one that is no number, is a
    plain double sum.
    """
    small = F.when(F.abs(col) < 1e17, F.col(col)).cast("decimal(28,11)")
    return F.when(F.count(small) == F.count(col), F.sum(small).cast("double")).otherwise(F.sum(col))
