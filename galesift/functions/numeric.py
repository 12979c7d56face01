"""Helpers for missing values and rounding.

Spark treats NaN as greater than every number, so ``NaN > 0.1`` is true. NaN inputs are therefore
converted to null before any rule is applied.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 9


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Return false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def null_to_false(condition: Column | str) -> Column:
    """Coalesce a null condition, such as one with a null operand, to false."""
    return F.coalesce(condition, F.lit(False))


def null_to_zero(count: Column | str) -> Column:
    return F.coalesce(count, F.lit(0))


def round_aggregate(value: Column | str) -> Column:
    """Round a sum or mean to nine decimal places, since the remaining digits depend on row order."""
    return F.round(value, DECIMALS)
