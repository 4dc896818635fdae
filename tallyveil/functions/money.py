"""Exact decimal arithmetic. Monetary amounts are never cast to floating point before summing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

TOTAL_TYPE = "decimal(38,4)"
HIGH_SCALE_TOTAL_TYPE = "decimal(38,6)"


def total(amount: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Return the exact sum of the non-null values, or null if there are none."""
    return F.sum(amount).cast(data_type)


def sum_or_zero(amount: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Return the exact sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(data_type)


def average(amount: Column | str, count: Column | str) -> Column:
    """Return ``amount / count`` rounded to six decimals (HALF_UP), or null if ``count`` is 0."""
    return try_divide(amount, count).cast(HIGH_SCALE_TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return a share or growth rate as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
