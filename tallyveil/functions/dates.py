"""Date and time expressions whose results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, month, trunc, year


def month_start(column: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` column to the first day of its month."""
    return trunc(col(column).cast("date"), "month")


def month_number(column: Column | str) -> Column:
    """Return ``12 * year + month``, so subtracting two values gives calendar months elapsed."""
    return year(column) * 12 + month(column)


def timestamp_ntz_literal(iso_string: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO string, such as ``2024-01-01``."""
    return lit(iso_string).cast("timestamp_ntz")


def epoch_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since 1970-01-01."""
    seconds = (col(column) - timestamp_ntz_literal("1970-01-01")).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")
