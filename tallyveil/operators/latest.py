"""Deduplicate by key without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key.

    Ties are broken by the greatest remaining columns, left to right with nulls lowest, so the
    result is deterministic. Unlike a ranking window, this aggregate lets each task reduce its input
    to one row per key before the shuffle.
    """
    other_cols = [column for column in rows.columns if column not in (*keys, *order)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(rows.columns)
