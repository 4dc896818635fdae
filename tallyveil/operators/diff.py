"""Compare two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from tallyveil.functions.money import sum_or_zero
from tallyveil.operators.frames import labelled


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key: str, amount_col: str
) -> DataFrame:
    """Return (key, difference, old_rows, new_rows, amount_change) for keys whose rows differ.

    The comparison is null-safe, covers all columns and takes duplicates into account. Identical
    rows are counted rather than joined, so a hot key cannot cause a join explosion.
    """
    combined_df = labelled(old_df, old_rows=1, new_rows=0).unionByName(
        labelled(new_df, old_rows=0, new_rows=1)
    )
    count_aggs = [F.sum(name).alias(name) for name in ("old_rows", "new_rows")]
    count_delta = col("new_rows") - col("old_rows")
    per_key_df = (
        combined_df.groupBy(old_df.columns)
        .agg(*count_aggs)
        .groupBy(key)
        .agg(
            bool_or(count_delta != 0).alias("differs"),
            sum_or_zero(col(amount_col) * count_delta).alias("amount_change"),
            *count_aggs,
        )
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return per_key_df.filter("differs").select(
        key, change_type.alias("difference"), "old_rows", "new_rows", "amount_change"
    )
