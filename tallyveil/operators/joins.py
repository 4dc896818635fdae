"""Equi-joins that are robust to skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyveil.storage.scratch import materialize


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on same-named keys so that adaptive query execution can always split a hot key.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and the
    next operator does not rely on the join's partitioning. Joining to an aggregate on its grouping
    key, or grouping by the join key afterwards, silently disables the split and sends every row of
    the hot key to one task. Wrapping the keys in an expression forces a dedicated shuffle for the
    join. Spark still broadcasts a side that it measures to be small.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; ``condition`` is an additional
    join predicate. Null keys never match.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_matched_{key}" for key in join_keys}
    not_null_filter = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    if how in ("inner", "left_semi"):
        left_df = left_df.filter(not_null_filter)
    right_df = right_df.filter(not_null_filter).withColumnsRenamed(right_aliases)
    predicates = [
        expr(f"{_identity_expr(key)} = {_identity_expr(right_aliases[key])}")
        for key in join_keys
    ]
    if condition is not None:
        predicates.append(condition)
    return left_df.join(right_df, predicates, how).drop(*right_aliases.values())


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column for whether each row's key is in ``lookup_df``, without join fan-out."""
    lookup_keys_df = lookup_df.select(on).distinct().withColumn(flag_col, lit(True))
    return skew_join(df, lookup_keys_df, on, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def find_unmatched_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys of ``df`` that are missing from ``lookup_df``.

    The result is materialized so that Spark knows its size: joining it back to ``df`` uses a
    broadcast when it is small and falls back to a shuffle otherwise.
    """
    keys_df = df.select(key).filter(col(key).isNotNull()).distinct()
    lookup_keys_df = lookup_df.select(key).distinct().withColumn("_found", lit(True))
    # Spark would push an anti join below the ``distinct``, shuffling every row's key.
    unmatched_df = keys_df.join(lookup_keys_df, key, "left").filter("_found IS NULL")
    return materialize(unmatched_df.select(key), "unmatched")


def _identity_expr(key: str) -> str:
    return f"CASE WHEN {key} IS NOT NULL THEN {key} END"
