"""Compute ranks and percentiles without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tallyveil.operators.joins import skew_join

SHARDS = 4096


def top_n_with_total(
    df: DataFrame, group_cols: Sequence[str], item_col: str, amount_col: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` items by amount per group, with ``rank`` and ``group_total``.

    Ties are broken by ascending item. Each group is hashed into shards that emit only their top
    items and subtotal, so the final ranking sees at most ``SHARDS * limit`` rows per group.
    """
    sort_order = [desc(amount_col), asc(item_col)]
    shard_window = Window.partitionBy(*group_cols, "_shard")
    candidates_df = (
        df.withColumn("_shard", pmod(xxhash64(item_col), lit(SHARDS)))
        .withColumns(
            {
                "_place": row_number().over(shard_window.orderBy(*sort_order)),
                "_subtotal": F.sum(amount_col).over(shard_window),
            }
        )
        .filter(col("_place") <= limit)
    )
    group_window = Window.partitionBy(*group_cols)
    return candidates_df.select(
        *df.columns,
        row_number().over(group_window.orderBy(*sort_order)).alias("rank"),
        F.sum(when(col("_place") == 1, col("_subtotal")))
        .over(group_window)
        .alias("group_total"),
    ).filter(col("rank") <= limit)


def exact_percentiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact percentiles per group using the nearest-rank method.

    ``histogram_df`` has one row per group and value, with its ``count``, so only distinct values
    are sorted. ``percentiles`` maps output column names to percentages. ``extra_aggs`` are computed
    in the same aggregation.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "_reached": F.sum("count").over(group_window.orderBy(value)),
            "_all": F.sum("count").over(group_window),
        }
    )
    percentile_aggs = [
        F.min(when(col("_reached") * 100 >= col("_all") * percent, col(value))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return cumulative_df.groupBy(*group_cols).agg(*percentile_aggs, *extra_aggs)


def rank_by_probability(
    df: DataFrame, probability_col: str, rank_col: str
) -> DataFrame:
    """Rank all rows from 1 by descending probability, rounded to four decimals; ties share a rank.

    Only the per-value counts are sorted, which is at most 10,001 rows.
    """
    binned_df = df.withColumn(
        "_step", F.round(col(probability_col) * 10_000).cast("int")
    )
    higher_bins_window = Window.orderBy(desc("_step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks_df = (
        binned_df.groupBy("_step")
        .count()
        .select(
            "_step",
            (coalesce(F.sum("count").over(higher_bins_window), lit(0)) + 1).alias(
                rank_col
            ),
        )
    )
    return skew_join(binned_df, ranks_df, "_step").drop("_step")
