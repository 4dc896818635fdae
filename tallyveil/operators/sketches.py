"""Fixed-size, mergeable summaries based on Spark's built-in sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from tallyveil.operators.joins import skew_join
from tallyveil.storage.scratch import materialize

# 2**14 registers: at most about 8 KB per sketch, with a standard error under 1%.
HLL_BITS = 14

# With this many counters, the error in a count is at most 0.2% of the total rows.
TRACKED_KEYS = 1_500

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Decimals with up to this many digits round-trip through double without loss.
DOUBLE_DIGITS = 15

MERGE_GROUPS = 512


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate a column's non-null integers into a HyperLogLog sketch."""
    return hll_sketch_agg(column, HLL_BITS)


def distinct_estimate(sketch_col: Column | str) -> Column:
    """Aggregate ``distinct_sketch`` results into an estimated distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col, allowDifferentLgConfigK=True))


def group_for_sketch_merge(df: DataFrame) -> GroupedData:
    """Group the input partitions so that a table-wide sketch is merged in two levels.

    Otherwise a single task would have to fetch one sketch from every scan task.
    """
    merge_group = (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
    return df.select("*", merge_group).groupBy("_merge_group")


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find keys estimated to account for at least ``min_share`` of the rows.

    Returns (column_name, key_value, row_estimate, total_rows). Makes a single pass with a
    frequent-items sketch; only sketches are shuffled. Null keys are ignored.
    """
    sketches_df = group_for_sketch_merge(
        df.select(col(column).alias("key")).dropna()
    ).agg(
        expr(f"approx_top_k_accumulate(key, {TRACKED_KEYS})").alias("sketch"),
        count("*").alias("rows"),
    )
    merged_df = sketches_df.groupBy(lit(column).alias("column_name")).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))"
    return merged_df.selectExpr(
        "column_name", f"{top_k_expr} AS (key_value, row_estimate)", "total_rows"
    ).filter(col("row_estimate") >= col("total_rows") * min_share)


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return (group_cols, point, count, quantile) for each percentile of a non-null decimal column.

    Each quantile is a value present in the data. Spark's quantile summary stores doubles, so if a
    result exceeds double precision, a second pass recovers the original decimal.
    """
    fractions = [percent / 100 for percent in percentiles]
    summary_df = df.groupBy(*group_cols).agg(
        count("*").alias("count"),
        percentile_approx(amount_col, fractions, QUANTILE_ACCURACY).alias("quantile"),
    )
    pairs = inline(arrays_zip(lit(list(percentiles)).alias("point"), "quantile"))
    output_cols = [*group_cols, "point", "count", "quantile"]
    quantiles_df = materialize(
        summary_df.select(*group_cols, "count", pairs).select(output_cols), "quantiles"
    )
    lossless_limit = 10 ** (DOUBLE_DIGITS - df.schema[amount_col].dataType.scale)
    if quantiles_df.filter(F.abs("quantile") >= lossless_limit).isEmpty():
        return quantiles_df

    def add_join_key(input_df: DataFrame, value_col: str) -> DataFrame:
        double_value = col(value_col).cast("double").alias("near")
        return input_df.withColumn("_key", struct(*group_cols, double_value))

    values_df = add_join_key(df, amount_col).select("_key", amount_col)
    matched_df = skew_join(values_df, add_join_key(quantiles_df, "quantile"), "_key")
    return matched_df.groupBy(output_cols[:-1]).agg(F.min(amount_col).alias("quantile"))
