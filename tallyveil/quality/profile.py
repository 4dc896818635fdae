"""Source profiling: key statistics, column statistics and load delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    struct,
)
from pyspark.sql.types import StringType

from tallyveil.functions.dates import month_start
from tallyveil.functions.text import identifier
from tallyveil.operators.frames import aggregate_to_rows
from tallyveil.operators.ranking import exact_percentiles
from tallyveil.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    group_for_sketch_merge,
)
from tallyveil.sources.tables import LOADED_AT


def key_summary(df: DataFrame, key: str) -> DataFrame:
    """Summarize row count, null and distinct key counts, key range and last load in one row."""
    loaded_at = col(LOADED_AT) if LOADED_AT in df.columns else lit(None)
    return df.agg(
        count("*").alias("row_count"),
        (count("*") - count(key)).alias("null_keys"),
        count_distinct(key).alias("distinct_keys"),
        F.min(key).cast("bigint").alias("min_key"),
        F.max(key).cast("bigint").alias("max_key"),
        F.max(loaded_at.cast("timestamp_ntz")).alias("last_loaded_at"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, empty-string and approximate distinct counts per column in one pass.

    Values are hashed first to support every data type and to count empty strings, which
    the sketch would otherwise skip.
    """
    projections = []
    partial_aggs = [count("*").alias("rows")]
    final_aggs = []
    for i, field in enumerate(df.schema):
        name = identifier(field.name)
        is_empty = f"{name} = ''" if isinstance(field.dataType, StringType) else "false"
        projections += [
            f"nvl2({name}, xxhash64({name}), NULL) AS hash_{i}",
            f"{is_empty} AS empty_{i}",
        ]
        partial_aggs += [
            count(f"hash_{i}").alias(f"values_{i}"),
            count_if(f"empty_{i}").alias(f"empty_{i}"),
            distinct_sketch(f"hash_{i}").alias(f"sketch_{i}"),
        ]
        final_aggs.append(
            struct(
                lit(field.name).alias("column_name"),
                expr("coalesce(sum(rows), 0) AS row_count"),
                expr(f"coalesce(sum(rows - values_{i}), 0) AS null_count"),
                expr(f"coalesce(sum(empty_{i}), 0) AS empty_count"),
                distinct_estimate(f"sketch_{i}").alias("distinct_estimate"),
            )
        )
    partial_df = group_for_sketch_merge(df.selectExpr(*projections)).agg(*partial_aggs)
    return aggregate_to_rows(partial_df, final_aggs)


def load_delays(df: DataFrame, event_date_col: str) -> DataFrame:
    """Compute exact percentiles of the days from ``event_date_col`` to load, per load month."""
    delay_days = datediff(col(LOADED_AT).cast("date"), col(event_date_col).cast("date"))
    histogram_df = (
        df.filter(col(event_date_col).isNotNull())
        .groupBy(month_start(LOADED_AT).alias("load_month"), delay_days.alias("delay"))
        .count()
    )
    return exact_percentiles(
        histogram_df,
        ["load_month"],
        "delay",
        {"median_days": 50, "p99_days": 99, "max_days": 100},
        F.sum("count").alias("row_count"),
    )
