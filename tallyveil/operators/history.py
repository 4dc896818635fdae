"""Build validity periods from state history and count the periods active at a point in time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lead, lit, row_number, when


def build_validity_periods(
    states_df: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal states into (key, valid_from, valid_to, state) rows.

    ``states_df`` has one row per key and time. A null state means the key does not exist, so it
    closes a period without opening one. ``valid_to`` is exclusive, and null for an open period.

    To avoid sorting a hot key in a single task, periods are first computed per day. Only each day's
    first and last period can depend on other days, so only those share a partition across days.
    """
    day = col(time_col).cast("date")
    daily_window = Window.partitionBy(key, "_day").orderBy(time_col)
    daily_periods_df = (
        states_df.withColumn("_day", day)
        .withColumns(
            {
                "_first": row_number().over(daily_window) == 1,
                "_repeat": col(state_col).eqNullSafe(lag(state_col).over(daily_window)),
            }
        )
        .filter(col("_first") | ~col("_repeat"))
        .withColumn("_next", lead(time_col).over(daily_window))
    )

    # A day's interior periods are final and stay in their own partition. A day's first period may
    # just continue the previous day's last, which then ends at the next actual state change.
    is_interior = ~col("_first") & col("_next").isNotNull()
    cross_day_window = Window.partitionBy(key, "_settled_day")
    is_continuation = col("_first") & col(state_col).eqNullSafe(
        lag(state_col).over(cross_day_window.orderBy(time_col))
    )
    change_time = when(col("_continues"), col("_next")).otherwise(col(time_col))
    later_rows_window = cross_day_window.orderBy(desc(time_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        daily_periods_df.withColumn("_settled_day", when(is_interior, col("_day")))
        .withColumn("_continues", is_continuation)
        .withColumn(
            "valid_to", coalesce("_next", F.min(change_time).over(later_rows_window))
        )
        .filter(~col("_continues") & col(state_col).isNotNull())
        .select(key, col(time_col).alias("valid_from"), "valid_to", state_col)
    )


def count_active_periods(
    points_df: DataFrame,
    periods_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    counters: Mapping[str, Column],
) -> DataFrame:
    """Add to each point the number of periods with the same key that are active at ``time_col``.

    Periods have ``valid_from`` and an exclusive ``valid_to``, null while open. ``counters`` maps
    each output column to a predicate selecting the periods to count. Key matching is null-safe.

    A range join would pair every point of a key with every period. Instead, each period emits +1
    at its start and -1 at its end, and each point reads the running total. Totals are computed per
    day from an opening balance, so a hot key is spread over as many tasks as it has days.
    """
    boundaries_expr = "stack(2, valid_from, 1, valid_to, -1) AS (_moment, _sign)"
    deltas_df = (
        periods_df.filter("valid_to IS NULL OR valid_from < valid_to")
        .selectExpr("*", boundaries_expr)
        .filter("_moment IS NOT NULL")
        .groupBy(*keys, col("_moment").alias(time_col))
        .agg(
            *(
                F.sum(when(predicate, col("_sign"))).alias(name)
                for name, predicate in counters.items()
            )
        )
    )
    flagged_points_df = points_df.withColumn("_is_point", lit(True))
    timeline_df = flagged_points_df.unionByName(
        deltas_df, allowMissingColumns=True
    ).withColumn("_day", col(time_col).cast("date"))
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balances_df = (
        timeline_df.groupBy(*keys, "_day")
        .agg(
            F.max("_is_point").alias("_needed"),
            *(F.sum(name).alias(name) for name in counters),
        )
        .withColumns({name: F.sum(name).over(prior_days_window) for name in counters})
        .filter("_needed")
    )
    # Opening balances have a null time, so they sort first. Deltas at a point's exact time count.
    running_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    return (
        timeline_df.unionByName(opening_balances_df, allowMissingColumns=True)
        .withColumns(
            {
                name: coalesce(F.sum(name).over(running_window), lit(0))
                for name in counters
            }
        )
        .filter("_is_point")
        .select(*points_df.columns, *counters)
    )
