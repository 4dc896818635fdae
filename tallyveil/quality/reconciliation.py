"""Reconcile line item amounts against the sales mart and order header totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tallyveil.functions.dates import month_start
from tallyveil.functions.money import total
from tallyveil.operators.joins import skew_join


def reconcile_line_sales(
    orders_df: DataFrame, lines_df: DataFrame, dim_df: DataFrame
) -> DataFrame:
    """Compare staging and mart net sales by ship month and join outcome.

    A line item's weight is its join fan-out in the mart: one per matching pair of order header and
    customer dimension row. Weights come from counts, so the duplicate rows are never generated.
    """
    dim_counts_df = dim_df.groupBy("customer_key").agg(
        count("*").alias("customer_rows")
    )
    weights_df = (
        skew_join(
            orders_df.select("order_key", "customer_key"),
            dim_counts_df,
            "customer_key",
            "left",
        )
        .groupBy("order_key")
        .agg(F.sum(coalesce("customer_rows", lit(1))).alias("weight"))
    )
    sales_df = lines_df.groupBy(
        "order_key", month_start("ship_date").alias("ship_month")
    ).agg(count("*").alias("lines"), F.sum("net_amount").alias("net"))
    weight = coalesce("weight", lit(0))
    join_outcome = (
        when(col("order_key").isNull(), "null_key")
        .when(weight == 0, "no_order")
        .when(weight == 1, "once")
        .otherwise("multiplied")
    )
    return (
        sales_df.join(weights_df, "order_key", "left")
        .groupBy("ship_month", join_outcome.alias("fate"))
        .agg(
            F.sum("lines").alias("line_count"),
            total("net").alias("staged_net"),
            total(col("net") * weight).alias("mart_net"),
        )
    )


def find_mismatched_totals(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return orders whose total does not reconcile with their lines plus tax, within one cent."""
    amount_with_tax = col("net_amount") * (1 + col("tax"))
    is_complete = count(amount_with_tax) == count("*")
    line_totals_df = lines_df.groupBy("order_key").agg(
        count("*").alias("line_count"),
        when(is_complete, total(amount_with_tax, "decimal(38,2)")).alias("line_total"),
    )
    finding = (
        when(col("line_count").isNull(), "no_lines")
        .when(expr("line_total IS NULL OR total_price IS NULL"), "incomplete")
        .when(expr("abs(line_total - total_price) > 0.01"), "mismatch")
    )
    return (
        skew_join(orders_df, line_totals_df, "order_key", "left")
        .select(
            "order_key",
            "total_price",
            coalesce("line_count", lit(0)).alias("line_count"),
            "line_total",
            finding.alias("finding"),
        )
        .filter("order_key IS NOT NULL AND finding IS NOT NULL")
    )
