"""Sales per customer and month, the grain that most reports start from.

Pre-aggregating removes skew: even a hot customer key with a third of all orders has at most one
row per month, so downstream joins and windows by customer are balanced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tallyveil.functions.money import TOTAL_TYPE, total
from tallyveil.models.project import DIMENSION, ORDER_TOTALS
from tallyveil.storage.scratch import materialize


def sales_per_customer(order_totals: DataFrame, period_col: str) -> DataFrame:
    """Aggregate ``order_count``, ``priced_orders`` and net sales by customer and ``period_col``."""
    return order_totals.groupBy("customer_key", period_col).agg(
        count("*").alias("order_count"),
        count("net_sales_amount").alias("priced_orders"),
        total("net_sales_amount").alias("net_sales_amount"),
    )


def aggregate_regional_activity(
    order_totals: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Aggregate order facts by region, nation, customer and month.

    If a customer's dimension row occurs n times, each of their facts counts n times. The duplicate
    count is applied as a weight to avoid join fan-out.
    """
    location_counts = customer_dim.groupBy(
        "customer_key", "region_name", "nation_name"
    ).count()
    weight = coalesce("count", lit(1))
    return (
        sales_per_customer(order_totals, "order_month")
        .join(location_counts, "customer_key", "left")
        .select(
            "region_name",
            "nation_name",
            "customer_key",
            "order_month",
            (col("order_count") * weight).alias("order_count"),
            (col("priced_orders") * weight).alias("priced_orders"),
            (col("net_sales_amount") * weight)
            .cast(TOTAL_TYPE)
            .alias("net_sales_amount"),
        )
    )


def get_regional_activity(models: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``aggregate_regional_activity`` to computed or stored sales models."""
    return aggregate_regional_activity(
        models[ORDER_TOTALS.name], models[DIMENSION.name]
    )


def monthly_sales(activity: DataFrame) -> DataFrame:
    """Sum net sales by region and non-null month, materializing the result for cheap reuse."""
    monthly = (
        activity.filter("order_month IS NOT NULL")
        .groupBy("region_name", "order_month")
        .agg(total("net_sales_amount").alias("net_sales_amount"))
    )
    return materialize(monthly, "monthly")


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Count staged order headers and sum their ``total_price`` by month and status."""
    return orders.groupBy("order_month", "order_status").agg(
        count("*").alias("row_count"),
        total("total_price", "decimal(22,2)").alias("total_price"),
    )
