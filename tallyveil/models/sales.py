"""The sales models: order roll-up, customer dimension, order fact and monthly mart.

Key constraints are not enforced and inputs are not deduplicated: duplicate rows are double-counted,
duplicate keys fan out joins, and nulls form their own group. The quality checks report violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tallyveil.functions.money import average, total
from tallyveil.operators.joins import skew_join

ORDER_GRAIN = ("order_key", "customer_key", "order_date", "order_month", "order_status")
ORDER_MEASURES = {
    "line_item_count": "bigint",
    "total_quantity": "decimal(22,2)",
    "net_sales_amount": "decimal(36,4)",
}


def line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line items into order measures for each non-null order key."""
    return (
        lines.filter("order_key IS NOT NULL")
        .groupBy("order_key")
        .agg(
            count("line_number").alias("line_item_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("net_amount").alias("net_sales_amount"),
        )
    )


def sum_measures(partial_totals: DataFrame, *keys: str) -> DataFrame:
    """Sum partial order measures, such as those from separate loads, by ``keys``."""
    sum_exprs = [
        total(name, data_type).alias(name) for name, data_type in ORDER_MEASURES.items()
    ]
    return partial_totals.groupBy(*keys).agg(*sum_exprs)


def orders_with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Join ``line_totals`` to order headers, multiplying measures by each header's row count."""
    header_counts = orders.groupBy(*ORDER_GRAIN).count()
    return skew_join(header_counts, totals, "order_key").selectExpr(
        *ORDER_GRAIN,
        *(
            f"CAST({name} * count AS {data_type}) AS {name}"
            for name, data_type in ORDER_MEASURES.items()
        ),
    )


def orders_with_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return line count, quantity and net sales for each distinct order header with line items.

    Equivalent to joining headers to line items and then aggregating. Pre-aggregating both sides
    avoids shuffling individual line items and reduces even an order with billions of them to one row.
    """
    return orders_with_totals(orders, line_totals(lines))


def with_geography(df: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Look up ``nation_name`` and ``region_name`` by ``nation_key``, keeping unmatched rows."""
    return df.join(nations, "nation_key", "left").join(regions, "region_key", "left")


def customer_dimension(
    customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Enrich every customer row with its nation and region names."""
    return with_geography(customers, nations, regions).select(
        "customer_key",
        "customer_name",
        "market_segment",
        "account_balance",
        "nation_name",
        "region_name",
    )


def order_fact(order_totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Enrich order totals with customer name, region and nation (null for unmatched customers)."""
    customer_columns = ("customer_name", "region_name", "nation_name")
    customers = dimension.select("customer_key", *customer_columns)
    joined_df = skew_join(order_totals, customers, "customer_key", "left")
    return joined_df.select(
        *ORDER_GRAIN[:2], *customer_columns, *ORDER_GRAIN[2:], *ORDER_MEASURES
    )


def sales_by_region(facts: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers, quantity and net sales by region and month.

    Average order value is net sales divided by all orders, including those with a null amount.
    """
    return (
        facts.groupBy("region_name", "order_month")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_key").alias("customer_count"),
            total("total_quantity", "decimal(32,2)").alias("total_quantity"),
            total("net_sales_amount").alias("net_sales_amount"),
        )
        .withColumn("avg_order_value", average("net_sales_amount", "order_count"))
    )
