"""Sales by customer location: point-in-time region and optionally masked prefecture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, struct, trunc

from tallyveil.analytics.activity import sales_per_customer
from tallyveil.functions.dates import epoch_micros
from tallyveil.functions.money import total
from tallyveil.incremental.changes import CHANGE_ORDER, IS_UPSERT
from tallyveil.models.sales import with_geography
from tallyveil.operators.latest import latest_per_key


def build_nation_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return (customer_key, since, nation_key) with the end-of-day nation for each change date.

    A null ``since`` marks the initial nation: the customer's minimum ``nation_key`` in the
    customer master.
    """
    nation_changes = changes.selectExpr(
        "customer_key",
        "CAST(changed_at AS date) AS since",
        f"if({IS_UPSERT}, nation_key, NULL) AS nation_key",
        *CHANGE_ORDER,
    )
    daily = latest_per_key(
        nation_changes, ["customer_key", "since"], CHANGE_ORDER
    ).drop(*CHANGE_ORDER)
    initial = customers.groupBy("customer_key").agg(
        F.min("nation_key").alias("nation_key")
    )
    return daily.unionByName(initial, allowMissingColumns=True).dropna(
        subset="customer_key"
    )


def sales_by_region_at_order_time(
    order_totals: DataFrame,
    nation_history: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Aggregate monthly sales by region as of the order date, per ``build_nation_history``.

    The as-of join unions orders with nation changes and forward-fills in date order, avoiding a
    range join. Both sides have one row per customer and day, so each window partition has at most
    two rows per calendar day.
    """
    daily_sales = sales_per_customer(order_totals, "order_date")
    nation_changes = nation_history.selectExpr(
        "customer_key", "since AS order_date", "struct(nation_key) AS move"
    )
    as_of_window = (
        Window.partitionBy("customer_key")
        .orderBy("order_date", col("move").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sales_by_nation = (
        daily_sales.unionByName(nation_changes, allowMissingColumns=True)
        .withColumn(
            "nation_key",
            last("move", ignorenulls=True).over(as_of_window)["nation_key"],
        )
        .filter("move IS NULL")
        .groupBy("nation_key", trunc("order_date", "month").alias("order_month"))
        .agg(
            F.sum("order_count").alias("orders"), F.sum("net_sales_amount").alias("net")
        )
    )
    return (
        with_geography(sales_by_nation, nations, regions)
        .groupBy("region_name", "order_month")
        .agg(
            F.sum("orders").alias("order_count"), total("net").alias("net_sales_amount")
        )
    )


def sales_by_prefecture(order_totals: DataFrame, addresses: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the prefecture of each customer's latest address, masked or not.

    Ties on ``loaded_at`` are broken by prefecture in ascending order, nulls last.
    """
    sort_key = struct(
        -epoch_micros("loaded_at"), col("prefecture").isNull(), "prefecture"
    )
    latest_addresses = addresses.groupBy(col("account_id").alias("customer_key")).agg(
        F.min(sort_key)["prefecture"].alias("prefecture")
    )
    return (
        sales_per_customer(order_totals, "order_month")
        .join(latest_addresses, "customer_key", "left")
        .groupBy("prefecture", "order_month")
        .agg(
            F.sum("order_count").alias("order_count"),
            count("customer_key").alias("customer_count"),
            total("net_sales_amount").alias("net_sales_amount"),
        )
    )
