"""Reports on order headers joined to their line items.

To avoid a row-level join, line items are pre-aggregated by order and any other columns the report
needs. Headers are counted, and the count is carried through the join as a weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lit,
    when,
)

from tallyveil.functions.dates import month_start
from tallyveil.functions.money import HIGH_SCALE_TOTAL_TYPE, TOTAL_TYPE, sum_or_zero
from tallyveil.operators.frames import weighted_count_if
from tallyveil.operators.joins import skew_join
from tallyveil.operators.ranking import exact_percentiles


def gross_to_net(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate gross, discount, net, tax and returned amounts by market segment and month.

    Amounts only include lines with both a price and a discount, so gross minus discount equals net.
    """
    net = col("net_amount")
    amounts = {
        "gross": when(net.isNotNull(), col("extended_price")),
        "net": net,
        "tax": net * col("tax"),
        "returned": when(col("return_flag") == "R", net),
    }
    line_totals = lines.groupBy("order_key").agg(
        count("*").alias("lines"),
        *(F.sum(value).alias(name) for name, value in amounts.items()),
    )
    headers = orders.groupBy("order_key", "customer_key", "order_month").count()
    segments = customers.groupBy("customer_key", "market_segment").agg(
        count("*").alias("copies")
    )
    joined = skew_join(
        skew_join(headers, line_totals, "order_key"), segments, "customer_key", "left"
    )
    weight = col("count") * coalesce("copies", lit(1))
    gross_amount = sum_or_zero(col("gross") * weight, "decimal(22,2)")
    net_amount = sum_or_zero(col("net") * weight)
    return joined.groupBy("market_segment", "order_month").agg(
        F.sum(col("lines") * weight).alias("line_count"),
        gross_amount.alias("gross_amount"),
        (gross_amount - net_amount).cast(TOTAL_TYPE).alias("discount_amount"),
        net_amount.alias("net_amount"),
        sum_or_zero(col("tax") * weight, HIGH_SCALE_TOTAL_TYPE).alias("tax_amount"),
        sum_or_zero(col("returned") * weight).alias("returned_amount"),
    )


def compute_shipping_lag(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and maximum days to ship, by priority and order month."""
    group_cols = ("order_priority", "order_month")
    headers = orders.filter("order_date IS NOT NULL").groupBy(
        "order_key", "order_date", *group_cols
    )
    shipments = lines.filter("ship_date IS NOT NULL").groupBy("order_key", "ship_date")
    histogram = (
        skew_join(
            headers.agg(count("*").alias("copies")), shipments.count(), "order_key"
        )
        .groupBy(*group_cols, datediff("ship_date", "order_date").alias("lag"))
        .agg(F.sum(col("copies") * col("count")).alias("count"))
    )
    return exact_percentiles(
        histogram,
        group_cols,
        "lag",
        {"median_days": 50, "p90_days": 90},
        F.sum("count").alias("line_count"),
        weighted_count_if(col("lag") < 0).alias("early_lines"),
        F.max("lag").alias("max_days"),
    ).select(
        *group_cols, "line_count", "early_lines", "median_days", "p90_days", "max_days"
    )


def compute_restatements(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each order month's net sales as of month end and after all late-arriving data.

    Both inputs need ``loaded_at``. A line is visible once it and its header have been loaded.
    """
    headers = (
        orders.filter("order_month IS NOT NULL")
        .groupBy(
            "order_key", "order_month", month_start("loaded_at").alias("header_month")
        )
        .agg(count("*").alias("copies"), F.max("loaded_at").alias("header_loaded"))
    )
    line_totals = lines.groupBy(
        "order_key", month_start("loaded_at").alias("line_month")
    ).agg(
        count("*").alias("lines"),
        F.sum("net_amount").alias("net"),
        F.max("loaded_at").alias("line_loaded"),
    )
    joined = skew_join(headers, line_totals, "order_key").withColumn(
        "count", expr("copies * lines")
    )
    is_late = greatest("header_month", "line_month") > col("order_month")
    weighted_net = col("net") * col("copies")
    return joined.groupBy("order_month").agg(
        F.sum("count").alias("line_count"),
        weighted_count_if(is_late).alias("late_lines"),
        sum_or_zero(when(~is_late, weighted_net)).alias("net_at_close"),
        sum_or_zero(weighted_net).alias("net_final"),
        F.max(greatest("header_loaded", "line_loaded")).alias("settled_at"),
    )
