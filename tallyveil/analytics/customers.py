"""Customer behaviour: lifetime summaries, cohorts and active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
)

from tallyveil.analytics.activity import sales_per_customer
from tallyveil.functions.dates import month_number
from tallyveil.functions.money import ratio, total
from tallyveil.operators.frames import weighted_count_if
from tallyveil.operators.sketches import distinct_estimate, distinct_sketch
from tallyveil.storage.annotations import Annotations

MONTHLY_SKETCHES = Annotations(
    "A fixed-size summary of each region's customers in each month.",
    {
        "order_count": "Number of orders with a customer.",
        "customers": "HyperLogLog sketch of their customer keys.",
    },
)


def summarize_customer_lifetime(
    order_totals: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize orders, sales, active months and the longest gap between orders per customer.

    Covers every known customer, including those with no orders.
    """
    customer_window = Window.partitionBy("customer_key").orderBy("order_date")
    daily_sales = sales_per_customer(order_totals, "order_date").withColumn(
        "previous", lag("order_date").over(customer_window)
    )
    is_new_month = ~month_number("order_date").eqNullSafe(month_number("previous"))
    summary = daily_sales.groupBy("customer_key").agg(
        F.sum("order_count").alias("order_count"),
        total("net_sales_amount").alias("net_sales_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count_if(is_new_month).cast("int").alias("active_months"),
        F.max(datediff("order_date", "previous")).alias("longest_gap_days"),
    )
    customer_keys = customers.select("customer_key").dropna().distinct()
    return customer_keys.join(summary, "customer_key", "left").fillna(
        0, ["order_count", "active_months"]
    )


def compute_cohort_retention(order_totals: DataFrame) -> DataFrame:
    """Compute monthly retention and net sales for cohorts defined by first order month."""
    valid_orders = order_totals.dropna(subset=["customer_key", "order_month"])
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_key"))
    cohort_age = month_number("order_month") - month_number("cohort_month")
    cohort_size = max_by("active_customers", -col("months_since")).over(
        Window.partitionBy("cohort_month")
    )
    return (
        sales_per_customer(valid_orders, "order_month")
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(
            count("*").alias("active_customers"), total("net_sales_amount").alias("net")
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            ratio(col("active_customers"), cohort_size).alias("retention"),
            col("net").alias("net_sales_amount"),
        )
    )


def count_rolling_customers(
    activity: DataFrame, window_months: tuple[int, ...] = (1, 3, 12)
) -> DataFrame:
    """Compute exact distinct customer counts per region over each trailing window of months.

    In any month, a customer is counted once, under their most recent active month. Grouping
    customers by active month and the gap to their next one therefore avoids distinct counts, and
    only these small aggregates are exploded over the following months.
    """
    max_window = max(window_months)
    next_active_month = lead("order_month").over(
        Window.partitionBy("region_name", "customer_key").orderBy("order_month")
    )
    capped_gap = least(
        month_number(next_active_month) - month_number("order_month"), lit(max_window)
    )
    return (
        activity.select("region_name", "customer_key", "order_month")
        .dropna(subset=["customer_key", "order_month"])
        .distinct()
        .withColumn("stands_for", capped_gap)
        .groupBy("region_name", "order_month", "stands_for")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy("region_name", add_months("order_month", "age").alias("order_month"))
        .agg(
            F.min("age").alias("youngest"),
            *(
                weighted_count_if(col("age") < size).alias(f"customers_{size}m")
                for size in window_months
            ),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def build_monthly_sketches(activity: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of customer keys per region and month."""
    return (
        activity.dropna(subset=["customer_key", "order_month"])
        .groupBy("region_name", "order_month")
        .agg(
            F.sum("order_count").alias("order_count"),
            distinct_sketch("customer_key").alias("customers"),
        )
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per region by month, quarter, year and all time.

    For a custom date range, filter ``sketches`` by month first and read the ``all`` row.
    """
    periods = ", ".join(
        f"'{grain}', trunc(order_month, '{grain}')"
        for grain in ("month", "quarter", "year")
    )
    return (
        sketches.selectExpr(
            "*", f"stack(4, {periods}, 'all', NULL) AS (grain, period_start)"
        )
        .groupBy("region_name", "grain", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            distinct_estimate("customers").alias("customer_estimate"),
        )
    )
