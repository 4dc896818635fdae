"""Sales by region: subtotals, trends, top customers and order values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    grouping_id,
    lag,
    sequence,
    when,
    year,
)

from tallyveil.functions.money import TOTAL_TYPE, average, ratio, total, sum_or_zero
from tallyveil.operators.ranking import top_n_with_total
from tallyveil.operators.sketches import approximate_quantiles

ROLLUP_COLUMNS = ("region_name", "nation_name", "order_year")
GRAINS = {
    "nation_year": ROLLUP_COLUMNS,
    "region_year": ("region_name", "order_year"),
    "region": ("region_name",),
    "year": ("order_year",),
    "total": (),
}


def build_sales_rollup(activity: DataFrame) -> DataFrame:
    """Aggregate sales and exact distinct customer counts at each of the ``GRAINS``."""
    yearly = activity.groupBy(
        "region_name",
        "nation_name",
        year("order_month").alias("order_year"),
        "customer_key",
    ).agg(F.sum("order_count").alias("orders"), F.sum("net_sales_amount").alias("net"))
    # Grouping sets return no rows for empty input, so add a zero-order row to keep the grand total.
    placeholder = activity.sparkSession.range(0, 1, numPartitions=1).toDF("orders")
    grain = coalesce(
        *(
            when(grouping_id() == _grouping_id(cols), name)
            for name, cols in GRAINS.items()
        )
    )
    return (
        yearly.unionByName(placeholder, allowMissingColumns=True)
        .groupingSets([list(cols) for cols in GRAINS.values()], *ROLLUP_COLUMNS)
        .agg(
            grain.alias("grain"),
            F.sum("orders").alias("order_count"),
            count_distinct("customer_key").alias("customer_count"),
            total("net").alias("net_sales_amount"),
        )
        .select(
            "grain",
            *ROLLUP_COLUMNS,
            "order_count",
            "customer_count",
            "net_sales_amount",
        )
        .filter("order_count > 0 OR grain = 'total'")
        .withColumn("avg_order_value", average("net_sales_amount", "order_count"))
    )


def compute_sales_trend(monthly: DataFrame) -> DataFrame:
    """Compute year-to-date sales and growth per region, zero-filling the overall month range.

    ``monthly`` has one row per region and month, and is read more than once.
    """
    month_range = sequence(
        F.min("order_month"), F.max("order_month"), expr("INTERVAL 1 MONTH")
    )
    date_spine = (
        monthly.select("region_name")
        .distinct()
        .withColumn("months", monthly.agg(month_range).scalar())
        .select("region_name", explode("months").alias("order_month"))
    )
    gap_filled = (
        monthly.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("region_name", "order_month")
        .agg(sum_or_zero("net_sales_amount").alias("net_sales_amount"))
    )
    region_window = Window.partitionBy("region_name").orderBy("order_month")
    ytd_window = Window.partitionBy("region_name", year("order_month")).orderBy(
        "order_month"
    )

    def compute_growth(lag_months: int) -> Column:
        prior_sales = lag("net_sales_amount", lag_months).over(region_window)
        return ratio(col("net_sales_amount") - prior_sales, prior_sales)

    return gap_filled.withColumns(
        {
            "year_to_date": F.sum("net_sales_amount").over(ytd_window).cast(TOTAL_TYPE),
            "month_growth": compute_growth(1),
            "year_growth": compute_growth(12),
        }
    )


def top_customers(activity: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by net sales per region and year, with their sales share."""
    group_cols = ("region_name", "order_year")
    yearly = (
        activity.dropna(subset=["customer_key", "order_month", "net_sales_amount"])
        .groupBy("region_name", year("order_month").alias("order_year"), "customer_key")
        .agg(
            F.sum("priced_orders").alias("order_count"),
            total("net_sales_amount").alias("net_sales_amount"),
        )
    )
    return top_n_with_total(
        yearly, group_cols, "customer_key", "net_sales_amount", limit
    ).select(
        *group_cols,
        col("rank").alias("sales_rank"),
        "customer_key",
        "order_count",
        "net_sales_amount",
        ratio(col("net_sales_amount"), col("group_total")).alias("sales_share"),
    )


def order_value_quantiles(
    facts: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per region and year; each is an observed order value."""
    order_values = facts.dropna(subset=["order_date", "net_sales_amount"]).select(
        "region_name", year("order_date").alias("order_year"), "net_sales_amount"
    )
    group_cols = ("region_name", "order_year")
    quantiles = approximate_quantiles(
        order_values, group_cols, "net_sales_amount", percentiles
    )
    return quantiles.toDF(*group_cols, "percent_point", "order_count", "order_value")


def _grouping_id(group_cols: tuple[str, ...]) -> int:
    return sum(
        2**bit
        for bit, name in enumerate(reversed(ROLLUP_COLUMNS))
        if name not in group_cols
    )
