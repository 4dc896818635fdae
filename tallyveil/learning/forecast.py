"""Forecast monthly sales using a linear trend and a seasonal intercept per calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    month,
    regr_sxx,
    regr_sxy,
    sequence,
    struct,
    try_element_at,
)

from tallyveil.functions.dates import month_number


def forecast_sales(monthly_df: DataFrame, horizon: int = 12) -> DataFrame:
    """Fit each region by least squares and forecast ``horizon`` months past the overall latest month.

    With an intercept per calendar month the fit has a closed form: the slope is the pooled
    within-month covariance of time and sales divided by the pooled variance of time, and each
    calendar month's line passes through its own means. ``monthly_df`` is read more than once.
    """
    history_df = monthly_df.dropna(subset=["order_month", "net_sales_amount"])
    month_index = month_number("order_month")
    sales = col("net_sales_amount").cast("double")
    seasonal_stats_df = history_df.groupBy(
        "region_name", month("order_month").alias("season")
    ).agg(
        count("*").alias("months"),
        struct(avg(month_index).alias("time"), avg(sales).alias("sales")).alias("mean"),
        regr_sxy(sales, month_index).alias("covariation"),
        regr_sxx(sales, month_index).alias("variation"),
    )
    model_df = seasonal_stats_df.groupBy("region_name").agg(
        F.sum("months").cast("int").alias("history_months"),
        expr("coalesce(try_divide(sum(covariation), sum(variation)), 0)").alias(
            "monthly_trend"
        ),
        map_from_entries(collect_list(struct("season", "mean"))).alias("twelve_means"),
    )
    seasonal_mean = try_element_at("twelve_means", month("forecast_month"))
    months_elapsed = month_number("forecast_month") - seasonal_mean["time"]
    return (
        model_df.withColumn("latest", history_df.agg(F.max("order_month")).scalar())
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumn("forecast_month", add_months("latest", "ahead"))
        .select(
            "region_name",
            "forecast_month",
            "history_months",
            "monthly_trend",
            (seasonal_mean["sales"] + col("monthly_trend") * months_elapsed).alias(
                "forecast_amount"
            ),
        )
    )
