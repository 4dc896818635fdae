"""Jobs that compute the sales reports from the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyveil.analytics import customers, lines, places, regions
from tallyveil.analytics.activity import get_regional_activity, monthly_sales
from tallyveil.incremental.changes import CHANGE_COLUMNS
from tallyveil.models import staging
from tallyveil.models.address import mask_addresses_for_uncleared_role
from tallyveil.models.project import FACT, ORDER_TOTALS, ComputedModels, sales_models
from tallyveil.sources.tables import LOADED_AT, SALES_SOURCE_KEYS, Sources
from tallyveil.storage.target import Target


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales by region, nation and year, with exact customer counts for each subtotal."""
    return regions.build_sales_rollup(
        get_regional_activity(sales_models(spark, source_dir))
    )


def sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute gap-filled monthly sales per region, with year-to-date totals and growth."""
    return regions.compute_sales_trend(
        monthly_sales(get_regional_activity(sales_models(spark, source_dir)))
    )


def top_customers_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten customers by net sales per region and year, with their sales share."""
    return regions.top_customers(get_regional_activity(sales_models(spark, source_dir)))


def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact distinct customer counts per region over the trailing 1, 3 and 12 months."""
    return customers.count_rolling_customers(
        get_regional_activity(sales_models(spark, source_dir))
    )


def approx_customer_counts(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Store monthly customer sketches and estimate distinct customers for longer periods."""
    target = target or Target.scratch(spark)
    sketches = customers.build_monthly_sketches(
        get_regional_activity(sales_models(spark, source_dir))
    )
    stored = target.store(
        "monthly_customer_sketches", sketches, customers.MONTHLY_SKETCHES
    )
    return customers.estimate_customers_by_period(stored)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per region and year."""
    models = sales_models(spark, source_dir)
    return regions.order_value_quantiles(models[FACT.name])


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize lifetime orders, sales and longest gap between orders for every known customer."""
    models = ComputedModels(Sources(spark, source_dir))
    return customers.summarize_customer_lifetime(
        models[ORDER_TOTALS.name], models["stg_customers"]
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention and net sales for cohorts defined by first order month."""
    return customers.compute_cohort_retention(
        ComputedModels(Sources(spark, source_dir))[ORDER_TOTALS.name]
    )


def returns_and_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the gross-to-net sales bridge per market segment and month, with tax and returns."""
    models = ComputedModels(Sources(spark, source_dir))
    return lines.gross_to_net(
        models["stg_orders"], models["stg_lineitems"], models["stg_customers"]
    )


def shipping_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact median and p90 days from order to shipment, by priority and month."""
    models = ComputedModels(Sources(spark, source_dir))
    return lines.compute_shipping_lag(models["stg_orders"], models["stg_lineitems"])


def late_sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how late-arriving data changed each month's net sales after month end."""
    sources = Sources(spark, source_dir)
    return lines.compute_restatements(
        staging.ORDERS.read(sources, LOADED_AT), staging.LINES.read(sources, LOADED_AT)
    )


def sales_by_region_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly sales by each customer's region as of the order date."""
    sources = Sources(spark, source_dir).require(*SALES_SOURCE_KEYS, "customer_updates")
    models = ComputedModels(sources)
    changes = staging.CUSTOMERS.stage(sources.read("customer_updates"), *CHANGE_COLUMNS)
    return places.sales_by_region_at_order_time(
        models[ORDER_TOTALS.name],
        places.build_nation_history(models["stg_customers"], changes),
        models["stg_nations"],
        models["stg_regions"],
    )


def sales_by_masked_prefecture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly sales by hashed customer prefecture, for analysts without clearance."""
    sources = Sources(spark, source_dir)
    addresses = mask_addresses_for_uncleared_role(sources.read("address"))
    return places.sales_by_prefecture(
        ComputedModels(sources)[ORDER_TOTALS.name], addresses
    )
