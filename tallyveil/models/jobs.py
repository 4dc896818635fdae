"""Jobs that each build a single model directly from the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyveil.masking.policies import BUILD_ROLE
from tallyveil.masking.reads import mask_for_role
from tallyveil.models import staging
from tallyveil.models.address import ADDRESS_ANNOTATIONS, address_table
from tallyveil.models.project import (
    ADDRESS_MODEL,
    DIMENSION,
    FACT,
    MART,
    ORDER_TOTALS,
    ComputedModels,
    Model,
)
from tallyveil.sources.tables import SALES_SOURCE_KEYS, SHARED_TABLES, Sources
from tallyveil.storage.target import Target


def stg_customers(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish the customer staging view with business column names."""
    return staging.CUSTOMERS.publish(
        Sources(spark, source_dir), target or Target.scratch(spark)
    )


def stg_orders(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish the order header staging view, including the order month."""
    return staging.ORDERS.publish(
        Sources(spark, source_dir), target or Target.scratch(spark)
    )


def stg_lineitems(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish the line item staging view, including the exact net amount."""
    return staging.LINES.publish(
        Sources(spark, source_dir), target or Target.scratch(spark)
    )


def stg_nations(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish the nation staging view."""
    return staging.NATIONS.publish(
        Sources(spark, source_dir), target or Target.scratch(spark)
    )


def stg_regions(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish the region staging view."""
    return staging.REGIONS.publish(
        Sources(spark, source_dir), target or Target.scratch(spark)
    )


def int_orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate line items to the order grain without materializing the result."""
    return ComputedModels(Sources(spark, source_dir))[ORDER_TOTALS.name]


def dim_customers(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Rebuild the customer dimension table."""
    return _materialize_model(DIMENSION, Sources(spark, source_dir), target)


def fct_orders(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Rebuild the order fact table."""
    return _materialize_model(
        FACT, Sources(spark, source_dir).require(*SALES_SOURCE_KEYS), target
    )


def mp_address(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Copy the typed addresses unchanged into a table with masking tags."""
    target = target or Target.scratch(spark)
    tagged_df = address_table(Sources(spark, source_dir).read("address"))
    stored_df = target.store(ADDRESS_MODEL.relation, tagged_df, ADDRESS_ANNOTATIONS)
    return mask_for_role(stored_df, BUILD_ROLE, target.policies)


def mart_sales_shared_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly mart in exact decimals from a TPC-H export with floats and timestamps."""
    sources = Sources(spark, source_dir, SHARED_TABLES).require(*SHARED_TABLES)
    return ComputedModels(sources)[MART.name]


def _materialize_model(
    model: Model, sources: Sources, target: Target | None
) -> DataFrame:
    target = target or Target.scratch(sources.spark)
    model.write(target, ComputedModels(sources))
    return target.read(model.relation)
