"""Backfill jobs that build each table by running its incremental step over the source history.

``cutoffs`` split that history into batches by load time. They affect only the batch sizes,
never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyveil.incremental import addresses, orders, snapshot
from tallyveil.incremental.fact import refresh_fact
from tallyveil.incremental.mart import correct_orders, create_mart
from tallyveil.masking.policies import UNCLEARED_ROLE
from tallyveil.masking.reads import mask_for_role
from tallyveil.models.project import FACT, MART
from tallyveil.sources.loads import split_into_load_batches
from tallyveil.sources.tables import SALES_SOURCE_KEYS, Sources
from tallyveil.storage.target import Target


def orders_merge(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[str] = ("2024-01-01",),
) -> DataFrame:
    """Create the orders table and merge its CDC feed of inserts, updates and deletes."""
    target = target or Target.scratch(spark)
    sources = Sources(spark, source_dir)
    orders.create_orders(target, sources.read("orders"))
    for batch_df in split_into_load_batches(sources.read("order_updates"), cutoffs):
        orders.merge_orders(target, batch_df)
    return target.read(orders.TABLE)


def fct_orders_incremental(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[str] = ("2024-07-01", "2024-12-01"),
) -> DataFrame:
    """Build the order fact incrementally, handling late-arriving headers, lines and customers."""
    target = target or Target.scratch(spark)
    for until in (*sorted(cutoffs), None):
        refresh_fact(Sources(spark, source_dir), target, until)
    return target.read(FACT.relation)


def mart_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[str] = ("2024-12-01",),
) -> DataFrame:
    """Build the mart, then refresh the months in which orders are corrected, moved or deleted."""
    target = target or Target.scratch(spark)
    sources = Sources(spark, source_dir).require(*SALES_SOURCE_KEYS, "order_updates")
    create_mart(sources, target)
    for batch_df in split_into_load_batches(sources.read("order_updates"), cutoffs):
        correct_orders(target, batch_df)
    return target.read(MART.relation)


def customer_snapshot(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[str] = ("2024-01-01",),
) -> DataFrame:
    """Build the SCD Type 2 customer history with masking tags and return it unmasked."""
    target = target or Target.scratch(spark)
    for batch_df in split_into_load_batches(
        Sources(spark, source_dir).read("customer_updates"), cutoffs
    ):
        snapshot.update_history(target, batch_df)
    return target.read(snapshot.TABLE)


def address_upsert_tagged(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[str] = ("2024-01-01",),
) -> DataFrame:
    """Upsert each account's current address and return the table masked for ``UNCLEARED_ROLE``."""
    target = target or Target.scratch(spark)
    for batch_df in split_into_load_batches(
        Sources(spark, source_dir).read("address"), cutoffs
    ):
        addresses.upsert_addresses(target, batch_df)
    return mask_for_role(target.read(addresses.TABLE), UNCLEARED_ROLE, target.policies)
