"""Build the monthly sales mart and refresh it incrementally by month partition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyveil.incremental.changes import CHANGE_COLUMNS, apply_changes
from tallyveil.models import sales, staging
from tallyveil.models.project import DIMENSION, FACT, MART, ComputedModels
from tallyveil.sources.tables import Sources
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import Target

LINE_TOTALS = "order_line_totals"


def refresh_mart(target: Target) -> None:
    """Recompute the months whose fact table partitions have changed.

    Each month is fully recomputed because a correction can also remove a customer from it. The mart
    checkpoints the last fact version it processed, so it catches up after an interrupted run.
    """
    current_version = target.version(FACT.relation)
    last_version_number = target.properties(MART.relation).get("fact_version")
    if last_version_number == current_version.number:
        return
    last_version = (
        target.version(FACT.relation, last_version_number)
        if last_version_number
        else None
    )
    is_incremental = (
        last_version
        and last_version.partition_by == current_version.partition_by == ["order_month"]
    )
    months = (
        current_version.partitions_changed_since(last_version)
        if is_incremental
        else None
    )
    mart_df = sales.sales_by_region(target.read(FACT.relation, months))
    checkpoint = {"fact_version": current_version.number}
    if is_incremental:
        target.replace_partitions(MART.relation, mart_df, months, checkpoint)
    else:
        target.write_table(
            MART.relation, mart_df, MART.annotations, ["order_month"], checkpoint
        )


def create_mart(sources: Sources, target: Target) -> None:
    """Write the month-partitioned fact and mart, plus line totals so order updates avoid a rescan."""
    models = ComputedModels(sources)
    totals_df = target.store(
        LINE_TOTALS,
        sales.line_totals(models["stg_lineitems"]),
        Annotations(
            "Totals of each order's lines, whether or not the order has a header."
        ),
    )
    dimension_df = target.store(
        DIMENSION.relation, models[DIMENSION.name], DIMENSION.annotations
    )
    fact_df = sales.order_fact(
        sales.orders_with_totals(models["stg_orders"], totals_df), dimension_df
    )
    target.write_table(FACT.relation, fact_df, FACT.annotations, ["order_month"])
    refresh_mart(target)


def correct_orders(target: Target, updates_df: DataFrame) -> None:
    """Apply a batch of ``order_updates`` to the fact, then refresh the orders' old and new months."""

    def build_facts(headers_df: DataFrame) -> DataFrame:
        order_totals_df = sales.orders_with_totals(headers_df, target.read(LINE_TOTALS))
        return materialize(
            sales.order_fact(order_totals_df, target.read(DIMENSION.relation)), "facts"
        )

    changes_df = staging.ORDERS.stage(updates_df, *CHANGE_COLUMNS)
    apply_changes(target, FACT.relation, "order_key", changes_df, build_facts)
    refresh_mart(target)
