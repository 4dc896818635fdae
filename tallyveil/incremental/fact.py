"""Incrementally refresh the order fact table as headers, line items and customers are loaded."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from tallyveil.incremental.batch_log import BatchLog
from tallyveil.incremental.intake import IncrementalReader
from tallyveil.models import sales, staging
from tallyveil.models.project import FACT
from tallyveil.operators.frames import union_all
from tallyveil.operators.joins import skew_join
from tallyveil.operators.keys import KeySet
from tallyveil.session import map_concurrently
from tallyveil.sources.tables import SALES_SOURCE_KEYS, Sources
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import Target
from tallyveil.storage.versions import partition_values

_INCREMENTAL_SOURCES = ("customer", "orders", "lineitem")
_STATIC_SOURCES = ("nation", "region")

# Maps each batch log's name to its lookup key.
_LOG_KEYS = {
    "line_totals": "order_key",
    "headers": "order_key",
    "orders_by_customer": "customer_key",
    "customers": "customer_key",
}


def refresh_fact(sources: Sources, target: Target, until: str | None = None) -> bool:
    """Ingest unprocessed source rows loaded before ``until`` (default: all) into the fact table.

    The table checkpoints its progress per source file, so late-arriving files are picked up, an
    interrupted job resumes, and a repeated call is a no-op. Each source row is read once, in the
    batch that ingests it. Returns whether there was anything to process.
    """
    sources = sources.relocated().require(*SALES_SOURCE_KEYS)
    reader = IncrementalReader(
        sources, target, FACT.relation, _INCREMENTAL_SOURCES, _STATIC_SOURCES, until
    )
    if not reader.has_news:
        return False

    logs = {
        name: BatchLog(target, FACT.relation, name, key)
        for name, key in _LOG_KEYS.items()
    }
    incoming_dfs = _read_new_rows(sources, reader)

    def append_to_log(name: str) -> tuple[str, DataFrame]:
        if reader.starts_over:
            logs[name].clear()
        return name, logs[name].append(incoming_dfs[name])

    batch_dfs = dict(map_concurrently(target.spark, append_to_log, logs))
    checkpoint = reader.record()
    for log in logs.values():
        checkpoint |= log.properties
    if reader.starts_over:
        fact_df = _build_fact_rows(
            batch_dfs["headers"], batch_dfs["line_totals"], batch_dfs["customers"]
        )
        target.write_table(
            FACT.relation, fact_df, FACT.annotations, FACT.partition_by, checkpoint
        )
    else:
        _recompute_affected_orders(
            target,
            batch_dfs,
            {name: log.read() for name, log in logs.items()},
            checkpoint,
        )
    return True


def _read_new_rows(sources: Sources, reader: IncrementalReader) -> dict[str, DataFrame]:
    customers_df, orders_df, lines_df = (
        model.stage(reader.new_rows(model.source))
        for model in (staging.CUSTOMERS, staging.ORDERS, staging.LINES)
    )
    geography_dfs = staging.NATIONS.read(sources), staging.REGIONS.read(sources)
    return {
        "line_totals": sales.line_totals(lines_df),
        "headers": orders_df.select(*sales.ORDER_GRAIN),
        "orders_by_customer": orders_df.select("customer_key", "order_key"),
        "customers": sales.customer_dimension(customers_df, *geography_dfs),
    }


def _recompute_affected_orders(
    target: Target,
    batch_dfs: Mapping[str, DataFrame],
    log_dfs: Mapping[str, DataFrame],
    checkpoint: Mapping[str, Any],
) -> None:
    """Recompute the orders affected by a new line item, header or customer row."""
    customer_orders_df = KeySet(batch_dfs["customers"], "customer_key").select(
        log_dfs["orders_by_customer"]
    )
    affected_dfs = (batch_dfs["line_totals"], batch_dfs["headers"], customer_orders_df)
    order_keys = KeySet(
        union_all(df.select("order_key") for df in affected_dfs), "order_key"
    )
    headers_df = materialize(order_keys.select(log_dfs["headers"]), "headers")
    totals_df = sales.sum_measures(
        order_keys.select(log_dfs["line_totals"]), "order_key"
    )
    fact_df = _build_fact_rows(
        headers_df,
        totals_df,
        KeySet(headers_df, "customer_key").select(log_dfs["customers"]),
    )
    # Sources are append-only, so an order's existing fact rows are in its headers' month partitions.
    months = partition_values(headers_df, "order_month")
    unchanged_df = skew_join(
        target.read(FACT.relation, months), order_keys.frame, "order_key", "left_anti"
    )
    target.replace_partitions(
        FACT.relation, unchanged_df.unionByName(fact_df), months, checkpoint
    )


def _build_fact_rows(
    headers_df: DataFrame, totals_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    return sales.order_fact(
        sales.orders_with_totals(headers_df, totals_df), dimension_df
    )
