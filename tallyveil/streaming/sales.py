"""Incremental updates to the monthly sales mart from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyveil.functions.money import average, total
from tallyveil.incremental.batch_log import BatchLog
from tallyveil.models import sales, staging
from tallyveil.models.project import MART
from tallyveil.operators.frames import union_all
from tallyveil.operators.joins import flag_matches
from tallyveil.operators.keys import KeySet
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import Target
from tallyveil.streaming.feeds import BATCH_ID, idempotent_batch_writer

_GROUP_KEYS = ("region_name", "order_month")


def maintain_sales_mart(
    lines: DataFrame, orders: DataFrame, dim_customers: DataFrame, target: Target
) -> DataStreamWriter:
    """Upsert each micro-batch into the mart. Staged ``orders`` and ``dim_customers`` are static."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_sales(target, batch_df, orders, dim_customers, {BATCH_ID: batch_id})

    return idempotent_batch_writer(
        staging.LINES.stage(lines), target, MART.relation, process_batch
    )


def upsert_sales(
    target: Target,
    lines: DataFrame,
    orders: DataFrame,
    dim_customers: DataFrame,
    progress: dict[str, int] | None = None,
) -> None:
    """Upsert the deltas from a batch of staged ``lines`` into the mart's aggregates.

    Amounts are additive, but order and customer counts are distinct counts. Keys already counted
    are logged and looked up for each batch, so late-arriving lines never cause double counting.
    """
    counted_orders = BatchLog(target, MART.relation, "counted_orders", "order_key")
    counted_buyers = BatchLog(target, MART.relation, "counted_buyers", "customer_key")
    is_first_batch = counted_orders.is_empty

    line_totals = materialize(sales.line_totals(lines), "arrived")
    order_keys = KeySet(line_totals, "order_key")
    order_totals = sales.orders_with_totals(order_keys.select(orders), line_totals)
    seen_orders = order_keys.select(counted_orders.read_like(order_keys.frame))
    order_totals = materialize(
        flag_matches(order_totals, seen_orders, "order_key", "counted"), "orders"
    )
    counted_orders.append(order_totals.filter("NOT counted").select("order_key"))

    customer_keys = KeySet(order_totals, "customer_key")
    batch_customers = materialize(customer_keys.select(dim_customers), "customers")
    new_facts = sales.order_fact(order_totals.filter("NOT counted"), batch_customers)
    buyers = new_facts.select(*_GROUP_KEYS, "customer_key").dropna(
        subset="customer_key"
    )
    new_buyers = buyers.subtract(customer_keys.select(counted_buyers.read_like(buyers)))

    partial_aggregates = [
        new_facts.withColumn("order_count", lit(1)),
        sales.order_fact(order_totals.filter("counted"), batch_customers),
        counted_buyers.append(new_buyers).withColumn("customer_count", lit(1)),
        *([] if is_first_batch else [target.read(MART.relation)]),
    ]
    properties = {
        **(progress or {}),
        **counted_orders.properties,
        **counted_buyers.properties,
    }
    target.write_table(
        MART.relation,
        _sum_partial_aggregates(partial_aggregates),
        MART.annotations,
        properties=properties,
    )


def _sum_partial_aggregates(partial_aggregates: list[DataFrame]) -> DataFrame:
    """Sum partial aggregates, each with a subset of the measures, into mart rows."""
    counts = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("order_count", "customer_count")
    )
    return (
        union_all(partial_aggregates, pad=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            *counts,
            total("total_quantity", "decimal(32,2)").alias("total_quantity"),
            total("net_sales_amount").alias("net_sales_amount"),
        )
        .withColumn("avg_order_value", average("net_sales_amount", "order_count"))
    )
