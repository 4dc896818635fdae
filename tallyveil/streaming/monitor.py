"""Streaming data quality checks for order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr
from pyspark.sql.streaming import DataStreamWriter

from tallyveil.models import staging
from tallyveil.operators.joins import flag_matches
from tallyveil.sources.tables import LOADED_AT
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.target import Target
from tallyveil.streaming.feeds import BATCH_ID, idempotent_batch_writer

TABLE = "daily_order_checks"
GRACE_DAYS = 2

_COUNT_DESCRIPTIONS = {
    "row_count": "Order rows loaded that day.",
    "null_order_keys": "Rows without an order key.",
    "null_customer_keys": "Rows without a customer key.",
    "unknown_customers": "Rows whose customer is not in the customer master.",
    "late_rows": f"Rows loaded more than {GRACE_DAYS} days after their order date.",
}
_ANNOTATIONS = Annotations(
    "Violations among arriving orders, by day of load.",
    {
        "load_date": "Day of the load.",
        **_COUNT_DESCRIPTIONS,
        "passed": "True if no key is null or unknown.",
    },
)


def monitor_orders(
    orders: DataFrame, customers: DataFrame, target: Target
) -> DataStreamWriter:
    """Add each micro-batch's violations to the daily report. ``customers`` is static and staged."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = _count_violations(batch_df, customers)
        if target.has(TABLE):
            counts = counts.unionByName(target.read(TABLE).drop("passed"))
        report = (
            counts.groupBy("load_date")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_DESCRIPTIONS))
            .selectExpr(
                "*",
                "null_order_keys + null_customer_keys + unknown_customers = 0 passed",
            )
        )
        target.write_table(TABLE, report, _ANNOTATIONS, properties={BATCH_ID: batch_id})

    return idempotent_batch_writer(
        staging.ORDERS.stage(orders, LOADED_AT), target, TABLE, process_batch
    )


def _count_violations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count violations by load date and customer, so each customer is looked up once per date."""
    load_date = col(LOADED_AT).cast("date")
    daily_counts = orders.groupBy(load_date.alias("load_date"), "customer_key").agg(
        count("*").alias("row_count"),
        count_if(col("order_key").isNull()).alias("null_order_keys"),
        count_if(col("customer_key").isNull()).alias("null_customer_keys"),
        count_if(datediff(load_date, "order_date") > GRACE_DAYS).alias("late_rows"),
    )
    unknown_count = expr("if(known OR customer_key IS NULL, 0, row_count)")
    flagged = flag_matches(daily_counts, customers, "customer_key", "known")
    return flagged.withColumn("unknown_customers", unknown_count).select(
        "load_date", *_COUNT_DESCRIPTIONS
    )
