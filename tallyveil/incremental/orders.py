"""Maintain the order headers table from its CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyveil.incremental.changes import CHANGE_COLUMNS, apply_changes
from tallyveil.models import staging
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.target import Target

TABLE = "merged_orders"

_ANNOTATIONS = Annotations(
    "Order headers with their changes applied.",
    {
        **staging.ORDERS.annotations.columns,
        "last_change_id": "The change that wrote the row; null if it was never changed.",
    },
)


def create_orders(target: Target, orders_df: DataFrame) -> None:
    """Create the orders table from source rows, partitioned by month."""
    staged_df = staging.ORDERS.stage(orders_df).withColumn(
        "last_change_id", lit(None).cast("bigint")
    )
    target.write_table(TABLE, staged_df, _ANNOTATIONS, ["order_month"])


def merge_orders(target: Target, updates_df: DataFrame) -> None:
    """Apply one batch of ``order_updates`` rows."""

    def to_table_schema(upserts_df: DataFrame) -> DataFrame:
        renamed_df = upserts_df.withColumnRenamed("change_id", "last_change_id")
        return renamed_df.select(*_ANNOTATIONS.columns)

    changes_df = staging.ORDERS.stage(updates_df, *CHANGE_COLUMNS)
    apply_changes(target, TABLE, "order_key", changes_df, to_table_schema)
