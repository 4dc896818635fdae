"""Apply a change data capture (CDC) stream to the customer dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyveil.incremental.changes import CHANGE_COLUMNS, apply_changes
from tallyveil.incremental.tables import KeyedTable
from tallyveil.models import sales, staging
from tallyveil.models.project import DIMENSION
from tallyveil.storage.target import Target
from tallyveil.streaming.feeds import checkpointed_writer

KEY = "customer_key"


def dimension_table(target: Target) -> KeyedTable:
    return KeyedTable(target, DIMENSION.relation, [KEY])


def create_dimension(target: Target, dimension_df: DataFrame) -> None:
    """Create the dimension as an upsert table, so each batch writes only the changed customers."""
    dimension_table(target).create(dimension_df, DIMENSION.annotations)


def maintain_dimension(
    updates: DataFrame, nations: DataFrame, regions: DataFrame, target: Target
) -> DataStreamWriter:
    """Return a writer that idempotently applies each batch's customer upserts and deletes."""
    table = dimension_table(target)

    def build_dimension_rows(customers: DataFrame) -> DataFrame:
        return sales.customer_dimension(customers, nations, regions)

    def process_batch(changes_df: DataFrame, _batch_id: int) -> None:
        apply_changes(
            target, table.log, KEY, changes_df, build_dimension_rows, table.replace
        )

    staged_df = staging.CUSTOMERS.stage(updates, *CHANGE_COLUMNS)
    return checkpointed_writer(staged_df, target, DIMENSION.relation).foreachBatch(
        process_batch
    )
