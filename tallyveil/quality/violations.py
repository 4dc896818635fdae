"""Reports of rows that fail staging checks, with identifiers for tracing them to the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyveil.operators.frames import labelled, union_all
from tallyveil.quality.checks import Check, Models, NotNull, Relationship, Unique
from tallyveil.quality.suite import STAGING_CHECKS

LINE_KEY = ("order_key", "line_number")
LINE_VALUES = (
    "quantity",
    "extended_price",
    "discount",
    "tax",
    "return_flag",
    "ship_date",
)

_ROW_IDENTIFIER_COLUMNS = {
    "stg_orders": (
        "order_key",
        "customer_key",
        "CAST(NULL AS int) AS line_number",
        "order_date AS row_date",
        "total_price AS amount",
    ),
    "stg_lineitems": (
        "order_key",
        "CAST(NULL AS bigint) AS customer_key",
        "line_number",
        "ship_date AS row_date",
        "extended_price AS amount",
    ),
}


def repeated_keys(models: Models) -> DataFrame:
    """Return each duplicate primary key with its occurrence count."""
    return union_all(
        labelled(check.violations(models), model_name=check.model)
        for check in _declared(Unique)
    )


def rows_without_key(models: Models) -> DataFrame:
    """Return orders and line items with a null required key, one row per null key."""
    return union_all(
        labelled(
            check.violations(models).selectExpr(*_ROW_IDENTIFIER_COLUMNS[check.model]),
            model_name=check.model,
            column_name=check.column,
        )
        for check in _declared(NotNull)
        if check.model in _ROW_IDENTIFIER_COLUMNS
    )


def rows_without_parent(models: Models) -> DataFrame:
    """Return orphaned rows: orders with no matching customer, line items with no matching order."""
    return union_all(
        check.violations(models)
        .selectExpr(*_ROW_IDENTIFIER_COLUMNS[check.model])
        .select(
            lit(check.model).alias("model_name"),
            col(check.column).alias("missing_key"),
            *LINE_KEY,
        )
        for check in _declared(Relationship)
    )


def repeated_line_keys(line_items_df: DataFrame) -> DataFrame:
    """Return duplicate line keys. ``versions`` is 1 for exact duplicates, more for conflicts."""
    return (
        line_items_df.filter("order_key IS NOT NULL AND line_number IS NOT NULL")
        .groupBy(*LINE_KEY, *LINE_VALUES)
        .count()
        .groupBy(*LINE_KEY)
        .agg(F.sum("count").alias("occurrences"), count("*").alias("versions"))
        .filter("occurrences > 1")
    )


def _declared(check_type: type[Check]) -> list[Check]:
    return [check for check in STAGING_CHECKS if isinstance(check, check_type)]
