"""Data quality checks for the sales models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyveil.quality.checks import (
    AcceptedValues,
    Check,
    InRange,
    Models,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.target import Target


def primary_key(model: str, column: str) -> tuple[Check, Check]:
    return Unique(model, column), NotNull(model, column)


def foreign_key(model: str, column: str, parent: str) -> tuple[Check, Check]:
    return NotNull(model, column), Relationship(model, column, parent)


STAGING_CHECKS = (
    *primary_key("stg_customers", "customer_key"),
    *primary_key("stg_orders", "order_key"),
    *foreign_key("stg_orders", "customer_key", "stg_customers"),
    *foreign_key("stg_lineitems", "order_key", "stg_orders"),
    *primary_key("stg_nations", "nation_key"),
    *primary_key("stg_regions", "region_key"),
)

SALES_CHECKS = (
    *STAGING_CHECKS,
    *primary_key("int_orders_with_items", "order_key"),
    *primary_key("dim_customers", "customer_key"),
    *primary_key("fct_orders", "order_key"),
    NotNull("fct_orders", "net_sales_amount"),
    NotNull("mart_sales_by_region", "region_name"),
    NotNull("mart_sales_by_region", "order_month"),
    NotNull("mart_sales_by_region", "net_sales_amount"),
)

# Constraints stated in the column descriptions but not covered by the checks above.
DOCUMENTED_RULES = {
    "order_status": AcceptedValues("stg_orders", "order_status", ("F", "O", "P")),
    "return_flag": AcceptedValues("stg_lineitems", "return_flag", ("R", "A", "N")),
    "discount_range": InRange("stg_lineitems", "discount", 0, 1),
    "tax_range": InRange("stg_lineitems", "tax", 0, 1),
    "customer_nation": Relationship("stg_customers", "nation_key", "stg_nations"),
    "nation_region": Relationship("stg_nations", "region_key", "stg_regions"),
}

CHECK_REPORT_ANNOTATIONS = Annotations(
    "Outcome of the latest run of the declared checks.",
    {
        "model_name": "The model that was checked.",
        "column_name": "The column that was checked.",
        "check_name": "The kind of check.",
        "row_count": "The model's rows.",
        "failures": "Repeated values for unique; failing rows for every other check.",
        "passed": "True if there are no failures.",
    },
)


@dataclass(frozen=True)
class SuiteResult:
    """The checks and persisted report from one suite run."""

    checks: Sequence[Check]
    report: DataFrame

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return self.report.filter("NOT passed").isEmpty()


def run_suite(
    models: Models, target: Target, checks: Sequence[Check] = SALES_CHECKS
) -> SuiteResult:
    """Run the checks and store their report in the target's ``quality`` area."""
    report_df = run_checks(models, checks).select(*CHECK_REPORT_ANNOTATIONS.columns)
    return SuiteResult(
        checks,
        target.area("quality").store(
            "check_report", report_df, CHECK_REPORT_ANNOTATIONS
        ),
    )
