"""Staging models that rename source columns and cast them to exact types. No rows are dropped.

This is the only place where source types are conformed. Floating-point amounts are rounded to
cents from their string representation before any arithmetic; values that overflow become null.
Spark optimises away a cast whose input already has the target type.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyveil.sources.tables import Sources
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.target import Target


class StagedColumn(NamedTuple):
    """An output column and the SQL expression that computes it."""

    name: str
    expression: str
    description: str


@dataclass(frozen=True)
class StagingModel:
    """A projection of one source, usable as a DataFrame transformation or a view definition."""

    name: str
    source: str
    description: str
    columns: Sequence[StagedColumn]

    @property
    def annotations(self) -> Annotations:
        return Annotations(
            self.description, {col.name: col.description for col in self.columns}
        )

    @property
    def query(self) -> str:
        """The SQL equivalent of ``stage``, with ``{0}`` as the placeholder for the source."""
        return f"SELECT {', '.join(self._select_list())} FROM {{0}}"

    def stage(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Apply the staging projection to source rows, also selecting ``passthrough_cols``."""
        return df.selectExpr(*self._select_list(), *passthrough_cols)

    def read(self, sources: Sources, *passthrough_cols: str) -> DataFrame:
        """Read and stage the full source table."""
        return self.stage(sources.read(self.source), *passthrough_cols)

    def publish(self, sources: Sources, target: Target) -> DataFrame:
        """Publish the model as an annotated view over its source and return the view."""
        query = self.query.format(f"({sources.query(self.source)})")
        target.publish_view(self.name, query, self.annotations)
        return target.read(self.name)

    def _select_list(self) -> list[str]:
        return [f"{col.expression} AS {col.name}" for col in self.columns]


def _key(column: str) -> str:
    return f"CAST({column} AS bigint)"


def _cast_to_decimal(column: str) -> str:
    return f"try_cast({column} AS decimal(12,2))"


def _cast_to_date(column: str) -> str:
    return f"CAST({column} AS date)"


CUSTOMERS = StagingModel(
    "stg_customers",
    "customer",
    "Customer master under business column names.",
    (
        StagedColumn("customer_key", _key("c_custkey"), "Identifies the customer."),
        StagedColumn("customer_name", "c_name", "The customer's name."),
        StagedColumn(
            "nation_key", _key("c_nationkey"), "The customer's nation in stg_nations."
        ),
        StagedColumn(
            "market_segment", "c_mktsegment", "The market segment the customer buys in."
        ),
        StagedColumn(
            "account_balance",
            _cast_to_decimal("c_acctbal"),
            "Account balance; may be negative.",
        ),
    ),
)

ORDERS = StagingModel(
    "stg_orders",
    "orders",
    "Order headers under business column names, with the order month.",
    (
        StagedColumn("order_key", _key("o_orderkey"), "Identifies the order."),
        StagedColumn("customer_key", _key("o_custkey"), "The buyer in stg_customers."),
        StagedColumn(
            "order_status", "o_orderstatus", "F finished, O open, P partly finished."
        ),
        StagedColumn(
            "total_price",
            _cast_to_decimal("o_totalprice"),
            "Stated total, with discount and tax.",
        ),
        StagedColumn(
            "order_date", _cast_to_date("o_orderdate"), "The day the order was placed."
        ),
        StagedColumn(
            "order_month",
            f"trunc({_cast_to_date('o_orderdate')}, 'month')",
            "That month's first day.",
        ),
        StagedColumn(
            "order_priority", "o_orderpriority", "Priority code, such as 1-URGENT."
        ),
    ),
)

LINES = StagingModel(
    "stg_lineitems",
    "lineitem",
    "Order lines under business column names, with their net amount.",
    (
        StagedColumn(
            "order_key", _key("l_orderkey"), "The line's order in stg_orders."
        ),
        StagedColumn(
            "line_number", "CAST(l_linenumber AS int)", "Position within the order."
        ),
        StagedColumn("quantity", _cast_to_decimal("l_quantity"), "Units ordered."),
        StagedColumn(
            "extended_price",
            _cast_to_decimal("l_extendedprice"),
            "Price of all units before discount.",
        ),
        StagedColumn(
            "discount", _cast_to_decimal("l_discount"), "Discount rate, from 0 to 1."
        ),
        StagedColumn("tax", _cast_to_decimal("l_tax"), "Tax rate, from 0 to 1."),
        StagedColumn(
            "net_amount",
            f"CAST({_cast_to_decimal('l_extendedprice')} * (1 - {_cast_to_decimal('l_discount')}) AS decimal(26,4))",
            "Price after discount and before tax.",
        ),
        StagedColumn(
            "return_flag", "l_returnflag", "R returned, A accepted, N not returned."
        ),
        StagedColumn(
            "ship_date", _cast_to_date("l_shipdate"), "The day the line was shipped."
        ),
    ),
)

NATIONS = StagingModel(
    "stg_nations",
    "nation",
    "Nations under business column names.",
    (
        StagedColumn("nation_key", _key("n_nationkey"), "Identifies the nation."),
        StagedColumn("nation_name", "n_name", "The nation's name."),
        StagedColumn(
            "region_key", _key("n_regionkey"), "The nation's region in stg_regions."
        ),
    ),
)

REGIONS = StagingModel(
    "stg_regions",
    "region",
    "Regions under business column names.",
    (
        StagedColumn("region_key", _key("r_regionkey"), "Identifies the region."),
        StagedColumn("region_name", "r_name", "The region's name."),
    ),
)
