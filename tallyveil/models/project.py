"""The project's model definitions: dependencies, materializations and annotations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyveil.errors import UnknownModelError
from tallyveil.models import sales, staging, views
from tallyveil.models.address import (
    ADDRESS_ANNOTATIONS,
    ADDRESS_COLUMNS,
    ADDRESS_SEED,
    address_table,
)
from tallyveil.sources.tables import SALES_SOURCE_KEYS, Sources
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.target import Target

VIEW, TABLE, EPHEMERAL = MATERIALIZATIONS = ("view", "table", "ephemeral")


@dataclass(frozen=True)
class Model:
    """A transformation of sources or other models, with view, table or ephemeral materialization.

    ``query`` is the equivalent SQL over inputs ``{0}``, ``{1}``, ...; it is only needed for views.
    """

    name: str
    inputs: Sequence[str]
    compute: Callable[..., DataFrame]
    annotations: Annotations
    query: str | None = None
    materialization: str = TABLE
    partition_by: Sequence[str] = ()
    alias: str | None = None

    @classmethod
    def staged(cls, view: staging.StagingModel) -> Model:
        return cls(
            view.name, [view.source], view.stage, view.annotations, view.query, VIEW
        )

    @property
    def relation(self) -> str:
        """The model's table or view name in the target."""
        return self.alias or self.name

    def rows(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        return self.compute(*(relations[name] for name in self.inputs))

    def write(
        self, target: Target, relations: Mapping[str, DataFrame], **properties: str
    ) -> None:
        """Overwrite the model's table, including its descriptions and tags."""
        df = self.rows(relations)
        target.write_table(
            self.relation, df, self.annotations, self.partition_by, properties
        )


_COLUMN_DESCRIPTIONS = {
    **staging.ORDERS.annotations.columns,
    **staging.CUSTOMERS.annotations.columns,
    "order_month": "First day of the month in which the order was placed.",
    "nation_name": "The customer's nation; null if unknown.",
    "region_name": "The region of the customer's nation; null if unknown.",
    "line_item_count": "Number of the order's lines that have a line number.",
    "total_quantity": "Units ordered.",
    "net_sales_amount": "Sales after discount and before tax, returned lines included.",
    "order_count": "Number of orders.",
    "customer_count": "Distinct customers; cannot be added up across months.",
    "avg_order_value": "Net sales divided by the number of orders.",
}

ADDRESS_MODEL = Model(
    "mp_address",
    [ADDRESS_SEED.name],
    address_table,
    ADDRESS_ANNOTATIONS,
    f"SELECT {', '.join(ADDRESS_COLUMNS)} FROM {{0}}",
    alias="address",
)

ORDER_TOTALS = Model(
    "int_orders_with_items",
    ["stg_orders", "stg_lineitems"],
    sales.orders_with_items,
    Annotations("Orders with the totals of their lines.", _COLUMN_DESCRIPTIONS),
    views.ORDERS_WITH_ITEMS,
    EPHEMERAL,
)

DIMENSION = Model(
    "dim_customers",
    ["stg_customers", "stg_nations", "stg_regions"],
    sales.customer_dimension,
    Annotations(
        "Customers with the names of their nation and region.", _COLUMN_DESCRIPTIONS
    ),
    views.CUSTOMER_DIMENSION,
)

FACT = Model(
    "fct_orders",
    ["int_orders_with_items", "dim_customers"],
    sales.order_fact,
    Annotations(
        "Orders that have lines, with their sales and their customer's place.",
        _COLUMN_DESCRIPTIONS,
    ),
    views.ORDER_FACT,
    partition_by=["order_month"],
)

MART = Model(
    "mart_sales_by_region",
    ["fct_orders"],
    sales.sales_by_region,
    Annotations("Monthly sales by region.", _COLUMN_DESCRIPTIONS),
    views.SALES_BY_REGION,
)

_STAGING_MODELS = (
    staging.CUSTOMERS,
    staging.ORDERS,
    staging.LINES,
    staging.NATIONS,
    staging.REGIONS,
)

# In dependency order, upstream models first.
MODELS = (
    *map(Model.staged, _STAGING_MODELS),
    ADDRESS_MODEL,
    ORDER_TOTALS,
    DIMENSION,
    FACT,
    MART,
)

SALES_MODELS = tuple(model.name for model in MODELS if model is not ADDRESS_MODEL)

_MODELS_BY_NAME = {model.name: model for model in MODELS}


class ComputedModels(dict):
    """Lazy DataFrames over the sources, keyed by sales model name. ``overrides`` are used as is."""

    def __init__(self, sources: Sources, **overrides: DataFrame):
        super().__init__(overrides)
        self.sources = sources

    def __missing__(self, name: str) -> DataFrame:
        df = (
            _MODELS_BY_NAME[name].rows(self)
            if name in _MODELS_BY_NAME
            else self.sources.read(name)
        )
        return self.setdefault(name, df)


def sales_models(spark: SparkSession, source_dir: str) -> ComputedModels:
    """Validate the five source tables and return the sales models without materializing them."""
    return ComputedModels(Sources(spark, source_dir).require(*SALES_SOURCE_KEYS))


class StoredModels(dict):
    """Models read from a target, keyed by name. Ephemeral models are computed from their inputs.

    ``sources`` is only required to compute a model that reads a source table directly.
    """

    def __init__(
        self,
        target: Target,
        models: Sequence[Model] = MODELS,
        sources: Sources | None = None,
    ):
        super().__init__()
        self.target = target
        self.sources = sources
        self.models = {model.name: model for model in models}

    def __missing__(self, name: str) -> DataFrame:
        model = self.models.get(name)
        if model and model.materialization == EPHEMERAL:
            return self.setdefault(name, model.rows(self))
        if self._is_source(name):
            return self.setdefault(name, self.sources.read(name))
        return self.setdefault(
            name, self.target.read(model.relation if model else name)
        )

    def query(self, model: Model) -> str:
        """Render a model's SQL, referencing stored inputs by name and inlining others as subqueries."""
        if model.query is None:
            raise UnknownModelError(
                f"{model.name} has no SQL form, so no view can contain it"
            )
        return model.query.format(*map(self._in_sql, model.inputs))

    def _in_sql(self, name: str) -> str:
        model = self.models.get(name)
        if model and model.materialization == EPHEMERAL:
            return f"({self.query(model)})"
        if self._is_source(name):
            return f"({self.sources.query(name)})"
        return self.target.qualified(model.relation if model else name)

    def _is_source(self, name: str) -> bool:
        return self.sources is not None and name in self.sources.tables
