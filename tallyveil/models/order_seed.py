"""The seed for partner order CSV files and its foreign key check against the customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyveil.models import staging
from tallyveil.quality.checks import Relationship
from tallyveil.sources.csv_files import read_lines
from tallyveil.sources.seed import Seed, load_seed
from tallyveil.sources.tables import Sources
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.target import Target

ORDER_SEED = Seed(
    "raw_orders",
    {
        "order_code": "string",
        "buyer_id": "bigint",
        "total_price": "decimal(12,2)",
        "order_date": "date",
        "is_finished": "boolean",
    },
    Annotations(
        "Orders as loaded from CSV.",
        {
            "order_code": "The order's code, with its leading zeros.",
            "buyer_id": "The buyer's customer_key in stg_customers.",
            "total_price": "Stated total, with discount and tax.",
            "order_date": "The day the order was placed.",
            "is_finished": "True once every line is done.",
        },
    ),
)

BUYER_FOREIGN_KEY_CHECK = Relationship(
    ORDER_SEED.name, "buyer_id", staging.CUSTOMERS.name, "customer_key"
)


def load_order_seed(seed_dir: str, sources: Sources, target: Target) -> DataFrame:
    """Load a directory of order files and return the stored seed with an ``unknown_buyer`` flag."""
    with read_lines(target.spark, seed_dir) as lines:
        seed_df = load_seed(lines, ORDER_SEED, target)
    models = {
        ORDER_SEED.name: seed_df,
        staging.CUSTOMERS.name: staging.CUSTOMERS.read(sources),
    }
    return BUYER_FOREIGN_KEY_CHECK.flagged(models, "unknown_buyer")
