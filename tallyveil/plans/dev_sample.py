"""A deterministic, masked sample of customers and their related records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, substring

from tallyveil.masking.policies import LEVEL_1, MASK_HASH, UNCLEARED_ROLE
from tallyveil.masking.reads import mask_for_role
from tallyveil.models.address import ADDRESS_ANNOTATIONS
from tallyveil.operators.joins import skew_join
from tallyveil.sources.tables import Sources
from tallyveil.storage.annotations import Annotations, Tag
from tallyveil.storage.target import Target

# Two of the sixteen hex digits give a sampling rate of one customer in eight.
SAMPLED_DIGITS = ("0", "1")

_TAGS = {
    "customer": {"c_name": Tag(LEVEL_1, MASK_HASH)},
    "address": ADDRESS_ANNOTATIONS.tags,
}


def is_sampled(key: str) -> Column:
    """Test sample membership by key hash, so a customer stays in the sample as the data grows."""
    return substring(sha2(col(key).cast("string"), 256), 1, 1).isin(*SAMPLED_DIGITS)


def write_sample(sources: Sources, target: Target) -> None:
    """Overwrite the target's customer, orders, lineitem and address tables with the sample.

    Child tables are semi-joined to the written parent tables, so no row is orphaned or duplicated.
    """

    def write_masked(name: str, df: DataFrame) -> DataFrame:
        table_annotations = Annotations(f"Masked sample of source {name}.")
        tagged_df = replace(table_annotations, tags=_TAGS.get(name, {})).apply(df)
        return target.store(
            name, mask_for_role(tagged_df, UNCLEARED_ROLE), table_annotations
        )

    def sample_child_table(name: str, key: str) -> DataFrame:
        candidates_df = sources.scan(name).filter(is_sampled(key))
        return skew_join(
            candidates_df,
            _select_distinct_keys(customers_df, "c_custkey", key),
            key,
            "left_semi",
        )

    customers_df = write_masked(
        "customer", sources.scan("customer").filter(is_sampled("c_custkey"))
    )
    write_masked("address", sample_child_table("address", "account_id"))
    order_keys_df = _select_distinct_keys(
        write_masked("orders", sample_child_table("orders", "o_custkey")),
        "o_orderkey",
        "l_orderkey",
    )
    write_masked(
        "lineitem",
        skew_join(sources.scan("lineitem"), order_keys_df, "l_orderkey", "left_semi"),
    )


def sample_counts(target: Target) -> DataFrame:
    """Return the row count per customer for each table in the sample."""
    orders_df = target.read("orders").selectExpr(
        "o_custkey AS customer_key", "o_orderkey"
    )
    line_counts_df = (
        target.read("lineitem").groupBy(col("l_orderkey").alias("o_orderkey")).count()
    )
    child_counts = {
        "order_rows": orders_df.groupBy("customer_key").count(),
        "address_rows": target.read("address").groupBy("account_id").count(),
        "line_rows": skew_join(orders_df.distinct(), line_counts_df, "o_orderkey")
        .groupBy("customer_key")
        .sum("count"),
    }
    counts_df = target.read("customer").groupBy("c_custkey").count()
    counts_df = counts_df.toDF("customer_key", "customer_rows")
    for name, df in child_counts.items():
        counts_df = counts_df.join(
            df.toDF("customer_key", name), "customer_key", "left"
        )
    return counts_df.fillna(0)


def _select_distinct_keys(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.select(col(column).alias(alias)).distinct()
