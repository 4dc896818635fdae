"""Jobs that build complete targets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyveil.incremental.changes import CHANGE_COLUMNS, compute_merged_rows
from tallyveil.masking.audits import count_visible_values
from tallyveil.masking.declared import build_tag_declarations
from tallyveil.masking.policies import (
    LEVEL_1,
    LEVEL_2,
    MASK_ANONYMOUS,
    MASK_HASH,
    UNCLEARED_ROLE,
)
from tallyveil.models import sales, staging
from tallyveil.models.address import ADDRESS_SEED, load_archived_seed
from tallyveil.models.project import (
    ADDRESS_MODEL,
    DIMENSION,
    FACT,
    MART,
    ORDER_TOTALS,
    SALES_MODELS,
    ComputedModels,
)
from tallyveil.operators.diff import diff_by_key
from tallyveil.plans.build import build, get_built_models
from tallyveil.plans.dev_sample import sample_counts, write_sample
from tallyveil.plans.reports import relation_report
from tallyveil.quality.quarantine import accepted_models, validate_sources
from tallyveil.quality.suite import run_suite
from tallyveil.session import map_concurrently, run_concurrently
from tallyveil.sources.tables import SALES_SOURCE_KEYS, Sources
from tallyveil.storage.annotations import Tag
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import Target

CUSTOMER_TAGS = {
    ("stg_customers", "customer_name"): Tag(LEVEL_1, MASK_HASH),
    ("stg_customers", "market_segment"): Tag(LEVEL_2, MASK_ANONYMOUS),
    ("dim_customers", "customer_name"): Tag(LEVEL_1, MASK_HASH),
    ("fct_orders", "customer_name"): Tag(LEVEL_1, MASK_HASH),
}


def project_build(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Load the seed, build every model, run the checks and report on each relation.

    Failed checks are reported but do not stop the build or remove rows.
    """
    target = target or Target.scratch(spark)
    sources = Sources(spark, source_dir).require(
        *SALES_SOURCE_KEYS, "address_csv_lines"
    )
    # The fact table and the checks both use the order totals; materialize them to join only once.
    _, order_totals_df = run_concurrently(
        spark,
        lambda: load_archived_seed(sources, target),
        lambda: materialize(ComputedModels(sources)[ORDER_TOTALS.name], "order_totals"),
    )
    build(sources, target, computed={ORDER_TOTALS.name: order_totals_df})
    built_models = get_built_models(target)
    built_models[ORDER_TOTALS.name] = order_totals_df
    return relation_report(built_models, run_suite(built_models, target))


def build_declared_tags(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Rebuild with declared tags only and count the tagged values visible to the uncleared role.

    Address tags come from ``model_columns`` and sales model tags from ``CUSTOMER_TAGS``. A new
    target is built twice, so the result always reflects the tags that persist after a rebuild.
    """
    target = target or Target.scratch(spark)
    sources = Sources(spark, source_dir).require(*SALES_SOURCE_KEYS, "model_columns")
    address_tags_df = sources.read("model_columns").filter(
        f"model_name = '{ADDRESS_MODEL.name}'"
    )
    tags_df = address_tags_df.unionByName(
        build_tag_declarations(spark, CUSTOMER_TAGS), True
    )
    untagged_seed = replace(
        ADDRESS_SEED, annotations=replace(ADDRESS_SEED.annotations, tags={})
    )
    load_archived_seed(sources, target, untagged_seed)
    if not target.has(MART.relation):
        build(sources, target, declarations=tags_df)
    build(sources, target, declarations=tags_df)
    return count_visible_values(target, UNCLEARED_ROLE)


def mart_sales_by_region(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Build the staging views, customer dimension, order fact and monthly sales mart."""
    target = target or Target.scratch(spark)
    build(Sources(spark, source_dir), target, SALES_MODELS)
    return target.read(MART.relation)


def mart_sales_screened(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Quarantine rows that fail the staging checks and build the mart from the accepted rows."""
    target = target or Target.scratch(spark)
    sources = Sources(spark, source_dir).require(*SALES_SOURCE_KEYS)
    validate_sources(sources, target)
    mart_df = ComputedModels(sources, **accepted_models(target))[MART.name]
    return target.store("mart_sales_screened", mart_df, MART.annotations)


def target_fact_diff(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Report the orders that pending changes would insert, delete or update in the fact table.

    Builds the fact table in the target's ``prod`` area (without the changes) and ``dev`` area
    (with the changes applied), then diffs the two stored tables.
    """
    target = target or Target.scratch(spark, "release")
    sources = Sources(spark, source_dir).require(*SALES_SOURCE_KEYS, "order_updates")
    changes_df = staging.ORDERS.stage(sources.read("order_updates"), *CHANGE_COLUMNS)
    models = ComputedModels(sources)
    orders_df = models["stg_orders"]
    order_dfs = {
        "prod": orders_df,
        "dev": compute_merged_rows(orders_df, changes_df, "order_key"),
    }
    totals_df = materialize(sales.line_totals(models["stg_lineitems"]), "line_totals")
    dim_df = models[DIMENSION.name]

    def build_fact(area: str) -> DataFrame:
        fact_df = sales.order_fact(
            sales.orders_with_totals(order_dfs[area], totals_df), dim_df
        )
        return target.area(area).store(FACT.relation, fact_df, FACT.annotations)

    prod_df, dev_df = map_concurrently(spark, build_fact, order_dfs)
    return diff_by_key(prod_df, dev_df, "order_key", "net_sales_amount").toDF(
        "order_key", "difference", "prod_rows", "dev_rows", "net_change"
    )


def masked_dev_sample(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Write a masked customer sample to a development target and return row counts per customer."""
    target = target or Target.scratch(spark)
    write_sample(Sources(spark, source_dir), target)
    return sample_counts(target)
