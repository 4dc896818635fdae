"""Jobs that check, reconcile and profile the sales data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyveil.models import staging
from tallyveil.models.project import (
    DIMENSION,
    ORDER_TOTALS,
    ComputedModels,
    sales_models,
)
from tallyveil.operators.frames import labelled, union_all
from tallyveil.operators.sketches import find_heavy_hitters
from tallyveil.quality import reconciliation, violations
from tallyveil.quality.checks import run_checks
from tallyveil.quality.profile import load_delays, profile_columns
from tallyveil.quality.quarantine import count_outcomes, validate_sources
from tallyveil.quality.suite import DOCUMENTED_RULES, run_suite
from tallyveil.sources.tables import Sources
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import Target

_log = logging.getLogger(__name__)

PROFILED_SOURCES = ("customer", "orders", "lineitem", "address")
JOIN_KEYS = {"lineitem": "l_orderkey", "orders": "o_custkey", "customer": "c_nationkey"}
EVENT_DATES = {
    "orders": "o_orderdate",
    "lineitem": "l_shipdate",
    "customer_updates": "changed_at",
    "order_updates": "changed_at",
}

# Allowing for sketch error, this reports every key with at least 2% of rows and none below 1%.
HEAVY_HITTER_THRESHOLD = 0.015


def dq_suite(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Run all declared checks on the sales models, without building them, and store the report."""
    models = sales_models(spark, source_dir)
    # Three checked models depend on the order totals; materialize them to avoid rescanning lines.
    models[ORDER_TOTALS.name] = materialize(models[ORDER_TOTALS.name], "order_totals")
    result = run_suite(models, target or Target.scratch(spark))
    if not result.passed:
        _log.warning("some checks failed; the report says which")
    return result.report.drop("row_count")


def dq_unique(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Store the duplicate primary keys found in the staging models."""
    df = violations.repeated_keys(ComputedModels(Sources(spark, source_dir)))
    return _store_report(
        df, "repeated_keys", "Primary keys that occur more than once.", target
    )


def dq_not_null(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Store the staged orders and line items with a null in a required key."""
    df = violations.rows_without_key(ComputedModels(Sources(spark, source_dir)))
    return _store_report(
        df, "rows_without_key", "Orders and lines that lack a key.", target
    )


def dq_relationships(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Store orders with no matching customer and line items with no matching order."""
    df = violations.rows_without_parent(ComputedModels(Sources(spark, source_dir)))
    return _store_report(
        df, "rows_without_parent", "Orders and lines with no parent row.", target
    )


def dq_line_key_unique(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Store duplicate (order, line number) keys, distinguishing re-sent rows from conflicts."""
    df = violations.repeated_line_keys(staging.LINES.read(Sources(spark, source_dir)))
    return _store_report(
        df, "repeated_line_keys", "Line keys that occur more than once.", target
    )


def dq_documented_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the accepted values, rate ranges and foreign keys documented only in descriptions."""
    models = sales_models(spark, source_dir)
    return union_all(
        run_checks(models, [check]).select(
            lit(rule).alias("rule_name"),
            "checked_rows",
            "failures",
            "bad_values",
            "passed",
        )
        for rule, check in DOCUMENTED_RULES.items()
    )


def quarantine_sources(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Split customers, orders and line items into accepted and quarantined rows."""
    target = target or Target.scratch(spark)
    validate_sources(Sources(spark, source_dir), target)
    return count_outcomes(target)


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which staged sales the mart drops or counts more than once."""
    models = sales_models(spark, source_dir)
    return reconciliation.reconcile_line_sales(
        models["stg_orders"], models["stg_lineitems"], models[DIMENSION.name]
    )


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose header total does not reconcile with their line items."""
    models = ComputedModels(Sources(spark, source_dir))
    return reconciliation.find_mismatched_totals(
        models["stg_orders"], models["stg_lineitems"]
    )


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find approximate heavy hitters among the order, customer and nation join keys."""
    sources = Sources(spark, source_dir).require(*JOIN_KEYS)
    return union_all(
        find_heavy_hitters(sources.read(name), key, HEAVY_HITTER_THRESHOLD)
        for name, key in JOIN_KEYS.items()
    )


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the large sources for nulls and approximate distinct counts."""
    sources = Sources(spark, source_dir).require(*PROFILED_SOURCES)
    return union_all(
        labelled(profile_columns(sources.scan(name)), table_name=f"src_{name}")
        for name in PROFILED_SOURCES
    )


def source_load_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the event-to-load delay in days, by source and load month."""
    sources = Sources(spark, source_dir).require(*EVENT_DATES)
    return union_all(
        labelled(load_delays(sources.read(name), event_date_col), source_name=name)
        for name, event_date_col in EVENT_DATES.items()
    )


def _store_report(
    df: DataFrame, name: str, description: str, target: Target | None
) -> DataFrame:
    target = target or Target.scratch(df.sparkSession)
    return target.area("quality").store(name, df, Annotations(description))
