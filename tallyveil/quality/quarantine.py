"""Validate sources against the staging checks and quarantine the rows that fail.

Each source is written once, as ``screened_<source>``, with accepted and quarantined rows in
separate partitions. The views ``accepted_<source>`` and ``quarantined_<source>`` read from that
table, so both sets of rows are always replaced together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tallyveil.errors import QualityError
from tallyveil.models import staging
from tallyveil.operators.frames import labelled, union_all
from tallyveil.operators.joins import skew_join, find_unmatched_keys
from tallyveil.quality.checks import run_checks
from tallyveil.quality.suite import STAGING_CHECKS
from tallyveil.session import map_concurrently
from tallyveil.sources.tables import Sources
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import DraftTable, Target


@dataclass(frozen=True)
class SourceValidation:
    """Key constraints for a source. ``parent_key`` references the previously validated source."""

    model: staging.StagingModel
    key: str
    unique: bool
    parent_key: str | None = None

    def relation(self, part: str) -> str:
        return f"{part}_{self.model.source}"


# Validate parents first so that rejections cascade from customers to orders to line items.
SOURCE_VALIDATIONS = (
    SourceValidation(staging.CUSTOMERS, "c_custkey", unique=True),
    SourceValidation(staging.ORDERS, "o_orderkey", unique=True, parent_key="o_custkey"),
    SourceValidation(
        staging.LINES, "l_orderkey", unique=False, parent_key="l_orderkey"
    ),
)

_VALIDATED_ANNOTATIONS = Annotations(
    "Every row of a source, with the outcome of the staging checks.",
    {
        "outcome": "accepted, null_key, repeated_key or no_parent.",
        "refused": "0 if accepted.",
    },
)


def with_outcome(
    df: DataFrame, spec: SourceValidation, parent_keys_df: DataFrame | None
) -> DataFrame:
    """Add ``outcome``, set to the first match of null_key, repeated_key, no_parent or accepted.

    All rows with a duplicate key are rejected because the correct one cannot be determined. Invalid
    keys are computed first from the key columns alone, avoiding a full-row shuffle if they are few.
    """
    flagged_df = df
    outcome = when(col(spec.key).isNull(), "null_key")
    if spec.unique:
        keys_df = df.groupBy(spec.key).agg((count("*") > 1).alias("_repeated"))
        duplicate_keys_df = materialize(keys_df.filter("_repeated"), "repeated")
        flagged_df = skew_join(flagged_df, duplicate_keys_df, spec.key, "left")
        outcome = outcome.when(col("_repeated"), "repeated_key")
    if spec.parent_key:
        orphans_df = find_unmatched_keys(
            df, parent_keys_df.toDF(spec.parent_key), spec.parent_key
        )
        flagged_df = skew_join(
            flagged_df, labelled(orphans_df, _orphan=True), spec.parent_key, "left"
        )
        outcome = outcome.when(
            col(spec.parent_key).isNull() | col("_orphan"), "no_parent"
        )
    return flagged_df.select(
        *df.columns, outcome.otherwise("accepted").alias("outcome")
    )


def validate_sources(sources: Sources, target: Target) -> None:
    """Overwrite the target's accepted and quarantined customers, orders and line items.

    Uses write-audit-publish: nothing is published until the accepted rows pass the staging checks.
    """
    drafts = {}
    staging_models = {}
    parent_keys_df = None
    for spec in SOURCE_VALIDATIONS:
        flagged_df = with_outcome(sources.scan(spec.model.source), spec, parent_keys_df)
        df = flagged_df.selectExpr("*", "int(outcome <> 'accepted') AS refused")
        drafts[spec] = target.draft(
            spec.relation("screened"),
            df,
            _VALIDATED_ANNOTATIONS,
            ["refused"],
            rebalance=False,
        )
        accepted_df = target.preview(drafts[spec]).filter("refused = 0")
        staging_models[spec.model.name] = spec.model.stage(accepted_df)
        parent_keys_df = accepted_df.select(spec.key)
    _assert_staging_checks_pass(staging_models)
    map_concurrently(
        target.spark,
        lambda spec: _publish(target, spec, drafts[spec]),
        SOURCE_VALIDATIONS,
    )


def accepted_models(target: Target) -> dict[str, DataFrame]:
    """Return the staging models computed from the accepted rows, keyed by model name."""
    return {
        spec.model.name: spec.model.stage(target.read(spec.relation("accepted")))
        for spec in SOURCE_VALIDATIONS
    }


def count_outcomes(target: Target) -> DataFrame:
    """Count rows and distinct keys for each source and validation outcome."""
    return union_all(
        target.read(spec.relation("screened"))
        .groupBy(lit(spec.model.source).alias("source_name"), "outcome")
        .agg(
            count("*").alias("row_count"),
            count_distinct(spec.key).alias("distinct_keys"),
        )
        for spec in SOURCE_VALIDATIONS
    )


def _assert_staging_checks_pass(models: dict[str, DataFrame]) -> None:
    report_df = run_checks(
        models, [check for check in STAGING_CHECKS if check.model in models]
    )
    failures = [
        f"{row.check_name} on {row.model_name}.{row.column_name}"
        for row in report_df.collect()
        if not row.passed
    ]
    if failures:
        raise QualityError(
            f"the accepted rows fail {', '.join(failures)}; nothing was published"
        )


def _publish(target: Target, spec: SourceValidation, draft: DraftTable) -> None:
    target.publish(draft)
    table = target.qualified(draft.name)
    target.publish_view(
        spec.relation("accepted"),
        f"SELECT * EXCEPT (outcome, refused) FROM {table} WHERE refused = 0",
        Annotations("Source rows that pass the staging checks, unchanged."),
    )
    target.publish_view(
        spec.relation("quarantined"),
        f"SELECT * EXCEPT (refused) FROM {table} WHERE refused = 1",
        Annotations("Source rows that were refused, with the reason."),
    )
