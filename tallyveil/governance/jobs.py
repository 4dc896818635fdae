"""Access control and audit jobs."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyveil.errors import MaskingError
from tallyveil.governance import lineage, past_reads, roles
from tallyveil.governance.accounts import account_groups
from tallyveil.governance.erasure import erase_accounts, find_erasure_traces
from tallyveil.incremental import snapshot
from tallyveil.masking.declared import find_declaration_problems, tag_settings
from tallyveil.masking.policies import LOWER_ROLES
from tallyveil.masking.publish import publish_copies, role_area
from tallyveil.masking.reads import mask_by_clearance
from tallyveil.models.address import ADDRESS_ANNOTATIONS, ADDRESS_SEED, address_table
from tallyveil.models.project import ADDRESS_MODEL, DIMENSION, FACT, ComputedModels
from tallyveil.operators.frames import labelled, union_all
from tallyveil.operators.joins import skew_join
from tallyveil.session import run_concurrently
from tallyveil.sources.tables import SALES_SOURCE_KEYS, Sources
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import Target

_log = logging.getLogger(__name__)


def role_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the transitive closure of the role hierarchy."""
    return roles.held_roles(Sources(spark, source_dir).read("role_grants"))


def user_clearance(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each user's effective clearance and the directly granted role that provides it."""
    return roles.user_clearances(Sources(spark, source_dir).read("role_grants"))


def masked_read_inherited(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each read request's addresses, masked by the session role's effective clearance."""
    sources = Sources(spark, source_dir).require(
        "address_reads", "role_grants", "address"
    )
    requests = roles.with_clearance(
        sources.read("address_reads"), sources.read("role_grants")
    )
    requested_addresses = skew_join(
        requests.select("read_id", "clearance", "account_id"),
        address_table(sources.read("address")),
        "account_id",
    )
    return mask_by_clearance(requested_addresses, "clearance")


def read_clearance_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit each session's clearance and whether its user held the role, as of the read time."""
    sources = Sources(spark, source_dir)
    return past_reads.audit_reads(
        sources.read("address_reads"), sources.read("role_grants")
    )


def account_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count plaintext reads of each account's address, both authorized and unauthorized."""
    sources = Sources(spark, source_dir)
    return past_reads.count_plaintext_reads(
        sources.read("address_reads"), sources.read("role_grants")
    )


def unused_clearance(spark: SparkSession, source_dir: str) -> DataFrame:
    """List users whose clearance exceeds the level used by their recent reads."""
    sources = Sources(spark, source_dir)
    return past_reads.find_unused_clearances(
        sources.read("address_reads"), sources.read("role_grants")
    )


def tag_lineage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find columns upstream or downstream of protected data with a weaker or missing tag."""
    return lineage.find_tag_gaps(Sources(spark, source_dir).read("model_columns"))


def tag_propagation(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Propagate the strictest upstream tag to each derived column and store the tag declarations.

    The ``propagated_tags`` table is published only if the declarations pass validation.
    """
    target = target or Target.scratch(spark)
    model_columns = Sources(spark, source_dir).read("model_columns")
    tags = materialize(lineage.propagate_tags(model_columns), "tags")
    declarations = (
        tags.filter("storable")
        .join(model_columns.drop("tag_settings"), lineage.COLUMN_KEY)
        .withColumn("tag_settings", tag_settings(col("tag_name"), col("tag_value")))
    )
    table_annotations = Annotations(
        "Declarations of one masking tag per column, as its lineage requires."
    )
    draft = target.draft(
        "propagated_tags", declarations.select(model_columns.columns), table_annotations
    )
    if violation := find_declaration_problems(target.preview(draft)).first():
        raise MaskingError(
            f"the tag of {violation.model_name}.{violation.column_name} is {violation.problem}"
        )
    target.publish(draft)
    return tags


def model_impact(
    spark: SparkSession,
    source_dir: str,
    changed: Collection[str] = (ADDRESS_SEED.name, ADDRESS_MODEL.name),
) -> DataFrame:
    """List the models to rebuild for the ``changed`` models (default: address seed and table)."""
    return lineage.find_affected_models(
        Sources(spark, source_dir).read("model_columns"), changed
    )


def documentation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each model's documented columns, tagged columns and broken lineage links."""
    return lineage.compute_documentation_coverage(
        Sources(spark, source_dir).read("model_columns")
    )


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts linked by shared phone or fax numbers, directly or transitively."""
    return account_groups(Sources(spark, source_dir).read("address"))


def account_erasure(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Load and publish the addresses and customer history, then apply the erasure requests.

    Returns the remaining rows of both tables as seen at each clearance level.
    """
    target = target or Target.scratch(spark)
    sources = Sources(spark, source_dir).require(
        "address", "customer_updates", "erasure_requests"
    )

    def load_addresses() -> None:
        target.write_table(
            ADDRESS_MODEL.relation,
            address_table(sources.read("address")),
            ADDRESS_ANNOTATIONS,
        )
        publish_copies(target, ADDRESS_MODEL.relation, LOWER_ROLES)

    def load_history() -> None:
        snapshot.update_history(target, sources.read("customer_updates"))
        publish_copies(target, snapshot.TABLE, LOWER_ROLES)

    run_concurrently(spark, load_addresses, load_history)
    for folder in erase_accounts(target, sources.read("erasure_requests")):
        _log.warning("%s may hold erased accounts and must be expired", folder)
    role_targets = {role: role_area(target, role) for role in LOWER_ROLES} | {
        "SECURE_LEVEL_2": target
    }
    remaining_dfs = [
        labelled(role_target.read(name), relation_name=name, reader_role=role)
        for name in (ADDRESS_MODEL.relation, snapshot.TABLE)
        for role, role_target in role_targets.items()
    ]
    renamed_dfs = (
        df.withColumnRenamed(snapshot.KEY, "account_id") for df in remaining_dfs
    )
    return union_all(renamed_dfs, pad=True)


def erasure_audit(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Write the address and sales tables, apply the erasure requests, and report residual rows.

    Erasure does not cover sales records, so the result lists the records that need a retention review.
    """
    target = target or Target.scratch(spark)
    sources = Sources(spark, source_dir).require(
        *SALES_SOURCE_KEYS, "address", "erasure_requests"
    )
    unmasked_addresses = address_table(sources.read("address"))
    run_concurrently(
        spark,
        lambda: target.write_table(
            ADDRESS_MODEL.relation, unmasked_addresses, ADDRESS_ANNOTATIONS
        ),
        lambda: DIMENSION.write(target, ComputedModels(sources)),
        lambda: FACT.write(target, ComputedModels(sources)),
    )
    erase_accounts(target, sources.read("erasure_requests"))
    return find_erasure_traces(target)
