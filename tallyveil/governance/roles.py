"""Role inheritance and effective clearance, based on the currently active grants.

A role holds itself and, transitively, every role granted to it. Names ignore ASCII case and are
not trimmed. Users and roles have separate namespaces: sharing a role's name gives a user no access.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tallyveil.functions.text import ascii_upper, ascii_upper_text
from tallyveil.masking.policies import (
    CLEARANCE_ROLES,
    NO_CLEARANCE,
    STANDARD_POLICIES,
    MaskingPolicies,
    get_clearance,
)
from tallyveil.masking.reads import mask_by_clearance
from tallyveil.operators.graph import propagate_labels, transitive_closure
from tallyveil.operators.joins import skew_join


def grant_edges(grants: DataFrame, grantee_type: str) -> DataFrame:
    """Return the grants to ``ROLE`` or ``USER`` grantees as edges from grantee to granted role."""
    return grants.filter(col("grantee_type") == grantee_type).select(
        ascii_upper("grantee_name").alias("source"),
        ascii_upper("role_name").alias("sink"),
        col("granted_at").alias("valid_from"),
        col("revoked_at").alias("valid_to"),
    )


def filter_active_grants(grants: DataFrame) -> DataFrame:
    """Return the grants that have not been revoked."""
    return grants.filter("revoked_at IS NULL")


def clearance_level(role_column: str) -> Column:
    """Map a role name column to its clearance level, or null if it is not a clearance role."""
    return coalesce(
        *(
            when(col(role_column) == name, level)
            for name, level in CLEARANCE_ROLES.items()
        )
    )


def held_roles(grants: DataFrame) -> DataFrame:
    """Return the role closure as (role_name, held_role, depth), using the shortest grant chain."""
    active_grants = filter_active_grants(grants)
    edges = grant_edges(active_grants, "ROLE")
    roles = (
        edges.select("source")
        .union(active_grants.select(ascii_upper("role_name")))
        .distinct()
    )
    self_edges = roles.selectExpr("source", "source AS sink", "0 AS hops")
    closure = self_edges.unionByName(transitive_closure(edges))
    return closure.toDF("role_name", "held_role", "depth")


def role_clearances(grants: DataFrame) -> DataFrame:
    """Return (role, clearance) for each role that holds a clearance role.

    Traverses upward from the clearance roles to avoid expanding the rest of the hierarchy.
    """
    reversed_edges = grant_edges(filter_active_grants(grants), "ROLE").selectExpr(
        "sink AS source", "source AS sink"
    )
    seeds = grants.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(CLEARANCE_ROLES))).alias("node")
    )
    reachable = propagate_labels(
        seeds.withColumn("label", clearance_level("node")), reversed_edges
    )
    return reachable.groupBy(col("node").alias("role")).agg(
        F.max("label").alias("clearance")
    )


def all_role_clearances(grants: DataFrame) -> DataFrame:
    """Return (role_name, clearance) for every role referenced by an active or revoked grant."""
    grantees = grant_edges(grants, "ROLE").select("source")
    roles = (
        grantees.union(grants.select(ascii_upper("role_name"))).distinct().toDF("role")
    )
    roles_with_clearance = roles.join(role_clearances(grants), "role", "left")
    return roles_with_clearance.fillna({"clearance": NO_CLEARANCE}).toDF(
        "role_name", "clearance"
    )


def lookup_clearances(
    roles: Iterable[str], grants: DataFrame | None = None
) -> dict[str, int]:
    """Look up clearances for a small set of roles, from ``grants`` if given, else built-in levels."""
    built_in = {role: get_clearance(role) for role in roles}
    if grants is None:
        return built_in
    normalized_names = {role: ascii_upper_text(role) for role in built_in}
    clearances = dict(
        role_clearances(grants)
        .filter(col("role").isin(*normalized_names.values()))
        .collect()
    )
    return {
        role: clearances.get(name, NO_CLEARANCE)
        for role, name in normalized_names.items()
    }


def with_clearance(reads: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``clearance`` based on ``role_name``; null or unknown roles get ``NO_CLEARANCE``."""
    sessions = reads.withColumn("role", ascii_upper("role_name"))
    sessions_with_clearance = skew_join(
        sessions, role_clearances(grants), "role", "left"
    )
    return sessions_with_clearance.drop("role").fillna({"clearance": NO_CLEARANCE})


def mask_for_granted_role(
    df: DataFrame,
    role: str,
    grants: DataFrame,
    policies: MaskingPolicies = STANDARD_POLICIES,
) -> DataFrame:
    """Mask the tagged columns of ``df`` by the effective clearance of ``role`` under ``grants``."""
    role_clearance = role_clearances(grants).filter(
        col("role") == ascii_upper_text(role)
    )
    df_with_clearance = df.withColumn(
        "_clearance", role_clearance.select("clearance").scalar()
    )
    return mask_by_clearance(df_with_clearance, "_clearance", policies).drop(
        "_clearance"
    )


def user_clearances(grants: DataFrame) -> DataFrame:
    """Return each user's direct and held role counts, clearance, and the direct role providing it.

    Users whose grants were all revoked are included, with zero roles and ``NO_CLEARANCE``.
    """
    direct_roles = (
        grant_edges(grants, "USER")
        .selectExpr(
            "source AS user_name", "if(valid_to IS NULL, sink, NULL) AS role_name"
        )
        .distinct()
    )
    level = clearance_level("held_role")
    role_sort_key = when(level.isNotNull(), struct((-level).alias("rank"), "role_name"))
    return (
        skew_join(direct_roles, held_roles(grants), "role_name", "left")
        .groupBy("user_name")
        .agg(
            count_if(col("depth") == 0).cast("int").alias("direct_roles"),
            count_distinct("held_role").cast("int").alias("held_roles"),
            coalesce(F.max(level), lit(NO_CLEARANCE)).alias("clearance"),
            F.min(role_sort_key)["role_name"].alias("via_role"),
        )
    )
