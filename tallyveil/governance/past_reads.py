"""Audit historical reads against the grants that were active at read time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    when,
)

from tallyveil.functions.text import ascii_upper
from tallyveil.governance.roles import grant_edges, clearance_level
from tallyveil.masking.policies import CLEARANCE_ROLES, NO_CLEARANCE
from tallyveil.operators.graph import temporal_transitive_closure
from tallyveil.operators.history import count_active_periods
from tallyveil.operators.joins import skew_join


def audit_reads(reads: DataFrame, grants: DataFrame) -> DataFrame:
    """Return (read_id, clearance, user_held_role) as of each read's timestamp.

    The role hierarchy is expanded once into the periods when each full grant chain was valid, so
    each read needs only a lookup rather than a graph traversal.
    """
    return _audit(
        reads, grants, temporal_transitive_closure(grant_edges(grants, "ROLE"))
    )


def count_plaintext_reads(reads: DataFrame, grants: DataFrame) -> DataFrame:
    """Count the unmasked reads of each requested account and the distinct users who made them.

    ``place_reads`` exposed prefecture and city, and ``contact_reads`` exposed the full address.
    ``improper_reads`` exposed plaintext under a role that the user did not hold at the time.
    """
    is_plaintext = col("clearance") >= 1
    is_unauthorized = is_plaintext & ~col("user_held_role")
    return (
        reads.filter("account_id IS NOT NULL")
        .join(audit_reads(reads, grants), "read_id")
        .groupBy("account_id")
        .agg(
            count("*").alias("read_count"),
            count_if(is_plaintext).alias("place_reads"),
            count_if(col("clearance") >= 2).alias("contact_reads"),
            count_distinct(when(is_plaintext, ascii_upper("user_name"))).alias(
                "plaintext_users"
            ),
            count_if(is_unauthorized).alias("improper_reads"),
            F.max(when(is_unauthorized, col("read_at"))).alias("last_improper_read_at"),
        )
    )


def find_unused_clearances(
    reads: DataFrame, grants: DataFrame, lookback_days: int = 180
) -> DataFrame:
    """Find users with more plaintext access than they used in the log's last ``lookback_days``."""
    role_closure = temporal_transitive_closure(grant_edges(grants, "ROLE"))
    users = (
        grant_edges(grants, "USER").select(col("source").alias("user_name")).distinct()
    )
    user_role_pairs = users.withColumn("role", explode(lit(list(CLEARANCE_ROLES))))
    current_clearances = (
        _user_role_periods(user_role_pairs, grants, role_closure)
        .filter("valid_to IS NULL")
        .groupBy("user_name")
        .agg(F.max(clearance_level("role")).alias("clearance"))
    )
    last_read_date = reads.agg(F.max("read_at").cast("date")).scalar()
    recent_reads = reads.filter(
        datediff(last_read_date, col("read_at").cast("date")) < lookback_days
    )
    used_clearances = (
        recent_reads.join(_audit(recent_reads, grants, role_closure), "read_id")
        .groupBy(ascii_upper("user_name").alias("user_name"))
        .agg(
            F.max("clearance").alias("used_clearance"), count("*").alias("recent_reads")
        )
    )
    return (
        current_clearances.join(used_clearances, "user_name", "left")
        .fillna({"used_clearance": NO_CLEARANCE, "recent_reads": 0})
        .filter("clearance > greatest(used_clearance, 0)")
    )


def _audit(reads: DataFrame, grants: DataFrame, role_closure: DataFrame) -> DataFrame:
    """Run two as-of lookups per read: role clearance (keyed by a null user) and role membership."""
    keys = ["user_name", "role"]
    sessions = reads.select(
        "read_id",
        ascii_upper("user_name").alias("user_name"),
        ascii_upper("role_name").alias("role"),
        "read_at",
    )
    lookups = sessions.withColumn("user_name", explode(array(lit(None), "user_name")))
    clearance_periods = role_closure.select(
        col("source").alias("role"),
        clearance_level("sink").alias("level"),
        "valid_from",
        "valid_to",
    ).filter("level IS NOT NULL")
    membership_periods = _user_role_periods(
        sessions.select(keys).distinct(), grants, role_closure
    )
    periods = membership_periods.unionByName(
        clearance_periods, allowMissingColumns=True
    )

    counters = {
        f"level_{level}": col("level") == level for level in CLEARANCE_ROLES.values()
    }
    counters["holdings"] = col("level").isNull()
    active_counts = count_active_periods(lookups, periods, keys, "read_at", counters)
    active_levels = [
        when(col(f"level_{level}") > 0, level) for level in CLEARANCE_ROLES.values()
    ]
    return active_counts.groupBy("read_id").agg(
        F.max(
            greatest(lit(NO_CLEARANCE), clearance_level("role"), *active_levels)
        ).alias("clearance"),
        (F.max("holdings") > 0).alias("user_held_role"),
    )


def _user_role_periods(
    user_role_pairs: DataFrame, grants: DataFrame, role_closure: DataFrame
) -> DataFrame:
    """Return membership periods (user_name, role, valid_from, valid_to) for ``user_role_pairs``.

    Grant chains are joined on both endpoints, so only the requested roles appear.
    """
    direct_grants = (
        grant_edges(grants, "USER")
        .groupBy(
            col("source").alias("user_name"), col("sink").alias("granted"), "valid_to"
        )
        .agg(F.min("valid_from").alias("valid_from"))
    )
    chains = role_closure.toDF("granted", "role", "chain_from", "chain_to")
    return (
        skew_join(
            skew_join(user_role_pairs, direct_grants, "user_name"),
            chains,
            ["granted", "role"],
            "left",
        )
        .filter("granted = role OR chain_from IS NOT NULL")
        .selectExpr(
            "user_name",
            "role",
            "greatest(valid_from, chain_from) AS valid_from",
            "least(valid_to, chain_to) AS valid_to",
        )
    )
