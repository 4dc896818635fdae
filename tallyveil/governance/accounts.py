"""Group accounts that share a phone or fax number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from tallyveil.operators.graph import connected_components
from tallyveil.operators.joins import skew_join


def account_groups(addresses: DataFrame) -> DataFrame:
    """Return (account_id, group_id, group_size), where group_id is the group's lowest account ID.

    Values with no digit from 1 to 9 are ignored as placeholders. Each account is linked to the
    lowest account ID for each of its numbers rather than pairwise, so the edge count grows
    linearly with the number of accounts. Phone and fax numbers are never persisted.
    """
    valid_addresses = addresses.filter("account_id IS NOT NULL")
    phones = valid_addresses.select(
        "account_id", explode(array("tel", "fax")).alias("number")
    ).filter(col("number").rlike("[1-9]"))
    shared_phones = (
        phones.groupBy("number")
        .agg(F.min("account_id").alias("sink"), F.max("account_id").alias("last"))
        .filter("sink < last")
    )
    edges = skew_join(phones, shared_phones, "number").selectExpr(
        "account_id AS source", "sink"
    )

    members = connected_components(edges).toDF("account_id", "group_id")
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    grouped_accounts = (
        valid_addresses.select("account_id")
        .distinct()
        .join(members, "account_id", "left")
        .withColumn("group_id", coalesce("group_id", "account_id"))
    )
    return skew_join(grouped_accounts, group_sizes, "group_id", "left").fillna(
        {"group_size": 1}
    )
