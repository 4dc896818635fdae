"""Maintain a slowly changing dimension (SCD Type 2) of customer name, nation and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when

from tallyveil.incremental.batch_log import BatchLog
from tallyveil.incremental.changes import CHANGE_COLUMNS, IS_UPSERT
from tallyveil.incremental.tables import KeyedTable
from tallyveil.masking.policies import LEVEL_1, MASK_HASH
from tallyveil.models import staging
from tallyveil.operators.frames import cached, labelled
from tallyveil.operators.history import build_validity_periods
from tallyveil.operators.keys import KeySet
from tallyveil.operators.latest import latest_per_key
from tallyveil.storage.annotations import Annotations, Tag
from tallyveil.storage.suppression import exclude_erased_accounts
from tallyveil.storage.target import Target

TABLE = "customer_history"
KEY = "customer_key"
TRACKED = ("customer_name", "nation_key", "market_segment")

_HISTORY_ANNOTATIONS = Annotations(
    "Versions of each customer's name, nation and segment.",
    {
        **staging.CUSTOMERS.annotations.columns,
        "valid_from": "When the version began.",
        "valid_to": "When it was replaced or deleted, exclusive; null while it stands.",
        "is_current": "True for the version that stands.",
    },
    {"customer_name": Tag(LEVEL_1, MASK_HASH)},
)


def build_customer_versions(changes_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from each customer's complete set of staged changes.

    Changes with the same timestamp are deduplicated by highest ``change_id``. A change that alters
    no tracked column creates no version, and a delete closes the current one.
    """
    state = when(expr(IS_UPSERT), struct(*TRACKED)).alias("state")
    deduplicated_df = latest_per_key(changes_df, [KEY, "changed_at"], ["change_id"])
    periods_df = build_validity_periods(
        deduplicated_df.select(KEY, "changed_at", state), KEY, "changed_at", "state"
    )
    return periods_df.selectExpr(
        KEY, "valid_from", "valid_to", "state.*", "valid_to IS NULL AS is_current"
    )


def history_table(target: Target) -> KeyedTable:
    return KeyedTable(target, TABLE, [KEY, "valid_from"])


def change_log(target: Target) -> BatchLog:
    """Return the log of all changes used to build the history table."""
    owner_table = history_table(target).log
    return BatchLog(target, owner_table, "all_changes", KEY, lambda df: df.distinct())


def update_history(target: Target, updates: DataFrame) -> None:
    """Merge a batch of ``customer_updates``, creating the history table if it does not exist.

    A late-arriving change can split a validity period or turn a later no-op into a real change.
    All changes are therefore retained, and versions are rebuilt for every customer in the batch.
    Only versions that differ from the stored ones are written.
    """
    table = history_table(target)
    log = change_log(target)
    staged_df = staging.CUSTOMERS.stage(updates, *CHANGE_COLUMNS)
    changes_df = _HISTORY_ANNOTATIONS.apply(
        staged_df.select(KEY, *CHANGE_COLUMNS, *TRACKED)
    )
    batch_df = log.append(exclude_erased_accounts(target, table.log, changes_df))
    if not target.has(TABLE):
        table.create(
            build_customer_versions(log.read()), _HISTORY_ANNOTATIONS, log.properties
        )
        return
    customer_keys = KeySet(batch_df, KEY)
    existing_df = customer_keys.select(table.read())
    rebuilt_df = build_customer_versions(customer_keys.select(log.read()))
    combined_df = labelled(existing_df, side=-1).unionByName(
        labelled(rebuilt_df, side=1)
    )
    diff_df = (
        combined_df.groupBy(rebuilt_df.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side <> 0")
    )
    with cached(diff_df):
        added_df = diff_df.filter("side > 0").drop("side")
        table.replace(diff_df.filter("side < 0"), added_df, log.properties)
