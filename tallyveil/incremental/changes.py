"""Apply a change data capture (CDC) feed whose inserts, updates and deletes may be out of order.

The latest change per key is applied, ordered by ``changed_at`` and then ``change_id``. A delete
removes all rows for the key; any other change leaves exactly one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyveil.incremental.batch_log import BatchLog
from tallyveil.incremental.tables import replace_keys
from tallyveil.operators.joins import skew_join
from tallyveil.operators.keys import KeySet
from tallyveil.operators.latest import latest_per_key
from tallyveil.storage.target import Target

CHANGE_ORDER = ("changed_at", "change_id")
CHANGE_COLUMNS = (*CHANGE_ORDER, "change_type")
IS_UPSERT = "change_type <> 'D'"


def compute_merged_rows(
    base_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Return ``base_df`` with all changes applied as a single batch, without writing the result."""
    latest_df = latest_per_key(changes_df, [key], CHANGE_ORDER)
    unchanged_df = skew_join(base_df, latest_df.select(key), key, "left_anti")
    return unchanged_df.unionByName(latest_df.filter(IS_UPSERT).select(base_df.columns))


def apply_changes(
    target: Target,
    table: str,
    key: str,
    changes_df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    replace_fn: Callable[[DataFrame, DataFrame, Mapping[str, Any]], None] | None = None,
) -> None:
    """Merge one batch of changes into an existing partitioned table.

    ``transform_fn`` converts the latest inserts and updates into table rows. Applied changes are
    logged, so replaying a batch is a no-op and a stale, late-arriving change cannot overwrite a
    newer one or restore a deleted key. ``replace_fn`` receives the changed keys, their new rows and
    the properties to publish with ``table``; by default it rewrites the affected month partitions.
    """
    deduplicate = partial(latest_per_key, keys=[key], order=CHANGE_ORDER)
    log = BatchLog(target, table, "applied_changes", key, deduplicate)
    latest_df = deduplicate(changes_df)
    if not log.is_empty:
        logged_df = KeySet(changes_df, key).select(log.read())
        applied_df = logged_df.select(key, struct(*CHANGE_ORDER).alias("applied"))
        is_stale = struct(*CHANGE_ORDER) <= col("applied")
        latest_df = skew_join(latest_df, applied_df, key, "left_anti", is_stale)
    latest_df = log.append(latest_df)
    if not latest_df.isEmpty():
        replace_fn = replace_fn or partial(replace_keys, target, table, key)
        replace_fn(latest_df, transform_fn(latest_df.filter(IS_UPSERT)), log.properties)
