"""Permanently erase accounts from the PII tables and all their masked copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, regexp_extract

from tallyveil.incremental import addresses, snapshot
from tallyveil.masking.editions import get_variants, publish_variants
from tallyveil.models.address import ADDRESS_SEED
from tallyveil.models.project import ADDRESS_MODEL
from tallyveil.operators.frames import labelled, literal_frame, union_all
from tallyveil.operators.joins import skew_join
from tallyveil.session import map_concurrently
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.suppression import (
    ERASED_ACCOUNTS,
    GUARDED,
    exclude_erased_accounts,
)
from tallyveil.storage.target import WRITE_PREFIX, Target

PII_RELATIONS = (
    ADDRESS_SEED.name,
    ADDRESS_MODEL.relation,
    addresses.TABLE,
    snapshot.TABLE,
)
ACCOUNT_COLUMNS = ("account_id", "customer_key")

_TRACE_SCHEMA = "relation_name string, area string, folder string, account_id bigint"
_ERASED_ANNOTATIONS = Annotations(
    "Accounts that were erased, and that later loads must leave out.",
    {"account_id": "The account, or customer key."},
)


def erase_accounts(target: Target, requests: DataFrame) -> list[str]:
    """Delete every ``account_id`` in ``requests`` from ``PII_RELATIONS`` and their masked copies.

    The accounts are first added to a suppression list applied to all later writes to those tables.
    The tables and copies are then rewritten, preserving tags and descriptions, and their old files
    are deleted. The operation is idempotent and safe to retry after an interruption.

    Only folders written by this process are deleted. Returns the folders left by earlier processes,
    which may still contain erased rows: the erasure is complete once they are expired.
    """
    account_ids = requests.select("account_id").dropna()
    if target.has(ERASED_ACCOUNTS):
        account_ids = account_ids.union(target.read(ERASED_ACCOUNTS))
    key_by_table = {
        ADDRESS_SEED.name: "account_id",
        ADDRESS_MODEL.relation: "account_id",
        addresses.current_addresses(target).log: addresses.KEY,
        snapshot.history_table(target).log: snapshot.KEY,
    }
    target.write_table(
        ERASED_ACCOUNTS,
        account_ids.distinct(),
        _ERASED_ANNOTATIONS,
        properties={GUARDED: key_by_table},
    )

    existing = [name for name in PII_RELATIONS if target.has(name)]
    map_concurrently(
        target.spark, lambda name: _rewrite_without_erased(target, name), existing
    )
    map_concurrently(
        target.spark,
        lambda name: publish_variants(target, name, get_variants(target, name)),
        existing,
    )

    tables = [(target, name) for name in key_by_table]
    tables += [
        (target.area(area), name)
        for name in existing
        for area in get_variants(target, name)
    ]
    stale_folders = [
        folder
        for table_target, name in tables
        for folder in _list_stale_folders(table_target, name)
    ]
    stale_folders += snapshot.change_log(target).unused_folders()
    return [
        folder for folder in stale_folders if not target.files.remove_if_own(folder)
    ]


def find_erasure_traces(target: Target) -> DataFrame:
    """Find residual rows of erased accounts: (relation_name, area, folder, account_id, row_count).

    Scans every table in the target that has one of the ``ACCOUNT_COLUMNS``, whether or not erasure
    covers it, along with its masked copies, which are identified by ``area``. ``folder`` is null
    for current rows; otherwise it is the path of an earlier version or an unpublished write.
    Only the account column is read. The logs maintained by incremental jobs are not scanned.
    """
    erased_accounts = target.read(ERASED_ACCOUNTS)
    account_dfs = [literal_frame(target.spark, [], _TRACE_SCHEMA)]
    for name in set(target.relations()) - {ERASED_ACCOUNTS}:
        for area in (None, *get_variants(target, name)):
            stored_dfs = _read_stored_accounts(
                target.area(area) if area else target, name
            )
            account_dfs += [
                labelled(df, relation_name=name, area=area) for df in stored_dfs
            ]
    columns = account_dfs[0].columns
    row_counts = (
        union_all(account_dfs).groupBy(columns).agg(count("*").alias("row_count"))
    )
    return skew_join(row_counts, erased_accounts, "account_id", "left_semi")


def _read_stored_accounts(target: Target, name: str) -> list[DataFrame]:
    """Read (folder, account_id) from a relation's stale folders and any materialized current rows."""
    if not target.has(name):
        return []
    current_df = target.read(name)
    key = next(
        (column for column in ACCOUNT_COLUMNS if column in current_df.columns), None
    )
    if key is None:
        return []
    account_id = col(key).try_cast("bigint").alias("account_id")
    account_dfs = []
    if target.version(name).query is None:
        account_dfs.append(labelled(current_df.select(account_id), folder=None))
    if stale_folders := _list_stale_folders(target, name):
        reader = target.spark.read.schema(current_df.select(key).schema)
        folder = regexp_extract("_metadata.file_path", f"^.*/{WRITE_PREFIX}[^/]+", 0)
        stale_df = reader.parquet(*stale_folders, recursiveFileLookup=True)
        account_dfs.append(stale_df.select(folder.alias("folder"), account_id))
    return account_dfs


def _rewrite_without_erased(target: Target, name: str) -> None:
    if name == snapshot.TABLE:
        history = snapshot.history_table(target)
        log = snapshot.change_log(target)
        changes = exclude_erased_accounts(target, history.log, log.read())
        log.clear()
        log.append(changes)
        history.compact(log.properties)
    elif name == addresses.TABLE:
        addresses.current_addresses(target).compact()
    elif (version := target.version(name)).query is None:
        layout = version.partition_by, version.properties, version.sort_by
        target.write_table(name, target.read(name), version.annotations, *layout)


def _list_stale_folders(target: Target, name: str) -> list[str]:
    """List the folders left by a relation's earlier versions and failed writes."""
    active_folders = (
        set(target.version(name).folders.values()) if target.has(name) else set()
    )
    entries = set(target.files.names(f"{target.folder}/{name}")) - active_folders
    return [
        f"{target.folder}/{name}/{e}"
        for e in sorted(entries)
        if e.startswith(WRITE_PREFIX)
    ]
