"""Upsert the current address of each account into a table that preserves its masking tags."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyveil.incremental.appends import PART, append_rows
from tallyveil.incremental.tables import KeyedTable
from tallyveil.models.address import ADDRESS_ANNOTATIONS, ADDRESS_COLUMNS
from tallyveil.operators.joins import skew_join
from tallyveil.operators.keys import KeySet
from tallyveil.operators.latest import latest_per_key
from tallyveil.sources.tables import LOADED_AT
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import Target

TABLE = "current_address"
QUARANTINE_TABLE = "address_without_account"
KEY = "account_id"

_CURRENT_ANNOTATIONS = Annotations(
    "The latest address of each account, in plaintext and tagged for masking.",
    {**ADDRESS_ANNOTATIONS.columns, LOADED_AT: "The load that brought the address."},
    ADDRESS_ANNOTATIONS.tags,
)
_QUARANTINE_ANNOTATIONS = replace(
    _CURRENT_ANNOTATIONS, description="Addresses that came without an account."
)


def current_addresses(target: Target) -> KeyedTable:
    return KeyedTable(target, TABLE, [KEY])


def upsert_addresses(target: Target, addresses: DataFrame) -> None:
    """Upsert a batch of source addresses, creating the table if it does not exist.

    Keeps the most recently loaded row per account, breaking ties by the greatest address. Existing
    and incoming rows are ranked together, so the upsert is idempotent and independent of batch
    order. Only accounts in the batch are written. Rows with a null account ID are quarantined.
    """
    addresses = addresses.select(*ADDRESS_COLUMNS, LOADED_AT)
    _quarantine(target.area("quarantine"), addresses.filter(col(KEY).isNull()))
    table = current_addresses(target)
    batch_df = addresses.filter(col(KEY).isNotNull())
    if not target.has(TABLE):
        table.create(_get_latest_addresses(batch_df), _CURRENT_ANNOTATIONS)
        return
    account_keys = KeySet(batch_df, KEY)
    table.replace(
        account_keys.frame,
        _get_latest_addresses(account_keys.select(table.read()).unionByName(batch_df)),
    )


def _get_latest_addresses(addresses: DataFrame) -> DataFrame:
    return latest_per_key(addresses, [KEY], [LOADED_AT])


def _quarantine(quarantine_area: Target, invalid_df: DataFrame) -> None:
    """Append rows that are not already quarantined, so replaying a batch adds no duplicates."""
    if quarantine_area.has(QUARANTINE_TABLE):
        load_times_df = materialize(invalid_df.select(LOADED_AT).distinct(), "loads")
        existing_df = skew_join(
            quarantine_area.read(QUARANTINE_TABLE).drop(PART),
            load_times_df,
            LOADED_AT,
            "left_semi",
        )
        invalid_df = invalid_df.exceptAll(existing_df)
    append_rows(quarantine_area, QUARANTINE_TABLE, invalid_df, _QUARANTINE_ANNOTATIONS)
