"""Suppression list that keeps erased accounts from being re-ingested into personal data tables."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from tallyveil.operators.joins import skew_join

if TYPE_CHECKING:
    from tallyveil.storage.target import Target

# Single-column table. Its ``GUARDED`` property maps each relation to its account key column.
ERASED_ACCOUNTS = "erased_accounts"
GUARDED = "guarded"


def exclude_erased_accounts(target: Target, relation: str, df: DataFrame) -> DataFrame:
    """Drop erased accounts from ``df`` if ``relation`` is guarded. Applied on every write."""
    account_col = target.properties(ERASED_ACCOUNTS).get(GUARDED, {}).get(relation)
    if account_col is None:
        return df
    return skew_join(
        df, target.read(ERASED_ACCOUNTS).toDF(account_col), account_col, "left_anti"
    )
