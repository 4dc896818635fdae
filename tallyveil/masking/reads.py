"""Role-based masking of tagged DataFrames. Each read is a single projection with no shuffle.

Tags are stored in column metadata, which Spark drops from computed columns. Mask immediately after
reading, so that subsequent filters and expressions also operate on masked values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when
from pyspark.sql.types import StructField

from tallyveil.functions.text import identifier
from tallyveil.masking.policies import STANDARD_POLICIES, MaskingPolicies, get_clearance
from tallyveil.storage.annotations import metadata_without_tag


def get_masks_for_clearance(
    df: DataFrame, clearance: int, policies: MaskingPolicies
) -> dict[str, str]:
    """Return the SQL mask expression for each column that requires a level above ``clearance``."""
    rules = {column.name: policies.rule_for(column) for column in df.schema}
    return {
        name: rule.mask
        for name, rule in rules.items()
        if rule and clearance < rule.level
    }


def mask_for_role(
    df: DataFrame, role: str, policies: MaskingPolicies = STANDARD_POLICIES
) -> DataFrame:
    """Mask ``df`` for a built-in role. For any other role, every tagged column is masked."""
    return apply_masks(df, get_masks_for_clearance(df, get_clearance(role), policies))


def apply_masks(df: DataFrame, masks: Mapping[str, str]) -> DataFrame:
    """Replace each column in ``masks`` with its mask expression.

    Tags are removed from masked columns to prevent double masking. Plaintext columns keep their
    tags, so they stay protected if the result is passed to a role with lower clearance.
    """

    def mask_column(column: StructField) -> Column:
        if column.name not in masks:
            return col(identifier(column.name))
        return expr(masks[column.name]).alias(
            column.name, metadata=metadata_without_tag(column)
        )

    return df.select([mask_column(column) for column in df.schema])


def mask_by_clearance(
    df: DataFrame, clearance_col: str, policies: MaskingPolicies = STANDARD_POLICIES
) -> DataFrame:
    """Mask each row according to its level in ``clearance_col``; null means no clearance."""

    def mask_column(column: StructField) -> Column:
        plaintext = col(identifier(column.name))
        rule = policies.rule_for(column)
        if rule is None:
            return plaintext
        value = when(col(clearance_col) >= rule.level, plaintext).otherwise(
            expr(rule.mask)
        )
        return value.alias(column.name, metadata=metadata_without_tag(column))

    return df.select([mask_column(column) for column in df.schema])


def mask_for_each_role(
    df: DataFrame, roles: Iterable[str], policies: MaskingPolicies = STANDARD_POLICIES
) -> DataFrame:
    """Return a masked copy of each row per role in one scan, prepending a ``reader_role`` column."""
    role_structs = [
        struct(
            lit(role).alias("reader_role"), lit(get_clearance(role)).alias("_clearance")
        )
        for role in roles
    ]
    exploded_df = df.select(inline(array(*role_structs)), "*")
    return mask_by_clearance(exploded_df, "_clearance", policies).drop("_clearance")
