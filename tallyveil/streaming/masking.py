"""Apply tag-based column masking to streaming data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyveil.governance.roles import lookup_clearances
from tallyveil.masking.publish import role_area
from tallyveil.masking.reads import get_masks_for_clearance, apply_masks
from tallyveil.storage.target import Target
from tallyveil.streaming.feeds import checkpointed_writer


def masked_folder(target: Target, name: str, role: str) -> str:
    """Return the output directory of stream ``name`` for ``role``."""
    return f"{role_area(target, role).folder}/{name}"


def append_masked(
    tagged_df: DataFrame,
    target: Target,
    name: str,
    role: str,
    grants: DataFrame | None = None,
) -> DataStreamWriter:
    """Return a writer that masks rows for ``role`` and appends them exactly once to its directory.

    If ``grants`` is given, the role's inherited clearance is resolved once, at stream startup.
    """
    clearance = lookup_clearances([role], grants)[role]
    masked_df = apply_masks(
        tagged_df, get_masks_for_clearance(tagged_df, clearance, target.policies)
    )
    writer = checkpointed_writer(masked_df, target, f"{name}_{role.lower()}")
    return writer.format("parquet").option("path", masked_folder(target, name, role))
