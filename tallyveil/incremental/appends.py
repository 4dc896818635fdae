"""Append each batch as a new partition, using tiered compaction to limit the partition count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyveil.storage.annotations import Annotations
from tallyveil.storage.target import Target

PART = "part"
LAST_PART = "last_part"
FAN_IN = 8


def get_parts_to_compact(last_part: int) -> range:
    """Return the parts to compact into ``last_part`` before the next append, never including part 0.

    Compaction is tiered: every ``FAN_IN`` parts of one tier are merged into one part of the next.
    Both the part count and write amplification grow logarithmically with the number of batches.
    """
    span = 1
    while last_part > 0 and last_part % (span * FAN_IN) == 0:
        span *= FAN_IN
    return range(last_part - span + 1, last_part + 1) if span > 1 else range(0)


def append_rows(
    target: Target,
    table: str,
    df: DataFrame,
    annotations: Annotations,
    properties: Mapping[str, Any] | None = None,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Atomically append ``df`` and set ``properties``, creating the table if it does not exist.

    The table is partitioned by the added column ``PART``, and then by ``partition_by``.
    """
    last_part = target.properties(table).get(LAST_PART, -1)
    new_properties = {**(properties or {}), LAST_PART: last_part + 1}
    df = df.withColumn(PART, lit(last_part + 1))
    if not target.has(table):
        target.write_table(
            table, df, annotations, [PART, *partition_by], new_properties, sort_by
        )
        return
    parts_to_compact = set(map(str, get_parts_to_compact(last_part)))
    if parts_to_compact:
        df = df.unionByName(
            target.read(table, parts_to_compact).withColumn(PART, lit(last_part))
        )
    target.replace_partitions(table, df, parts_to_compact, new_properties)
