"""Two upsert strategies: a merge-on-read log and copy-on-write of month partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyveil.errors import PublishError
from tallyveil.functions.text import identifier
from tallyveil.incremental.appends import LAST_PART, PART, append_rows
from tallyveil.operators.joins import skew_join
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.target import Target
from tallyveil.storage.versions import in_partitions, partition_values

_LOG_COLUMNS = {
    "cancels": "True for a marker that cancels the key's rows of earlier batches.",
    "batch": "The batch that added the row; 0 for the rows of the last compaction.",
    PART: "The folder of the row's batch.",
}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that upserts by ``key``, writing only each batch's changes.

    Scattered keys would touch every partition of any layout, so partitions are not rewritten. Each
    batch appends rows and tombstones to ``<name>_log``, and ``name`` is a view of the rows with no
    later tombstone. ``compact`` reduces that view to a plain scan again.
    """

    target: Target
    name: str
    key: Sequence[str] = ()

    @property
    def log(self) -> str:
        return f"{self.name}_log"

    @property
    def exists(self) -> bool:
        query = (
            self.target.version(self.name).query if self.target.has(self.name) else None
        )
        return self.log in self.target.named_in(query)

    def read(self) -> DataFrame:
        return self.target.read(self.name)

    def create(
        self,
        rows: DataFrame,
        annotations: Annotations,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Create or overwrite the table from ``rows``, storing ``properties`` on the log table."""
        self._write_base(rows, annotations, properties)
        log_table = self.target.qualified(self.log)
        columns = ", ".join(map(identifier, rows.columns))
        join_condition = " AND ".join(
            f"stored.{column} = marker.{column}" for column in self.key
        )
        query = f"""SELECT {columns} FROM {log_table} AS stored
            LEFT ANTI JOIN (SELECT * FROM {log_table} WHERE {PART} > 0 AND cancels) AS marker
            ON {join_condition} AND stored.batch < marker.batch
            WHERE NOT cancels"""
        self.target.publish_view(self.name, query, annotations)

    def replace(
        self,
        keys: DataFrame,
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically delete the rows matching ``keys`` and insert ``rows``."""
        self._require()
        tombstones_df = keys.select(*self.key, lit(True).alias("cancels"))
        batch_df = rows.withColumn("cancels", lit(False)).unionByName(
            tombstones_df, True
        )
        log_version = self.target.version(self.log)
        numbered_df = batch_df.withColumn(
            "batch", lit(log_version.properties[LAST_PART] + 1)
        )
        append_rows(
            self.target, self.log, numbered_df, log_version.annotations, properties
        )

    def compact(self, properties: Mapping[str, Any] | None = None) -> None:
        """Rewrite the log with only its live rows. Readers see the same rows throughout."""
        self._require()
        merged_properties = {**self.target.properties(self.log), **(properties or {})}
        view_annotations = replace(
            self.target.version(self.name).annotations, all_tags=True
        )
        self._write_base(self.read(), view_annotations, merged_properties)

    def _write_base(
        self,
        rows: DataFrame,
        annotations: Annotations,
        properties: Mapping[str, Any] | None,
    ) -> None:
        log_annotations = replace(
            annotations,
            description=f"Rows and cancellations behind {self.name}.",
            columns={**annotations.columns, **_LOG_COLUMNS},
        )
        base_df = rows.withColumns(
            {"cancels": lit(False), "batch": lit(0), PART: lit(0)}
        )
        sort_by = self.key or self.target.version(self.log).sort_by
        new_properties = {**(properties or {}), LAST_PART: 0}
        self.target.write_table(
            self.log, base_df, log_annotations, [PART], new_properties, sort_by
        )

    def _require(self) -> None:
        if not self.exists:
            raise PublishError(
                f"{self.name} has no log; create it with its incremental job"
            )


def replace_keys(
    target: Target,
    table: str,
    key: str,
    keys: DataFrame,
    rows: DataFrame,
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Delete the rows matching ``keys`` from a date-partitioned table and insert ``rows``.

    Only partitions with deleted or inserted rows are rewritten. Finding them requires scanning
    only the key column.
    """
    partition_col = target.version(table).leading_partition
    keys = keys.select(key)
    existing_df = target.read(table)
    matched_df = skew_join(existing_df, keys, key, "left_semi").select(partition_col)
    affected_partitions = partition_values(
        matched_df.union(rows.select(partition_col)), partition_col
    )
    unchanged_df = skew_join(
        existing_df.filter(in_partitions(partition_col, affected_partitions)),
        keys,
        key,
        "left_anti",
    )
    target.replace_partitions(
        table, unchanged_df.unionByName(rows), affected_partitions, properties
    )
