"""Persist the state that an incremental table needs from previous batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyveil.incremental.appends import get_parts_to_compact
from tallyveil.storage.target import Target

LOGS = "_logs"


class BatchLog:
    """A named log stored alongside ``owner_table``, with one entry per batch.

    An entry is committed only when the owner table is published with ``properties``, so a failed
    batch is never visible. Entries are sorted by the lookup column ``key``. The most recent
    entries are periodically compacted, applying ``compact_fn`` to their combined rows.
    """

    def __init__(
        self,
        target: Target,
        owner_table: str,
        log_name: str,
        key: str,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._target = target
        self._subject = log_name
        self._key = key
        self._folder = f"{target.folder}/{owner_table}/{LOGS}/{log_name}"
        self._condense = compact_fn
        metadata = target.properties(owner_table).get(log_name, {})
        self._entries: dict[int, str] = dict(metadata.get("entries", []))
        self._schema = metadata.get("schema")

    @property
    def is_empty(self) -> bool:
        return not self._entries

    @property
    def properties(self) -> dict[str, Any]:
        entries = [list(entry) for entry in self._entries.items()]
        return {self._subject: {"entries": entries, "schema": self._schema}}

    def read(self) -> DataFrame:
        """Read the rows of all logged batches."""
        return self._scan(self._entries.values())

    def read_like(self, template_df: DataFrame) -> DataFrame:
        """Read the log, falling back to an empty DataFrame with the schema of ``template_df``."""
        return template_df.limit(0) if self.is_empty else self.read()

    def clear(self) -> None:
        """Remove all entries from the log without deleting their files."""
        self._entries = {}

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new entry and return a DataFrame that reads it from storage."""
        last_part = max(self._entries, default=-1)
        parts_to_compact = [
            part for part in self._entries if part in get_parts_to_compact(last_part)
        ]
        if parts_to_compact:
            merged_df = self._scan(
                [self._entries.pop(part) for part in parts_to_compact]
            )
            self._entries[last_part] = self._write(self._condense(merged_df))
        self._schema = df.schema.jsonValue()
        self._entries[last_part + 1] = self._write(df)
        return self._scan([self._entries[last_part + 1]])

    def unused_folders(self) -> list[str]:
        """Return the folders of entries that were compacted, cleared or never committed."""
        unused = set(self._target.files.names(self._folder)) - set(
            self._entries.values()
        )
        return [f"{self._folder}/{entry}" for entry in sorted(unused)]

    def _write(self, df: DataFrame) -> str:
        folder = self._target.files.new_folder(self._folder)
        df.sortWithinPartitions(self._key).write.parquet(folder)
        return folder.rpartition("/")[2]

    def _scan(self, entries: Iterable[str]) -> DataFrame:
        reader = self._target.spark.read.schema(StructType.fromJson(self._schema))
        return reader.parquet(*(f"{self._folder}/{entry}" for entry in entries))
