"""Track which source rows a table has ingested, using per-file watermarks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from tallyveil.incremental.batch_log import BatchLog
from tallyveil.operators.frames import literal_frame, union_all
from tallyveil.sources.loads import SourceFile, read_loads, source_files
from tallyveil.sources.tables import Sources
from tallyveil.storage.target import Target

# A file's watermark is the ISO load time before which its rows have been ingested.
# These sentinels sort before and after every ISO timestamp, respectively.
_UNREAD, _WHOLE = "", "whole"


class IncrementalReader:
    """Read incremental source rows loaded before ``until`` that ``owner_table`` has not ingested.

    Each file has its own watermark, which handles lagging sources and partially delivered loads.
    If a tracked file is modified or deleted, or a static source gains a file, the checkpoint is
    invalid and a full refresh is needed: ``starts_over`` is true and every row is treated as new.
    """

    def __init__(
        self,
        sources: Sources,
        target: Target,
        owner_table: str,
        incremental_sources: Collection[str],
        static_sources: Collection[str] = (),
        until: str | None = None,
    ):
        self._sources, self._until = sources, until
        self._mark = datetime.fromisoformat(until).isoformat() if until else _WHOLE
        self._log = BatchLog(target, owner_table, "source_files", "path")
        self._present = source_files(sources, [*incremental_sources, *static_sources])
        saved_watermarks = {} if self._log.is_empty else self._marks()
        new_files = self._present - saved_watermarks.keys()
        needs_full_refresh = saved_watermarks.keys() - self._present or any(
            file.source in static_sources for file in new_files
        )
        self.starts_over = bool(needs_full_refresh) or not saved_watermarks
        if self.starts_over:
            self._log.clear()
            saved_watermarks = {}
        file_watermarks = {
            file: saved_watermarks.get(file, _UNREAD) for file in self._present
        }
        self._open = {
            file: watermark
            for file, watermark in file_watermarks.items()
            if watermark == _UNREAD
            or file.source in incremental_sources
            and watermark < self._mark
        }

    @property
    def has_news(self) -> bool:
        return self.starts_over or bool(self._open)

    def new_rows(self, source_name: str) -> DataFrame:
        """Read the declared columns of a source's new rows, skipping fully ingested files."""
        paths_by_watermark = defaultdict(list)
        for file, watermark in self._open.items():
            if file.source == source_name:
                paths_by_watermark[watermark].append(file.path)
        file_count = sum(file.source == source_name for file in self._present)
        dfs = []
        for watermark, paths in paths_by_watermark.items():
            path_filter = paths if len(paths) < file_count else None
            dfs.append(
                read_loads(
                    self._sources,
                    source_name,
                    watermark or None,
                    self._until,
                    path_filter,
                )
            )
        return union_all(dfs) if dfs else self._sources.read(source_name).limit(0)

    def record(self) -> dict[str, Any]:
        """Log the new watermarks and return the table properties to publish with the new rows."""
        rows = [(*file, self._mark) for file in self._open]
        schema = "source string, path string, stamp string, mark string"
        self._log.append(literal_frame(self._sources.spark, rows, schema))
        return self._log.properties

    def _marks(self) -> dict[SourceFile, str]:
        """Collect the latest watermark per file, comparable in size to Spark's own file listing."""
        entries = sorted(self._log.read().collect(), key=lambda entry: entry.mark)
        return {
            SourceFile(*file_fields): watermark for *file_fields, watermark in entries
        }
