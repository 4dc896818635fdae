"""Version metadata that maps a relation to its data directories or its view query."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyveil.errors import PublishError
from tallyveil.storage.annotations import Annotations, Tag

# The placeholder Spark uses in directory names for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """Metadata for one published version of a table or view.

    A view has a ``query``. A table has a ``schema`` and ``folders``, which maps each partition
    (``order_month=2024-01-01``, or an empty string if unpartitioned) to its write directory.
    A version with neither is a tombstone for a soft-deleted relation. A table's files are sorted
    by ``sort_by``, so reads that filter on those columns can skip most Parquet pages.
    Jobs store their progress in ``properties``, so data and progress are committed atomically.
    """

    number: int
    annotations: Annotations
    query: str | None = None
    schema: Mapping[str, Any] | None = None
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    folders: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Version:
        record = json.loads(text)
        metadata = record.pop("annotations")
        metadata["tags"] = {
            column: Tag(*tag) for column, tag in metadata["tags"].items()
        }
        return cls(annotations=Annotations(**metadata), **record)

    @property
    def exists(self) -> bool:
        return self.query is not None or self.schema is not None

    @property
    def layout(self) -> tuple:
        """The table's catalog metadata, excluding data locations."""
        return self.schema, tuple(self.partition_by), self.annotations

    @property
    def leading_partition(self) -> str:
        """The first partition column. Only partitioned tables support partial overwrites."""
        if not self.partition_by:
            raise PublishError(
                "the table was written whole; create it with its incremental job"
            )
        return self.partition_by[0]

    def partitions_changed_since(self, base_version: Version) -> set[str]:
        """Return partition values with rows added, replaced or removed since ``base_version``."""
        changed = set(self.folders.items()) ^ set(base_version.folders.items())
        return {first_partition_value(partition) for partition, _ in changed}


def first_partition_value(partition_path: str) -> str:
    """Extract the first partition column's value from a path like ``month=2024-01-01/batch=3``."""
    return partition_path.partition("/")[0].partition("=")[2]


def partition_values(df: DataFrame, column: str) -> set[str]:
    """Collect the distinct partition values in ``df`` as strings, typically one per month."""
    return {
        row[0]
        for row in df.select(column)
        .distinct()
        .select(_partition_value_expr(column))
        .collect()
    }


def in_partitions(column: str, values: set[str]) -> Column:
    """Build a filter on the given partition values that Spark can use for partition pruning."""
    return _partition_value_expr(column).isin(sorted(values))


def _partition_value_expr(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(NULL_PARTITION))
