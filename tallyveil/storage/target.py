"""Versioned storage for a target: one environment's catalog database and its data directory.

Overwriting Parquet in place deletes the old rows before the new ones exist. Instead, every write
goes to a new directory and becomes visible only when a small version record commits it. A failed
write therefore leaves the table unchanged, and readers never see a partially written table.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType, StructType

from tallyveil.errors import MissingRelationError, PublishError
from tallyveil.masking.editions import refresh_stale_variants
from tallyveil.masking.policies import STANDARD_POLICIES, MaskingPolicies
from tallyveil.operators.frames import empty_frame
from tallyveil.storage import catalog
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.files import FileSystem, RecordLog
from tallyveil.storage.scratch import scratch_path
from tallyveil.storage.suppression import exclude_erased_accounts
from tallyveil.storage.versions import Version, first_partition_value

_log = logging.getLogger(__name__)

WRITE_PREFIX = "_write="

_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


@dataclass(frozen=True)
class DraftTable:
    """A table version that is written but not yet published, so it can be validated first."""

    name: str
    version: Version


class Target:
    """The database ``name``, stored under ``root/name``.

    Each relation supports one writer at a time and any number of readers. Masking tags are
    preserved when a relation is overwritten, and its published variants are refreshed when the
    tags change.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = _validate_name(name)
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.folder = f"{self.root}/{name}"
        self._records: dict[tuple[str, int], Version] = {}
        self._areas: dict[str, Target] = {}
        self._policies = RecordLog(self.files, f"{self.folder}/_policies")
        catalog.register_database(spark, name, self.folder)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "dev") -> Target:
        """Create an empty target in the shared scratch directory."""
        return cls(spark, f"{label}_{uuid4().hex[:12]}", scratch_path(spark, "target"))

    def area(self, suffix: str) -> Target:
        """Return a sibling target with the same masking policies but separate access control."""
        if suffix not in self._areas:
            sibling = Target(self.spark, f"{self.name}_{suffix}", self.root)
            sibling._policies = self._policies
            self._areas[suffix] = sibling
        return self._areas[suffix]

    @property
    def policies(self) -> MaskingPolicies:
        """The masking policies that apply to this target's tags."""
        policies_json = self._policies.newest()
        return (
            MaskingPolicies.from_json(policies_json)
            if policies_json
            else STANDARD_POLICIES
        )

    def add_policies(self, policies: MaskingPolicies) -> None:
        """Persist additional masking policies so that later sessions also enforce their tags."""
        merged = self.policies.merged_with(policies)
        if merged != self.policies:
            self._policies.append(merged.to_json())
            for name in self.relations():
                refresh_stale_variants(self, name)

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a relation."""
        return f"{self.name}.{_validate_name(name)}"

    def relations(self) -> list[str]:
        """List the names of the published tables and views."""
        names = filter(_NAME_PATTERN.fullmatch, self.files.names(self.folder))
        return [name for name in names if self.has(name)]

    def has(self, name: str) -> bool:
        return self._current(name) is not None

    def version(self, name: str, number: int | None = None) -> Version:
        """Return version ``number`` of a relation, defaulting to the current version."""
        version = self._numbered(name, number) if number else self._current(name)
        if version is None:
            raise MissingRelationError(
                f"{name} has not been built in target {self.name}"
            )
        return version

    def properties(self, name: str) -> Mapping[str, Any]:
        """Return a relation's current properties, or an empty mapping if it does not exist."""
        current = self._current(name)
        return current.properties if current else {}

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a relation with its descriptions and tags, optionally limited to ``partitions``."""
        version = self.version(name)
        if version.query is None:
            return self._scan(name, version, partitions)
        if not self.spark.catalog.tableExists(self.qualified(name)):
            self.attach()
        df = self.spark.table(self.qualified(name))
        return replace(version.annotations, all_tags=True).apply(df)

    def write_table(
        self,
        name: str,
        df: DataFrame,
        annotations: Annotations,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Create or overwrite a table, replacing its data, schema and descriptions."""
        self.publish(
            self.draft(name, df, annotations, partition_by, properties, sort_by)
        )

    def store(self, name: str, df: DataFrame, annotations: Annotations) -> DataFrame:
        """Create or overwrite an unpartitioned table and read it back."""
        self.write_table(name, df, annotations)
        return self.read(name)

    def draft(
        self,
        name: str,
        df: DataFrame,
        annotations: Annotations,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DraftTable:
        """Write a table's next version without publishing it. Tags are validated before the write.

        Rebalancing coalesces small partitions into a few files and splits large ones across
        tasks. A table with very few partitions can skip that shuffle.
        """
        df = self._annotated(name, df, annotations)
        catalog.get_replaceable_relation_type(self.spark, self.qualified(name))
        version = Version(
            number=self._versions(name).latest() + 1,
            annotations=Annotations.of(df.schema, annotations.description),
            schema=df.schema.toNullable().jsonValue(),
            partition_by=partition_by,
            sort_by=sort_by,
            folders=self._write(name, df, partition_by, sort_by, rebalance),
            properties=properties or {},
        )
        return DraftTable(name, version)

    def preview(self, draft: DraftTable) -> DataFrame:
        """Read an unpublished draft."""
        return self._scan(draft.name, draft.version)

    def publish(self, draft: DraftTable) -> None:
        """Commit a draft as the current version of its table."""
        self._record(draft.name, draft.version)
        self._register(draft.name, draft.version)
        refresh_stale_variants(self, draft.name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        cleared: Collection[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Existing rows for the partition values in ``cleared`` are dropped even if ``df`` has no
        rows for them. The table's schema, descriptions and tags are preserved.
        """
        current = self.version(name)
        if not current.partition_by:
            raise PublishError(
                f"{name} has no partitions; create it with its incremental job"
            )
        df = current.annotations.apply(df).to(StructType.fromJson(current.schema))
        retained = {
            partition: write_dir
            for partition, write_dir in current.folders.items()
            if first_partition_value(partition) not in cleared
        }
        next_version = replace(
            current,
            number=current.number + 1,
            folders={
                **retained,
                **self._write(name, df, current.partition_by, current.sort_by),
            },
            properties={**current.properties, **(properties or {})},
        )
        self.publish(DraftTable(name, next_version))

    def publish_view(
        self,
        name: str,
        query: str,
        annotations: Annotations,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Create or replace a view. It is not materialized, so it always reflects its sources."""
        df = self._annotated(name, self.spark.sql(query), annotations)
        view_annotations = Annotations.of(df.schema, annotations.description)
        descriptions = {
            column: view_annotations.columns.get(column, "") for column in df.columns
        }
        version = Version(
            self._versions(name).latest() + 1,
            replace(view_annotations, columns=descriptions),
            query=query,
            properties=properties or {},
        )
        self._register(name, version)
        self._record(name, version)
        refresh_stale_variants(self, name)

    def withdraw(self, name: str) -> None:
        """Soft-delete a relation. Its files are kept, and republishing it restores its tags."""
        current = self.version(name)
        self._record(name, Version(current.number + 1, current.annotations))
        catalog.forget(self.spark, self.qualified(name))

    def attach(self) -> None:
        """Register published relations that are missing from the catalog, e.g. in a new session."""
        unregistered = {
            name: self.version(name)
            for name in self.relations()
            if not self.spark.catalog.tableExists(self.qualified(name))
        }

        def register_with_dependencies(name: str) -> None:
            if version := unregistered.pop(name, None):
                for dependency in self.named_in(version.query):
                    register_with_dependencies(dependency)
                self._register(name, version)

        for name in list(unregistered):
            register_with_dependencies(name)

    def named_in(self, query: str | None) -> list[str]:
        """Return the relations in this target that a view's query references."""
        return re.findall(
            rf"(?<!\S){self.name}\.({_NAME_PATTERN.pattern})", query or ""
        )

    def superseded_folders(self, name: str) -> list[str]:
        """List directories used only by earlier versions, for a retention job to expire."""
        current = self.version(name)
        history = (self.version(name, number) for number in range(1, current.number))
        old_paths = {
            path for old in history for path in self._locations(name, old).values()
        }
        return sorted(old_paths - set(self._locations(name, current).values()))

    def _annotated(
        self, name: str, df: DataFrame, annotations: Annotations
    ) -> DataFrame:
        """Apply and validate annotations.

        Unless ``all_tags`` is set, each column keeps the stricter of its previous and new tags.
        """
        df, policies, latest = (
            annotations.apply(df),
            self.policies,
            self._versions(name).latest(),
        )
        policies.validate(df.schema)
        previous_tags = self._numbered(name, latest).annotations.tags if latest else {}
        if previous_tags and not annotations.all_tags:
            new_tags = Annotations.of(df.schema).tags
            merged_tags = {
                column: policies.stricter(tag, new_tags.get(column, tag))
                for column, tag in previous_tags.items()
                if column in df.columns
            }
            df = Annotations(tags=merged_tags).apply(df)
            policies.validate(df.schema)
        return df

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
        rebalance: bool = True,
    ) -> dict[str, str]:
        for column in partition_by:
            if not isinstance(df.schema[column].dataType, (DateType, IntegralType)):
                raise PublishError(
                    f"partition column {column} must be a date or an integer"
                )
        folder = self.files.new_folder(self._path(name), WRITE_PREFIX)
        df = exclude_erased_accounts(self, name, df)
        if partition_by and rebalance:
            df = df.hint("rebalance", *partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        df.write.partitionBy(*partition_by).parquet(folder)
        return dict.fromkeys(
            self._partitions(folder, len(partition_by)), folder.rpartition("/")[2]
        )

    def _partitions(self, folder: str, depth: int) -> list[str]:
        if not depth:
            return [""]
        return [
            f"{entry}/{subpath}".rstrip("/")
            for entry in self.files.names(folder)
            if "=" in entry
            for subpath in self._partitions(f"{folder}/{entry}", depth - 1)
        ]

    def _locations(self, name: str, version: Version) -> dict[str, str]:
        return {
            partition: f"{self._path(name)}/{write_dir}/{partition}".rstrip("/")
            for partition, write_dir in version.folders.items()
        }

    def _scan(
        self, name: str, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [
            location
            for partition, location in self._locations(name, version).items()
            if partitions is None or first_partition_value(partition) in partitions
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if not version.partition_by:
            return reader.parquet(*paths)
        return reader.option("basePath", self._path(name)).parquet(*paths).to(schema)

    def _register(self, name: str, version: Version) -> None:
        full_name = self.qualified(name)
        if version.query is not None:
            catalog.register_view(
                self.spark, full_name, version.query, version.annotations
            )
            return
        schema = StructType.fromJson(version.schema)
        description = version.annotations.description
        locations = self._locations(name, version)
        catalog_version = version.number > 1 and catalog.get_catalog_version(
            self.spark, full_name
        )
        if (
            catalog_version
            and self._numbered(name, catalog_version).layout == version.layout
        ):
            previous_locations = self._locations(
                name, self._numbered(name, catalog_version)
            )
            catalog.update_table_locations(
                self.spark, full_name, previous_locations, locations
            )
        elif version.partition_by:
            path = f"{self._path(name)}/_catalog"
            catalog.register_partitioned_table(
                self.spark,
                full_name,
                path,
                schema,
                description,
                version.partition_by,
                locations,
            )
        else:
            catalog.register_table(
                self.spark, full_name, locations[""], schema, description
            )
        catalog.set_catalog_version(self.spark, full_name, version.number)

    def _current(self, name: str) -> Version | None:
        number = self._versions(name).latest()
        version = self._numbered(name, number) if number else None
        return version if version and version.exists else None

    def _numbered(self, name: str, number: int) -> Version:
        if (name, number) not in self._records:
            self._records[name, number] = Version.from_json(
                self._versions(name).read(number)
            )
        return self._records[name, number]

    def _record(self, name: str, version: Version) -> None:
        try:
            self._versions(name).add(version.number, version.to_json())
        except FileExistsError:
            raise PublishError(
                f"another job published {name} in the meantime"
            ) from None
        _log.info("published version %d of %s", version.number, self.qualified(name))

    def _versions(self, name: str) -> RecordLog:
        return RecordLog(self.files, f"{self._path(name)}/_versions")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{_validate_name(name)}"


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise PublishError(
            f"{name!r} must be lower-case letters, digits and underscores"
        )
    return name
