"""Register published tables and views in the Spark catalog for SQL access."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyveil.errors import PublishError
from tallyveil.functions.text import identifier, literal
from tallyveil.storage.annotations import Annotations

_VERSION_PROPERTY = "'tallyveil.version'"


def register_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database if it does not exist.

    Two folders cannot share a database name, since each would read the other's views.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {literal(folder)}")
    location = spark.catalog.getDatabase(name).locationUri
    if folder not in (location, unquote(location)):
        raise PublishError(f"database {name} is already in use for {location}")


def register_view(
    spark: SparkSession, name: str, query: str, annotations: Annotations
) -> None:
    """Create or replace a view. Column comments, if any, must cover all columns in query order."""
    columns = ", ".join(
        f"{identifier(column)} COMMENT {literal(comment)}"
        for column, comment in annotations.columns.items()
    )
    column_list = f"({columns})" if columns else ""
    if get_replaceable_relation_type(spark, name) == "TABLE":
        forget(spark, name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} {column_list} {_annotation_clauses(annotations)} AS {query}"
    )


def register_table(
    spark: SparkSession, name: str, folder: str, schema: StructType, description: str
) -> None:
    """Register a fully written folder as the external table ``name``."""
    forget(spark, name)
    spark.catalog.createTable(name, folder, "parquet", schema, description)


def register_partitioned_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    description: str,
    partition_by: Sequence[str],
    locations: Mapping[str, str],
) -> None:
    """Register a partitioned external table with the given partition locations.

    The table is built under a temporary name so that readers never see it with partitions missing.
    """
    temp_name = f"{name}_{uuid4().hex[:8]}"
    annotations = Annotations.of(schema, description)
    columns = ", ".join(
        f"{identifier(column.name)} {column.dataType.simpleString()} "
        f"COMMENT {literal(annotations.columns.get(column.name, ''))}"
        for column in schema
    )
    spark.sql(
        f"CREATE TABLE {temp_name} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(map(identifier, partition_by))}) "
        f"LOCATION {literal(folder)} {_annotation_clauses(annotations)}"
    )
    _add_partitions(spark, temp_name, locations)
    forget(spark, name)
    spark.sql(f"ALTER TABLE {temp_name} RENAME TO {name}")


def update_table_locations(
    spark: SparkSession, name: str, before: Mapping[str, str], after: Mapping[str, str]
) -> None:
    """Update table or partition locations in place, so the table stays in the catalog throughout.

    Only changed partitions are altered. The table is external, so no files are deleted.
    """
    if "" in after:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(after[''])}")
        return
    existing_partitions = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    _add_partitions(
        spark, name, {key: after[key] for key in after.keys() - existing_partitions}
    )
    if stale_partitions := existing_partitions - after.keys():
        spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(_partition_spec, stale_partitions))}"
        )
    for key in existing_partitions & after.keys():
        if after[key] != before.get(key):
            location = literal(after[key])
            spark.sql(
                f"ALTER TABLE {name} {_partition_spec(key)} SET LOCATION {location}"
            )


def get_catalog_version(spark: SparkSession, name: str) -> int | None:
    """Return the table version last synced to the catalog, or ``None`` if none is recorded."""
    if get_replaceable_relation_type(spark, name) != "TABLE":
        return None
    (version_row,) = spark.sql(
        f"SHOW TBLPROPERTIES {name} ({_VERSION_PROPERTY})"
    ).collect()
    return int(version_row.value) if version_row.value.isdigit() else None


def set_catalog_version(spark: SparkSession, name: str, number: int) -> None:
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ({_VERSION_PROPERTY} = '{number}')"
    )


def get_replaceable_relation_type(spark: SparkSession, name: str) -> str | None:
    """Return ``TABLE`` or ``VIEW``, or ``None`` if the relation does not exist.

    Raises ``PublishError`` for a managed table, since dropping it would delete its data.
    """
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise PublishError(
            f"{name} is a managed table that this library did not create"
        )
    return "VIEW" if table_type == "VIEW" else "TABLE"


def forget(spark: SparkSession, name: str) -> None:
    """Drop a table or view from the catalog without deleting any files."""
    if relation_type := get_replaceable_relation_type(spark, name):
        spark.sql(f"DROP {relation_type} {name}")


def _add_partitions(
    spark: SparkSession, name: str, locations: Mapping[str, str]
) -> None:
    if locations:
        partitions = " ".join(
            f"{_partition_spec(partition)} LOCATION {literal(location)}"
            for partition, location in locations.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD {partitions}")


def _annotation_clauses(annotations: Annotations) -> str:
    comment = f"COMMENT {literal(annotations.description)}"
    tags = ", ".join(
        f"{literal(f'tag.{column}.{tag.name}')} = {literal(tag.value)}"
        for column, tag in annotations.tags.items()
    )
    return f"{comment} TBLPROPERTIES ({tags})" if tags else comment


def _partition_spec(partition: str) -> str:
    pairs = (part.split("=") for part in partition.split("/"))
    values = ", ".join(
        f"{identifier(column)} = {literal(value)}" for column, value in pairs
    )
    return f"PARTITION ({values})"
