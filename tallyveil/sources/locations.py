"""Source locations: Parquet folders and catalog databases."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tallyveil.functions.text import identifier
from tallyveil.storage.files import FileSystem

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with a Parquet file or subfolder for each source."""

    spark: SparkSession
    folder: str

    def resolve(self, path: str) -> str:
        return path if path.startswith("/") or ":/" in path else f"{self.folder}/{path}"

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def in_sql(self, path: str) -> str:
        return f"parquet.{identifier(path)}"

    def fingerprint(self, path: str) -> str:
        return FileSystem(self.spark, path).fingerprint(path)


@dataclass(frozen=True)
class CatalogDatabase:
    """A database with a table for each source."""

    spark: SparkSession
    database: str

    def resolve(self, path: str) -> str:
        return f"{self.database}.{identifier(path.removesuffix('.parquet'))}"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(table)

    def in_sql(self, table: str) -> str:
        return table

    def fingerprint(self, table: str) -> str:
        return sha256(
            "\n".join(sorted(self.read(table).inputFiles())).encode()
        ).hexdigest()


def open_location(
    spark: SparkSession, location: str
) -> ParquetFolder | CatalogDatabase:
    if location.startswith(CATALOG_PREFIX):
        return CatalogDatabase(spark, location.removeprefix(CATALOG_PREFIX))
    return ParquetFolder(spark, FileSystem(spark, location).qualified(location))
