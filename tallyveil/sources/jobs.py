"""Jobs that profile the sources and load the address seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyveil.models.address import (
    ADDRESS_SEED,
    ADDRESS_TYPE_OVERRIDES,
    load_archived_seed,
)
from tallyveil.operators.frames import labelled, union_all
from tallyveil.quality.profile import key_summary
from tallyveil.sources import seed
from tallyveil.sources.tables import SALES_SOURCE_KEYS, Sources
from tallyveil.storage.target import Target


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the five sales sources' columns and report row counts, key stats and freshness."""
    sources = Sources(spark, source_dir).require(*SALES_SOURCE_KEYS)
    return union_all(
        labelled(key_summary(sources.read(name), key), source_name=name)
        for name, key in SALES_SOURCE_KEYS.items()
    )


def seed_csv_load(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Load the address CSV files into a typed table without losing leading zeros."""
    return load_archived_seed(
        Sources(spark, source_dir), target or Target.scratch(spark)
    )


def seed_csv_rejects(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Quarantine rejected address seed records with their file, line number and reason."""
    lines_df = Sources(spark, source_dir).read("address_csv_lines")
    rejects_df = seed.quarantine_rejects(
        lines_df, ADDRESS_SEED, target or Target.scratch(spark)
    )
    return rejects_df.withColumn("file_id", rejects_df["file_id"].cast("bigint"))


def seed_type_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer each address file's column types and show where leading zeros would be lost."""
    lines_df = Sources(spark, source_dir).read("address_csv_lines")
    return seed.infer_types(
        lines_df, ADDRESS_SEED, ADDRESS_TYPE_OVERRIDES, per=["file_id"]
    )
