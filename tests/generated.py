"""Synthetic source tables of any size for scalability tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyveil.sources.tables import LOADED_TABLES


def generate_source_rows(
    spark: SparkSession, table_name: str, keys: range, version: int = 1
) -> DataFrame:
    """Generate one row per key, 200 per day. A higher ``version`` has later timestamps and new values."""
    expr_by_type = {
        "bigint": "id",
        "int": str(version),
        "decimal(12,2)": f"{version} / 10",
        "string": f"'version {version}'",
        "date": "date_add(DATE '2021-01-01', int(id / 200))",
        "timestamp_ntz": f"'2025-01-{version:02}'",
    }
    columns = LOADED_TABLES[table_name].columns
    return spark.range(keys.start, keys.stop, keys.step, 2).selectExpr(
        *(
            f"CAST({expr_by_type[dtype]} AS {dtype}) AS {name}"
            for name, dtype in columns.items()
        )
    )
