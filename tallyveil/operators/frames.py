"""Helpers for creating, combining, aggregating and caching DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, when
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``pad`` is set, fill missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, pad), dfs)


def labelled(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend a literal column to ``rows`` for each label."""
    return rows.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0).to(schema)


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, via Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


def aggregate_to_rows(rows: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if the input is empty."""
    return rows.agg(array(*agg_structs).alias("results")).select(inline("results"))


def weighted_count_if(condition: Column, weight_col: str = "count") -> Column:
    """Count the original rows matching ``condition`` by summing pre-aggregated counts."""
    return coalesce(F.sum(when(condition, col(weight_col))), lit(0))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
