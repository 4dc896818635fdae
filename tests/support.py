"""Test helpers for comparing Spark results with DuckDB, inspecting plans and injecting failures."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, raise_error

from tallyveil.storage.target import DraftTable, Target


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table of ``source_dir`` as a view."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(to_tuples(table))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    exact_mask = [not pa.types.is_floating(column.type) for column in actual.schema]
    if all(exact_mask):
        ours = to_multiset(actual)
        theirs = to_multiset(expected)
        assert not (
            ours - theirs or theirs - ours
        ), f"unexpected {list(ours - theirs)[:3]}, missing {list(theirs - ours)[:3]}"
        return

    def sort_rows(table: pa.Table) -> list[tuple]:
        return sorted(
            to_tuples(table),
            key=lambda row: repr([v for v, e in zip(row, exact_mask) if e]),
        )

    for ours, theirs in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert all(map(_is_close, ours, theirs)), f"{ours} != {theirs}"


def assert_matches_sql(actual: DataFrame, query: str, source_dir: str) -> None:
    assert_same_table(actual.toArrow(), run_sql(query, source_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect()``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's ``read``, ``shuffled`` and ``written`` row counts, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark quickly evicts skipped stages from its status store, so ignore stages with no info.
    for stage_id in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["written"] += stage.outputRecords()


def with_failing_row(df: DataFrame) -> DataFrame:
    """Append a row to ``df`` whose task fails while the other rows are being written."""
    first_field = df.schema[0]
    error = raise_error(concat(lit("planned failure "), "id")).cast(
        first_field.dataType
    )
    failing_df = df.sparkSession.range(1).select(error.alias(first_field.name))
    return df.unionByName(failing_df, allowMissingColumns=True)


@contextmanager
def stopping_before_publishing(table: str) -> Iterator[None]:
    """Inject a failure between writing and publishing ``table``, and expect the block to raise."""
    original_publish = Target.publish

    def publish_or_fail(target: Target, draft: DraftTable) -> None:
        if draft.name == table:
            raise RuntimeError("planned failure")
        original_publish(target, draft)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="planned"
    ):
        patch.setattr(Target, "publish", publish_or_fail)
        yield


def drop_catalog_entries(target: Target) -> None:
    """Drop a target's catalog entries to simulate ending a session that has no metastore."""
    for table in target.spark.catalog.listTables(target.name):
        object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
        target.spark.sql(f"DROP {object_type} {target.qualified(table.name)}")


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).removeprefix("large_"))
        for column in table.schema
    ]


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-7)
    return ours == theirs
