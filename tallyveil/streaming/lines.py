"""Stage a stream of order lines, dropping duplicates redelivered by the loader."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, trunc, unix_date, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallyveil.incremental.appends import PART, append_rows
from tallyveil.models import staging
from tallyveil.operators.frames import labelled
from tallyveil.operators.joins import skew_join
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import Target
from tallyveil.storage.versions import in_partitions, partition_values
from tallyveil.streaming.feeds import BATCH_ID, idempotent_batch_writer

TABLE = "staged_lineitems"
MONTH = "ship_month"
PARTITIONS = (PART, MONTH)

_ANNOTATIONS = replace(
    staging.LINES.annotations, description="Distinct staged order lines."
)


def stage_distinct_lines(lines: DataFrame, target: Target) -> DataStreamWriter:
    """Return a writer that appends order lines, deduplicated against the table on all columns.

    Duplicates can arrive arbitrarily late, so no watermark could bound the state of a streaming
    ``dropDuplicates``; it would grow as large as the table. Each micro-batch is compared with the
    table itself instead.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_lines(target, batch_df, {BATCH_ID: batch_id})

    return idempotent_batch_writer(
        staging.LINES.stage(lines), target, TABLE, process_batch
    )


def append_new_lines(
    target: Target, staged_df: DataFrame, progress: dict[str, int] | None = None
) -> None:
    """Deduplicate ``staged_df`` and append the lines that are not already in the table."""
    df = staged_df.withColumn(MONTH, trunc("ship_date", "month")).distinct()
    if target.has(TABLE):
        df = materialize(df, "arrived")
        df = _exclude_existing_rows(
            df, _find_candidate_duplicates(df, target.read(TABLE).select(df.columns))
        )
    append_rows(target, TABLE, df, _ANNOTATIONS, progress, [MONTH], ["ship_date"])


def _find_candidate_duplicates(
    batch_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return existing lines whose hash matches a batch row, so only those are shuffled later.

    Duplicates share a ship date, so only the partitions and Parquet pages for the batch's dates
    are read.
    """
    days = batch_df.select(unix_date("ship_date")).distinct().collect()
    dates_sql = ", ".join(
        f"date_from_unix_date({'NULL' if day is None else day})" for (day,) in days
    )
    pruned_df = existing_df.filter(
        in_partitions(MONTH, partition_values(batch_df, MONTH))
    ).filter(f"ship_date IS NULL OR ship_date IN ({dates_sql or 'NULL'})")
    row_hash = xxhash64(*batch_df.columns).alias("digest")
    candidates_df = skew_join(
        pruned_df.select("*", row_hash),
        batch_df.select(row_hash),
        "digest",
        "left_semi",
    )
    return candidates_df.drop("digest")


def _exclude_existing_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` not in ``existing_df``, using null-safe equality."""
    combined_df = labelled(df, known=False).unionByName(
        labelled(existing_df, known=True)
    )
    distinct_df = combined_df.groupBy(df.columns).agg(bool_or("known").alias("known"))
    return distinct_df.filter("NOT known").drop("known")
