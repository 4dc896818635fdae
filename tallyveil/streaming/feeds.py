"""Parquet file stream sources and helpers for running streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyveil.sources.tables import Source
from tallyveil.storage.target import Target

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class Feed:
    """A landing directory for Parquet files with the schema declared by ``source``."""

    spark: SparkSession
    source: Source
    folder: str

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the landing directory as a stream, oldest files first."""
        reader = self.spark.readStream.schema(self.source.schema)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(self.folder)

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the landing directory, simulating the upstream loader."""
        columns = [
            col(name).cast(data_type) for name, data_type in self.source.columns.items()
        ]
        df.select(columns).write.mode("append").parquet(self.folder)


def checkpointed_writer(df: DataFrame, target: Target, name: str) -> DataStreamWriter:
    """Return a stream writer that checkpoints in the target, alongside its output table."""
    return df.writeStream.option(
        "checkpointLocation", f"{target.folder}/_checkpoints/{name}"
    )


def idempotent_batch_writer(
    df: DataFrame,
    target: Target,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that processes only micro-batches not yet committed to ``table``.

    Spark replays the last batch after a crash. ``process_batch`` must publish ``table`` with the
    batch ID in its ``BATCH_ID`` property so that the replay can be detected and skipped.
    """

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(target, table, batch_id):
            process_batch(batch_df, batch_id)

    return checkpointed_writer(df, target, table).foreachBatch(process_if_new)


def is_new_batch(target: Target, table: str, batch_id: int) -> bool:
    return batch_id > target.properties(table).get(BATCH_ID, -1)


def run_until_caught_up(*writers: DataStreamWriter) -> None:
    """Start streams from their checkpoints, process all available data, and stop them."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
