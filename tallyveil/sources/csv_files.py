"""Convert between folders of CSV files and numbered lines (file_id, line_no, line_text)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    when,
)

from tallyveil.errors import SourceError
from tallyveil.operators.frames import cached
from tallyveil.storage.files import FileSystem
from tallyveil.storage.scratch import materialize

LINE_END = "\r\n"

# ``monotonically_increasing_id`` stores each task's zero-based row index in the lower 33 bits.
_IDS_PER_TASK = 2**33


def write_lines(lines_df: DataFrame, folder: str, header: str) -> None:
    """Write archived lines to a new folder as UTF-8 CSV files, each starting with ``header``.

    Each task writes its input partition to one file. This avoids a shuffle, splits large archived
    files across tasks, and compacts small ones.
    """
    records_df = lines_df.filter("line_no <> 1").select(
        (monotonically_increasing_id() % _IDS_PER_TASK == 0).alias("opens_file"),
        "line_text",
    )
    output_text = concat_ws(LINE_END, when(col("opens_file"), header), "line_text")
    records_df.select(output_text).write.option("maxRecordsPerFile", 0).text(
        folder, lineSep=LINE_END
    )


def read_records(spark: SparkSession, folder: str, header: str) -> DataFrame:
    """Read ``write_lines`` output in one pass, dropping headers and leaving ``line_no`` null."""
    text_df = spark.read.text(folder, lineSep=LINE_END).filter(col("value") != header)
    return text_df.selectExpr("bigint(NULL) AS line_no", "value AS line_text")


@contextmanager
def read_lines(
    spark: SparkSession, folder: str, line_separator: str | None = None
) -> Iterator[DataFrame]:
    """Yield the numbered lines of all files under ``folder``, with the file path as ``file_id``.

    Large files are read in parallel blocks. A line's number is its position within its block plus
    the line count of the file's preceding blocks. By default, any standard line ending is accepted.
    """
    if not FileSystem(spark, folder).exists(folder):
        raise SourceError(f"there is no folder {folder}")
    text_df = spark.read.text(
        folder, lineSep=line_separator, recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    # Cache so that the aggregation and the join see the same file splits and positions.
    with cached(text_df):
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_id").orderBy("block")
        )
        block_offsets_df = (
            text_df.groupBy("file_id", "block")
            .agg(count("*").alias("lines"), F.max("position").alias("last"))
            .select("file_id", "block", (cumulative_lines - col("last")).alias("shift"))
        )
        yield text_df.join(
            materialize(block_offsets_df, "blocks"), ["file_id", "block"], "left"
        ).selectExpr("file_id", "position + shift AS line_no", "line_text")
