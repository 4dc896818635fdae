"""Helpers for running vectorised Python in Spark tasks on size-bounded slices of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallyveil.storage.scratch import scratch_path

# A slice ends at whichever limit comes first. An oversized text gets its own slice, unsplit.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 512

# Lower Spark's 64 MB default: each batch is held in several copies, off-heap and in the worker.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors as a zip file in the shared scratch directory.

    A package loaded from an archive was already distributed with ``--py-files`` and is skipped.
    Also sets the Arrow batch size to ``BATCH_SIZE``, unless the session already configures it.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        path = spark._jvm.org.apache.hadoop.fs.Path(
            scratch_path(spark, "library") + ".zip"
        )
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        stream = fs.create(path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        context.addPyFile(fs.makeQualified(path).toString())
        _shipped_contexts.add(context)


def text_or_empty(column: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_slices(*columns: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive, size-bounded row slices over text columns of equal length."""
    cumulative_bytes = np.cumsum(
        sum(pc.binary_length(texts).to_numpy() for texts in columns), dtype=np.int64
    )
    max_rows = max(1, SLICE_ROWS * max_bytes // SLICE_BYTES)
    start = 0
    while start < len(cumulative_bytes):
        stop_by_bytes = np.searchsorted(
            cumulative_bytes,
            (cumulative_bytes[start - 1] if start else 0) + max_bytes,
            "right",
        )
        stop = int(np.clip(stop_by_bytes, start + 1, start + max_rows))
        yield slice(start, stop)
        start = stop


def map_texts(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str,
    *columns: str,
) -> Column:
    """Apply ``function`` to slices of text columns in an Arrow UDF. Nulls become empty strings."""
    ship_package(spark)

    def apply_in_slices(*texts: pa.Array) -> pa.Array:
        results = [
            function(*(column[row_slice] for column in texts))
            for row_slice in iter_slices(*texts)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, result_type)(*map(text_or_empty, columns))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Flatten an Arrow list array and reshape it into a matrix with ``width`` columns."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)
