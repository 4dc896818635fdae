"""Sequence batching under a token budget, using length buckets that minimise padding."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tallyveil.operators.frames import literal_frame
from tallyveil.storage.scratch import materialize

# Number of shards per bucket. The sequences in each shard are numbered independently.
SHARDS = 2048


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimise padding for a ``length: count`` map.

    Uses dynamic programming: ``cost[n_buckets, end]`` is the minimum padded token count for the
    ``end`` shortest lengths in ``n_buckets`` buckets. The last bucket pads to the longest of those
    lengths and may start after any shorter one.
    """
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    prefix_counts = np.append(0.0, np.cumsum([histogram[length] for length in lengths]))
    cost = np.full((buckets + 1, len(lengths) + 1), np.inf)
    cost[0, 0] = 0
    best_start = np.zeros(cost.shape, int)
    for end, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        cost[1:, end], best_start[1:, end] = split_costs.min(
            axis=1
        ), split_costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for n_buckets in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = best_start[n_buckets, end]
    return boundaries[::-1]


def pack_batches(
    docs: DataFrame,
    token_count: Column,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 32_768,
) -> DataFrame:
    """Pack the tokens of all rows into batches of at most ``batch_tokens``, including padding.

    ``token_count`` is the number of tokens in a row. Rows longer than ``max_length`` are split into
    multiple sequences, which also bounds the histogram collected to the driver. The result has one
    row per sequence: ``doc_id``, ``start`` (token offset in the document), ``length``, ``bucket``,
    ``padded_length``, ``batch_id`` (contiguous from 0) and ``slot`` (from 0 within each batch).

    Each bucket uses the minimum number of batches. Its sequences are ordered by hash and assigned
    round-robin, so batches are balanced, duplicate rows are all packed but rarely share a batch,
    and the result is independent of partitioning. Rows with a zero or null token count produce no
    sequences. Rows with a null id are packed under that null id. Other input columns are not read.
    """
    if not (0 < max_length <= batch_tokens and buckets > 0):
        raise ValueError(
            "buckets must be positive, and max_length from 1 to batch_tokens"
        )
    sizes = materialize(
        docs.select("doc_id", token_count.cast("long").alias("size")), "sizes"
    )
    starts = sequence(lit(0).cast("long"), col("size") - 1, lit(max_length))
    length = least(col("size") - col("start"), lit(max_length)).cast("int")
    sequences = (
        sizes.filter("size > 0")
        .withColumn("start", explode(starts))
        .select("doc_id", "size", "start", length.alias("length"))
    )
    histogram = dict(sequences.groupBy("length").count().collect())
    layout = literal_frame(
        docs.sparkSession,
        _plan_bucket_layout(
            histogram, optimal_boundaries(histogram, buckets), batch_tokens
        ),
        "length int, bucket int, padded_length int, first_batch long, batches long",
    )
    return _number_within_buckets(
        sequences.join(broadcast(layout), "length")
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "bucket",
        "padded_length",
        "first_batch + number % batches AS batch_id",
        "int(number div batches) AS slot",
    )


def _plan_bucket_layout(
    histogram: Mapping[int, int], boundaries: list[int], batch_tokens: int
) -> list[tuple]:
    """Return (length, bucket, padded length, first batch id, batch count) for each length."""
    rows, first_batch = [], 0
    for bucket, (lower_bound, padded_length) in enumerate(
        zip([0, *boundaries], boundaries)
    ):
        lengths = [
            length for length in histogram if lower_bound < length <= padded_length
        ]
        capacity = batch_tokens // padded_length
        n_batches = (
            sum(histogram[length] for length in lengths) + capacity - 1
        ) // capacity
        rows += [
            (length, bucket, padded_length, first_batch, n_batches)
            for length in lengths
        ]
        first_batch += n_batches
    return rows


def _number_within_buckets(sequences: DataFrame) -> DataFrame:
    """Add ``number``, a zero-based index per bucket, without shuffling a bucket into one task."""
    # Include the size in the hash to avoid skew when ids are null or all identical.
    hashed = sequences.withColumn("draw", xxhash64("doc_id", "size", "start"))
    sharded = hashed.withColumn("shard", pmod("draw", lit(SHARDS)))
    shard_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("shard")
    ) - col("count")
    offsets = (
        sharded.groupBy("bucket", "shard")
        .count()
        .select("bucket", "shard", shard_offset.alias("first"))
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy(
        "draw", "doc_id", "start", "length"
    )
    # The sort-merge join and the window share one shuffle.
    with_offsets = sharded.join(offsets.hint("merge"), ["bucket", "shard"])
    return with_offsets.withColumn(
        "number", col("first") + row_number().over(shard_window) - 1
    )
