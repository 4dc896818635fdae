"""An inverted file (IVF) index that assigns each vector to its nearest centroid."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    forall,
    isnotnull,
    lit,
    raise_error,
    row_number,
    size,
    when,
    xxhash64,
)

from tallyveil.llm.centroids import (
    DISTANCE_BATCH_SIZE,
    fit_centroids,
    nearest,
    with_nearest_lists,
)
from tallyveil.llm.fitting import sample_rows
from tallyveil.llm.tasks import lists_to_matrix
from tallyveil.storage.scratch import materialize

# Every task that assigns or routes vectors holds all centroids in memory.
MAX_CENTROID_BYTES = 64 << 20
CALIBRATION_QUERIES = 400
CALIBRATION_NEIGHBOURS = 10


@dataclass(frozen=True)
class VectorIndex:
    """IVF index with ``entries`` (vec_id, vector, list), list sizes and probes per query."""

    centroids: np.ndarray
    probes: int
    entries: DataFrame
    sizes: dict[int, int]

    @property
    def dimension(self) -> int:
        return self.centroids.shape[1]


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, vector) in double precision, deduplicated by id.

    Drops rows with a null id and vectors that are null, all zero, or contain a null or non-finite
    component. For duplicate ids, the lexicographically smallest vector is kept.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        embeddings.filter(
            isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def pad_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Zero-pad vectors to ``dimension``. Longer vectors raise an error on evaluation."""
    pad_length = dimension - size("vector")
    padded = concat("vector", array_repeat(lit(0.0), pad_length))
    size_error = raise_error(
        f"a vector has more than the index's {dimension} components"
    )
    return vectors.withColumn(
        "vector", when(pad_length >= 0, padded).otherwise(size_error)
    )


def build_index(
    embeddings: DataFrame, max_sample: int = 20_000, recall: float = 0.98
) -> VectorIndex:
    """Index all valid rows of ``embeddings`` (vec_id, embedding).

    The number of lists is about the square root of the row count, capped so the centroids fit in
    ``MAX_CENTROID_BYTES``. At most ``max_sample`` vectors are collected to initialise clustering
    and supply calibration queries. A brute-force search for those queries over all rows determines
    how many lists a query must probe to reach the target ``recall``.
    """
    vectors = materialize(select_valid_vectors(embeddings), "vectors")
    max_dimension = coalesce(F.max(size("vector")), lit(1))
    count, dimension = vectors.agg(F.count("*"), max_dimension).first()
    vectors = pad_vectors(vectors, dimension)
    sample_df = sample_rows(vectors, "vec_id", max_sample).withColumn(
        "draw", xxhash64("vec_id")
    )
    sample = lists_to_matrix(sample_df.toArrow().sort_by("draw")["vector"], dimension)
    num_lists = min(
        math.isqrt(count), MAX_CENTROID_BYTES // (sample.itemsize * dimension)
    )
    centroids = fit_centroids(vectors, count, sample, num_lists)
    assigned = with_nearest_lists(vectors, centroids, 1)
    entries = materialize(
        assigned.selectExpr("vec_id", "vector", "lists[0] AS list"), "vector-index"
    )
    nprobe = _estimate_nprobe(entries, sample[-CALIBRATION_QUERIES:], centroids, recall)
    return VectorIndex(centroids, nprobe, entries, list_sizes(entries))


def list_sizes(entries: DataFrame) -> dict[int, int]:
    """Count the entries in each inverted list, collecting at most one row per centroid."""
    return dict(entries.groupBy("list").count().collect())


def _estimate_nprobe(
    entries: DataFrame, queries: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    if len(centroids) == 1:
        return 1
    probe_ranks = []
    for query_id, list_ids in _find_exact_neighbours(entries, queries).collect():
        probe_order = nearest(queries[query_id, None], centroids, len(centroids))[0]
        probe_ranks.extend(probe_order.argsort()[list_ids])
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1


def _find_exact_neighbours(entries: DataFrame, queries: np.ndarray) -> DataFrame:
    """Find the list ids of each query's nearest neighbours, excluding itself, in a single pass."""
    k = CALIBRATION_NEIGHBOURS + 1
    step = max(1, DISTANCE_BATCH_SIZE // len(queries))

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dists, list_ids = np.zeros((len(queries), 0)), np.zeros(
            (len(queries), 0), np.int32
        )
        for chunk in (
            b.slice(start, step) for b in batches for start in range(0, len(b), step)
        ):
            vectors = lists_to_matrix(chunk["vector"], queries.shape[1])
            dists = np.hstack(
                [dists, np.square(vectors).sum(axis=1) / 2 - queries @ vectors.T]
            )
            list_ids = np.hstack(
                [list_ids, np.tile(chunk["list"].to_numpy(), (len(queries), 1))]
            )
            top_k = dists.argpartition(min(k, dists.shape[1]) - 1)[:, :k]
            dists, list_ids = (
                np.take_along_axis(arr, top_k, axis=1) for arr in (dists, list_ids)
            )
        query_ids = np.repeat(np.arange(len(queries)), dists.shape[1])
        yield pa.record_batch(
            {"trial": query_ids, "farness": dists.ravel(), "list": list_ids.ravel()}
        )

    rank = row_number().over(Window.partitionBy("trial").orderBy("farness", "list"))
    return (
        entries.select("vector", "list")
        .mapInArrow(find_partition_top_k, "trial long, farness double, list int")
        .withColumn("rank", rank)
        .filter(col("rank").between(2, k))
        .groupBy("trial")
        .agg(collect_list("list"))
    )
