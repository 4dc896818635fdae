"""Two-level k-means, with the second level run in Spark, and nearest-centroid assignment."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tallyveil.llm.fitting import deterministic_uniform
from tallyveil.llm.tasks import lists_to_matrix, matrix_to_lists, ship_package

EXAMPLES_PER_CENTROID = 32
# Approximate maximum number of examples that a task clusters at once.
EXAMPLES_PER_GROUP = 16_384
K_MEANS_STEPS = 10
# Maximum number of entries in a distance matrix.
DISTANCE_BATCH_SIZE = 1 << 21


def fit_centroids(
    vectors: DataFrame, num_vectors: int, sample: np.ndarray, k: int
) -> np.ndarray:
    """Fit about ``k`` distinct centroids to ``num_vectors`` rows of (vec_id, vector).

    The driver-side ``sample`` is only used to partition the space into coarse cells. Each cell is
    then clustered in a task, using ``EXAMPLES_PER_CENTROID`` sampled vectors per centroid. The
    centroid count is therefore not limited by a single machine, and dense cells get more
    centroids. Oversized cells are split into random groups that are clustered separately.
    """
    dimension = sample.shape[1]
    if k < 2 or not len(sample):
        return np.zeros((1, dimension))
    coarse_centroids = _k_means(sample, math.isqrt(k))
    num_examples = min(num_vectors, k * EXAMPLES_PER_CENTROID)
    cell_fractions = np.bincount(
        nearest(sample, coarse_centroids, 1)[:, 0], minlength=len(coarse_centroids)
    ) / len(sample)
    groups_per_cell = lit(
        (cell_fractions * num_examples // EXAMPLES_PER_GROUP + 1).astype(int).tolist()
    )

    def cluster_group(group: pa.Table) -> pa.Table:
        points = lists_to_matrix(group.sort_by("draw")["vector"], dimension)
        group_k = max(1, round(k * len(points) / num_examples))
        return pa.table({"centroid": matrix_to_lists(_k_means(points, group_k))})

    hashed_vectors = vectors.withColumn(
        "draw", deterministic_uniform("vec_id", "centroids")
    )
    centroids = (
        with_nearest_lists(
            hashed_vectors.filter(col("draw") < num_examples / num_vectors),
            coarse_centroids,
            1,
        )
        .withColumn("cell", col("lists")[0])
        .withColumn("group", pmod(xxhash64("vec_id"), groups_per_cell[col("cell")]))
        .groupBy("cell", "group")
        .applyInArrow(cluster_group, "centroid array<double>")
        .toArrow()
    )
    return (
        np.unique(lists_to_matrix(centroids["centroid"], dimension), axis=0)
        if len(centroids)
        else coarse_centroids
    )


def with_nearest_lists(df: DataFrame, centroids: np.ndarray, k: int) -> DataFrame:
    """Add ``lists``, the indices of the ``k`` centroids nearest to ``vector``, nearest first."""
    ship_package(df.sparkSession)
    chunk_size = max(1, DISTANCE_BATCH_SIZE // len(centroids))

    def assign_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                indices = nearest(
                    lists_to_matrix(chunk["vector"], centroids.shape[1]), centroids, k
                )
                yield chunk.append_column(
                    "lists", matrix_to_lists(indices.astype(np.int32))
                )

    lists_field = StructField("lists", ArrayType(IntegerType()))
    return df.mapInArrow(assign_centroids, StructType([*df.schema, lists_field]))


def nearest(vectors: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of up to ``k`` nearest targets for each vector, nearest first."""
    half_squared_norms = np.einsum("ij,ij->i", targets, targets) / 2
    results = []
    k = min(k, len(targets))
    for chunk in np.array_split(
        vectors, len(vectors) * len(targets) // DISTANCE_BATCH_SIZE + 1
    ):
        distance_scores = half_squared_norms - chunk @ targets.T
        if k == 1:
            results.append(distance_scores.argmin(axis=1)[:, None])
        else:
            top_k = distance_scores.argpartition(k - 1)[:, :k]
            order = np.take_along_axis(distance_scores, top_k, axis=1).argsort(
                kind="stable"
            )
            results.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(results)


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids, initialised from the first ``k`` randomly ordered ``points``."""
    centroids = np.unique(points[:k], axis=0)
    for _ in range(K_MEANS_STEPS):
        assignments = nearest(points, centroids, 1)[:, 0]
        sizes = np.bincount(assignments)
        sums = np.column_stack(
            [np.bincount(assignments, column) for column in points.T]
        )
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
