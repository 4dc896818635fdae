"""Approximate nearest neighbour search by an adaptive dimension scan of probed inverted lists."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from tallyveil.llm.centroids import with_nearest_lists
from tallyveil.llm.dimension_scan import DimensionScan
from tallyveil.llm.tasks import lists_to_matrix
from tallyveil.llm.vector_index import (
    VectorIndex,
    list_sizes,
    pad_vectors,
    select_valid_vectors,
)
from tallyveil.operators.frames import literal_frame
from tallyveil.operators.joins import skew_join
from tallyveil.storage.scratch import materialize

# Approximate limit on the number of vectors, and of queries, that a task processes at once.
MAX_BLOCK = 8192

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, caution: float = 2.1
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each (vec_id, embedding) query.

    Returns (query_id, rank, vec_id, score). ``score`` is the Euclidean distance between the
    original vectors, with ties broken by the smaller id. A query never matches its own id, and
    returns fewer than ``k`` rows only if the index has too few vectors. Queries rejected by
    ``select_valid_vectors`` return no rows. Other columns are not read.

    Each query scans its nearest list first. The k-th distance in that list becomes the pruning
    radius for its remaining lists, which can then be scanned in parallel.
    """
    index = _prune_duplicate_vectors(index, k)
    random_matrix = np.random.default_rng(0).standard_normal(
        (index.dimension, index.dimension)
    )
    scan = DimensionScan(np.linalg.qr(random_matrix).Q, caution=caution)
    # Probe enough lists that even the smallest ones hold k vectors in total, excluding the query.
    sizes = sorted(
        index.sizes.get(list_id, 0) for list_id in range(len(index.centroids))
    )
    probes = max(index.probes, int(np.searchsorted(np.cumsum(sizes), k + 1)) + 1)
    valid_queries = pad_vectors(
        select_valid_vectors(queries), index.dimension
    ).withColumnRenamed("vec_id", "query_id")
    routed_queries = materialize(
        with_nearest_lists(valid_queries, index.centroids, probes), "queries"
    )

    first_probes = routed_queries.withColumns(
        {"list": col("lists")[0], "radius": lit(math.inf)}
    )
    initial_top_k = materialize(
        _rank_top_k(_scan_lists(index, first_probes, scan, k), k), "first-neighbours"
    )
    radii = initial_top_k.filter(col("rank") == k).select("query_id", "score")
    remaining_probes = (
        routed_queries.join(radii, "query_id", "left")
        .withColumn("radius", coalesce("score", lit(math.inf)))
        .withColumn("list", explode(F.slice("lists", 2, probes)))
    )
    return _rank_top_k(
        initial_top_k.drop("rank").unionByName(
            _scan_lists(index, remaining_probes, scan, k)
        ),
        k,
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, results: DataFrame, k: int = 10
) -> float:
    """Return the recall@k of ``results``, or 1 if the queries have no true neighbours.

    The ground truth comes from scanning every list, pruning only vectors that are provably too far.
    """
    ground_truth = search(
        replace(index, probes=len(index.centroids)), queries, k, caution=math.inf
    )
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    with_hits = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return with_hits.agg(expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]


def _prune_duplicate_vectors(index: VectorIndex, k: int) -> VectorIndex:
    """Prune entries that cannot be in any result because k + 1 identical vectors have smaller ids.

    Even a vector that makes up a third of the table is then scanned only about k times per query.
    Its duplicates are hashed into a few buckets, and the minimum ids of k + 1 buckets outrank all
    larger ids.
    """
    entries = index.entries.withColumn("digest", xxhash64("vector"))
    id_cutoffs = materialize(
        entries.groupBy("list", "digest", pmod(xxhash64("vec_id"), lit(4 * (k + 1))))
        .agg(F.min("vec_id").alias("least"))
        .groupBy("list", "digest")
        .agg(get(sort_array(collect_list("least")), k).alias("last_needed"))
        .filter("last_needed IS NOT NULL"),
        "common-vectors",
    )
    if id_cutoffs.isEmpty():
        return index
    with_cutoffs = skew_join(entries, id_cutoffs, ["list", "digest"], "left")
    candidates = with_cutoffs.filter("last_needed IS NULL OR vec_id <= last_needed")
    candidates = materialize(candidates.select(index.entries.columns), "candidates")
    return replace(index, entries=candidates, sizes=list_sizes(candidates))


def _scan_lists(
    index: VectorIndex, probes: DataFrame, scan: DimensionScan, k: int
) -> DataFrame:
    """Return each query's nearest candidates from every block of the lists it probes.

    To limit skew, lists far above the average size are split into blocks, as are the queries of
    heavily probed lists. Each pair of a vector block and a query block is scanned as one tile.
    """
    block_size = min(MAX_BLOCK, 2 * sum(index.sizes.values()) / len(index.centroids))
    query_counts = dict(probes.groupBy("list").count().collect())
    # Small enough to broadcast: at most one row per centroid.
    layout = literal_frame(
        probes.sparkSession,
        [
            (
                list_id,
                math.ceil(index.sizes[list_id] / block_size),
                math.ceil(query_counts[list_id] / MAX_BLOCK),
            )
            for list_id in query_counts.keys() & index.sizes.keys()
        ],
        "list int, vec_blocks int, query_blocks int",
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str, *extra_columns: str):
        return (
            df.join(broadcast(layout), "list")
            .withColumn(
                f"{side}_block", expr(f"int(pmod(xxhash64({side}_id), {side}_blocks))")
            )
            .withColumn(
                f"{other_side}_block",
                expr(f"explode(sequence(0, {other_side}_blocks - 1))"),
            )
            .select(
                "list",
                "vec_block",
                "query_block",
                f"{side}_id",
                "vector",
                *extra_columns,
            )
            .toDF("number", "vec_block", "query_block", "id", "vector", *extra_columns)
            .groupBy("number", "vec_block", "query_block")
        )

    dimension = index.dimension

    def scan_tile(entries: pa.Table, queries: pa.Table) -> pa.Table:
        if not (len(entries) and len(queries)):
            return _RESULT_SCHEMA.empty_table()
        neighbours = scan.nearest(
            queries["id"].to_numpy(),
            lists_to_matrix(queries["vector"], dimension),
            queries["radius"].to_numpy(),
            entries["id"].to_numpy(),
            lists_to_matrix(entries["vector"], dimension),
            k,
        )
        return pa.table(list(neighbours), schema=_RESULT_SCHEMA)

    tiles = group_by_tile(index.entries, "vec", "query").cogroup(
        group_by_tile(probes, "query", "vec", "radius")
    )
    return tiles.applyInArrow(scan_tile, "query_id long, vec_id long, score double")


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
