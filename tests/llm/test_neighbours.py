"""Tests for approximate nearest neighbour search, using brute force as the reference."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tallyveil.llm import centroids, jobs, neighbours
from tallyveil.llm.dimension_scan import DimensionScan
from tallyveil.llm.neighbours import measure_recall, search
from tallyveil.llm.vector_index import build_index
from tallyveil.operators.frames import literal_frame as frame
from tests.llm.corpus import read_records, with_conflicting_columns
from tests.support import to_multiset, to_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=10):
    def find_nearest(query_id):
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        return sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:k]

    return [
        (query_id, rank, neighbour_id, distance)
        for query_id in query_ids
        for rank, (distance, neighbour_id) in enumerate(find_nearest(query_id), 1)
    ]


def assert_recall(actual, vectors, query_ids):
    actual, expected = sorted(to_tuples(actual)), brute_force_knn(vectors, query_ids)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-14
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_job_recall_is_at_least_90_percent(spark, larger_sample_dir):
    vectors = {
        r["vec_id"]: r["embedding"]
        for r in read_records(larger_sample_dir, "embeddings")
    }
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert_recall(jobs.nearest_neighbours(spark, larger_sample_dir), vectors, query_ids)


def test_index_fitted_on_sample_of_clustered_vectors_needs_few_probes(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((30, 40))[rng.integers(30, size=4000)] * 3
    vectors = dict(enumerate((points + rng.standard_normal(points.shape)).tolist()))
    embeddings = frame(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, max_sample=2000)
    assert sum(index.sizes.values()) == 4000
    assert index.probes <= len(index.centroids) / 5
    assert_recall(
        search(index, embeddings.filter("vec_id % 40 = 0")), vectors, range(0, 4000, 40)
    )


def test_inverted_list_count_scales_with_table_size_despite_small_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(centroids, "EXAMPLES_PER_GROUP", 200)
    vectors = dict(
        enumerate(np.random.default_rng(4).standard_normal((10_000, 6)).tolist())
    )
    embeddings = frame(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, max_sample=200)
    assert len(index.centroids) == pytest.approx(100, rel=0.1)
    assert max(index.sizes.values()) < 400 and index.probes < 20
    queries = embeddings.filter("vec_id % 250 = 0")
    assert_recall(search(index, queries), vectors, range(0, 10_000, 250))

    rebuilt_index = build_index(embeddings.repartition(5), max_sample=200)
    assert (rebuilt_index.probes, rebuilt_index.sizes) == (index.probes, index.sizes)


def test_duplicate_vectors_are_all_indexed_but_pruned_before_scan(spark):
    embeddings = spark.range(3000).selectExpr(
        "id AS vec_id", "array(1, if(id % 3 = 0, 0, id)) AS embedding"
    )
    index = build_index(embeddings)
    assert sum(index.sizes.values()) == 3000
    scanned = to_multiset(
        neighbours._prune_duplicate_vectors(index, 10).entries.select("vec_id")
    )
    assert {(n,) for n in range(3000) if n % 3 or n <= 30} <= scanned.keys()
    assert scanned.total() < 2030


def test_measured_recall_matches_brute_force(spark):
    vectors = dict(
        enumerate(np.random.default_rng(3).standard_normal((600, 40)).tolist())
    )
    embeddings = frame(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings)
    queries = embeddings.filter("vec_id < 20")
    low_recall_df = search(replace(index, probes=2), queries)
    expected = brute_force_knn(vectors, range(20))
    hits = {row[::2] for row in to_tuples(low_recall_df)} & {
        row[::2] for row in expected
    }
    assert measure_recall(index, queries, low_recall_df) == len(hits) / 200 < 0.9


def test_scan_prunes_distant_candidates_early_and_keeps_near_ones():
    rng = np.random.default_rng(1)
    scan = DimensionScan(np.linalg.qr(rng.standard_normal((128, 128))).Q)
    # The vectors differ only in their last dimensions, so early pruning relies on the rotation.
    directions = np.pad(rng.standard_normal((2000, 8)), ((0, 0), (120, 0)))
    scales = np.repeat([0.99, 3.0], 1000) / np.linalg.norm(directions, axis=1)
    query, candidates = map(
        scan.column_blocks, (np.zeros((1, 128)), directions * scales[:, None])
    )
    _, after_one_block = scan.survivors(query[:1], candidates[:1], np.ones(1))
    _, after_all_blocks = scan.survivors(query, candidates, np.ones(1))
    assert (after_one_block >= 1000).sum() < 20
    assert after_all_blocks.max() < 1000 and len(after_all_blocks) > 990


def test_search_handles_skew_from_duplicates_and_breaks_ties_by_smallest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_BLOCK", 16)
    points = np.random.default_rng(2).standard_normal((900, 20)) + 1000
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = frame(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    result_df = search(build_index(embeddings), embeddings.filter("vec_id % 15 = 0"))
    assert sorted(to_tuples(result_df)) == brute_force_knn(vectors, range(0, 900, 15))


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid = {-100: [3.0, 4.0], 1: [3.0, 0.0], 2: [0.0, 4.0], 3: [-3.0, 4.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    duplicate_id_rows = [(1, [3.0]), (2, valid[2])]
    rows = [
        *valid.items(),
        *duplicate_id_rows,
        (None, [1.0, 1.0]),
        *enumerate(invalid, 10),
    ]
    embeddings = with_conflicting_columns(
        frame(spark, rows, EMBEDDINGS_SCHEMA), "vector", "list", "score", "rank"
    )
    result_df = search(build_index(embeddings), embeddings)
    assert sorted(to_tuples(result_df)) == [
        pytest.approx(row) for row in brute_force_knn(valid, valid)
    ]
