"""Tests comparing the generic operators with brute-force implementations on random input."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import lit

from tallyveil.operators import graph, ranking
from tallyveil.operators.frames import literal_frame as frame
from tallyveil.operators.graph import (
    connected_components,
    propagate_labels,
    temporal_transitive_closure,
    transitive_closure,
)
from tallyveil.operators.history import count_active_periods, build_validity_periods
from tallyveil.operators.joins import skew_join
from tallyveil.storage.scratch import materialize
from tests.support import to_multiset, to_tuples

EDGES_SCHEMA = "source int, sink int"


@pytest.fixture(params=[1, 2])
def draw(request):
    return random.Random(request.param)


@pytest.fixture
def edges(draw):
    """Return a sparse graph with cycles and duplicate edges, plus a long chain of shuffled IDs."""
    random_edges = [(draw.randrange(40), draw.randrange(40)) for _ in range(45)]
    return (
        random_edges
        + random_edges[:3]
        + list(pairwise(draw.sample(range(100, 200), 22)))
    )


def compute_hop_distances(edges, start_nodes):
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(distances)
    for node in queue:
        for source, sink in edges:
            if source == node and sink not in distances:
                distances[sink] = distances[node] + 1
                queue.append(sink)
    return distances


def shortest_paths(edges):
    return {
        (source, sink, hops)
        for source, _ in edges
        for sink, hops in compute_hop_distances(edges, [source]).items()
        if hops
    }


def timestamp_at_hour(hour_offset):
    return (
        None
        if hour_offset is None
        else datetime(2024, 3, 8) + timedelta(hours=hour_offset)
    )


def test_transitive_closure(spark, edges):
    assert to_multiset(
        transitive_closure(frame(spark, edges, EDGES_SCHEMA))
    ) == Counter(shortest_paths(edges))


def test_temporal_transitive_closure(spark, draw):
    edges = [
        (
            draw.randrange(12),
            draw.randrange(12),
            draw.randrange(8),
            draw.choice([None, 3, 6, 9]),
        )
        for _ in range(40)
    ]
    periods = to_tuples(
        temporal_transitive_closure(
            frame(spark, edges, f"{EDGES_SCHEMA}, valid_from int, valid_to int")
        )
    )

    def get_active_pairs(as_of, rows):
        return {(a, b) for a, b, start, end in rows if start <= as_of < (end or 99)}

    for as_of in range(11):
        expected = {path[:2] for path in shortest_paths(get_active_pairs(as_of, edges))}
        assert get_active_pairs(as_of, periods) == expected


def test_propagate_labels(spark, edges):
    start_nodes_by_label = {"a": [0, 1, 999], "b": [1, edges[-21][0]]}
    seeds = [
        (node, label) for label, nodes in start_nodes_by_label.items() for node in nodes
    ]
    seeds_df = frame(spark, seeds, "node int, label string")
    result_df = propagate_labels(seeds_df, frame(spark, edges, EDGES_SCHEMA))
    assert to_multiset(result_df) == Counter(
        (node, label, hops)
        for label, nodes in start_nodes_by_label.items()
        for node, hops in compute_hop_distances(edges, nodes).items()
    )


def test_propagate_labels_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    materialize_calls = []

    def spy_materialize(df, label):
        materialize_calls.append(label)
        return materialize(df, label)

    monkeypatch.setattr(graph, "materialize", spy_materialize)
    edges = [*pairwise(range(1_000)), (100, 300), (700, 20)]
    seeds_df = frame(spark, [(0, 0)], "node int, label int")
    result_df = propagate_labels(seeds_df, frame(spark, edges, EDGES_SCHEMA))
    assert {
        node: hops for node, _, hops in to_tuples(result_df)
    } == compute_hop_distances(edges, [0])
    assert materialize_calls.count("reached") < 15


def test_connected_components(spark, edges):
    undirected_edges = edges + [(sink, source) for source, sink in edges]
    roots = {
        node: min(compute_hop_distances(undirected_edges, [node]))
        for node, _ in undirected_edges
    }
    components_df = connected_components(frame(spark, edges, EDGES_SCHEMA))
    assert to_multiset(components_df) == Counter(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_build_validity_periods(spark, draw):
    rows = [
        (key, timestamp_at_hour(hour), draw.choice([None, "a", "a", "a", "b"]))
        for key in range(20)
        for hour in sorted(draw.sample(range(120), 3 * key + 1))
    ]
    state_changes = [
        next(run) for _, run in groupby(rows, key=lambda row: (row[0], row[2]))
    ]
    expected = Counter(
        (key, start, next_change[1] if next_change[0] == key else None, state)
        for (key, start, state), next_change in pairwise([*state_changes, (None, None)])
        if state
    )
    states_df = frame(spark, rows, "key int, at timestamp_ntz, state string")
    assert (
        to_multiset(build_validity_periods(states_df, "key", "at", "state")) == expected
    )


def test_count_active_periods(spark, draw):
    keys = [None, 1, 2]
    points = [
        (draw.choice([*keys, 3]), timestamp_at_hour(draw.randrange(0, 200, 4)))
        for _ in range(200)
    ]
    periods = [
        (
            draw.choice(keys),
            timestamp_at_hour(draw.randrange(0, 200, 8)),
            timestamp_at_hour(draw.choice([None, 48, 96, 160])),
        )
        for _ in range(40)
    ]
    counts_df = count_active_periods(
        frame(spark, points, "key int, at timestamp_ntz"),
        frame(
            spark, periods, "key int, valid_from timestamp_ntz, valid_to timestamp_ntz"
        ),
        ["key"],
        "at",
        {"open": lit(True)},
    )

    def count_active_at(key, as_of):
        return sum(
            k == key and start <= as_of < (end or datetime.max)
            for k, start, end in periods
        )

    assert to_multiset(counts_df) == Counter(
        (*point, count_active_at(*point)) for point in points
    )


def test_top_n_total_includes_rows_pruned_within_shards(spark, draw, monkeypatch):
    monkeypatch.setattr(ranking, "SHARDS", 3)
    rows = [
        (draw.choice([None, "a"]), item, draw.randrange(-5, 9)) for item in range(200)
    ]
    expected = Counter()
    for group in (None, "a"):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda r: (-r[2], r[1])
        )
        total = sum(row[2] for row in group_rows)
        expected.update(
            (*row, rank, total) for rank, row in enumerate(group_rows[:4], start=1)
        )
    df = frame(spark, rows, "kind string, item int, amount int")
    assert (
        to_multiset(ranking.top_n_with_total(df, ["kind"], "item", "amount", 4))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, draw, how):
    def make_random_df(value_column):
        rows = [
            (draw.choice([None, 1, 2, 3]), draw.choice([None, "", "a"]), n)
            for n in range(12)
        ]
        return frame(spark, rows, f"a int, b string, {value_column} int")

    left = make_random_df("x")
    right = make_random_df("y")
    assert to_multiset(skew_join(left, right, ["a", "b"], how)) == to_multiset(
        left.join(right, ["a", "b"], how)
    )
