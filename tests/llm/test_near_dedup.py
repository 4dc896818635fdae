"""Tests for probability Jaccard similarity, signatures and near-duplicate clustering."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyveil.llm import verification
from tallyveil.llm.near_dedup import drop_near_duplicates, find_duplicate_clusters
from tallyveil.llm.shingles import Shingles
from tallyveil.llm.words import WORD
from tallyveil.operators.frames import union_all
from tallyveil.storage.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, measured, to_tuples

SHORT_TEXT_STRATEGY = st.lists(st.sampled_from("aAbc"), max_size=14).map(" ".join)


def weighted_shingles(text, width=5):
    words = re.findall(WORD, text.lower())
    return Counter(
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    )


def probability_jaccard(x, y):
    """Compute exact probability Jaccard from its definition, grouping elements by weight pair."""
    weight_pairs = Counter((x[element], y[element]) for element in x.keys() | y.keys())
    return sum(
        count
        / sum(
            n * max(Fraction(c, a), Fraction(d, b))
            for (c, d), n in weight_pairs.items()
        )
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def brute_force_clusters(texts):
    shingles, cluster_ids = [weighted_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        low, high = sorted((cluster_ids[i], cluster_ids[j]))
        if low < high and probability_jaccard(shingles[i], shingles[j]) >= Fraction(
            4, 5
        ):
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


@settings(deadline=None)
@given(SHORT_TEXT_STRATEGY, SHORT_TEXT_STRATEGY, st.integers(1, 3))
def test_similarity_is_exact_and_within_upper_bound(text_a, text_b, width):
    shingles = Shingles.of(pa.array([text_a, text_b]), width)
    expected = probability_jaccard(
        weighted_shingles(text_a, width), weighted_shingles(text_b, width)
    )
    assert (shingles.similarity(0, 1), shingles.similarity(1, 0)) == pytest.approx(
        (expected, expected)
    )
    assert shingles.similarity_limits(np.array([0]), np.array([1])) >= expected - 1e-9


@pytest.mark.parametrize(
    "texts",
    [
        ["a a a a a a b c", "a b b b c d"],
        ["a b", "a a b b"],
        [generate_prose(1, 900), generate_prose(2, 500)],
    ],
)
def test_signature_match_rate_approximates_probability_jaccard(texts):
    shingles = Shingles.of(pa.array(texts), 1)
    signature_a, signature_b = shingles.signatures(8192)
    assert (signature_a == signature_b).mean() == pytest.approx(
        shingles.similarity(0, 1), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one", generate_prose(1, 30), generate_prose(2, 5000)]
    unbatched = [Shingles.of(pa.array([text]), 5).signatures(120)[0] for text in texts]
    assert (Shingles.of(pa.array(texts), 5).signatures(120) == unbatched).all()


@pytest.mark.parametrize("block_texts", [128, 4])
def test_clusters_match_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(verification, "BLOCK_TEXTS", block_texts)
    rng = random.Random(0)
    original = generate_prose(0, 200)
    passage = generate_prose(1, 100)
    threshold_case_words = generate_prose(2, 104).split()
    texts = [
        *[original] * 20,
        *(replace_words(original, rng.sample(range(200), n % 7), n) for n in range(60)),
        *(
            replace_words(generate_prose(3, 200), range(0, 6 * n, 6))
            for n in range(0, 30, 3)
        ),
        *(
            replace_words(generate_prose(4, 200), rng.sample(range(200), 2 + n % 2), n)
            for n in range(25)
        ),
        *(f"{passage} {generate_prose(10 + n, 5 + 2 * n)}" for n in range(40)),
        *(" ".join(threshold_case_words[:length]) for length in (104, 84, 67)),
        *(
            f"{generate_prose(5, 100)} {' '.join([generate_prose(6, 10)] * repeats)}"
            for repeats in (2, 3, 40)
        ),
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 30 < len(set(expected.values())) < 100
    assert dict(to_tuples(find_duplicate_clusters(documents(spark, texts)))) == expected


@pytest.fixture
def tiled(monkeypatch):
    """Return a list that records the number of rows sent to pairwise block comparison."""

    def tiles_spy(assignments, texts, original_tiles=verification._tiles):
        row_counts.append(original_tiles(assignments, texts).count())
        return original_tiles(assignments, texts)

    row_counts = []
    monkeypatch.setattr(verification, "_tiles", tiles_spy)
    monkeypatch.setattr(verification, "BLOCK_TEXTS", 8)
    return row_counts


def test_large_clusters_and_shared_passage_need_few_block_comparisons(spark, tiled):
    rng = random.Random(1)
    original = generate_prose(0, 200)
    passage = generate_prose(1, 100)
    texts = [
        *(replace_words(original, rng.sample(range(200), 3), n) for n in range(1000)),
        *[original] * 1000,
        *(f"{passage} {generate_prose(10 + n, 35)}" for n in range(1000)),
    ]
    cluster_ids = dict(to_tuples(find_duplicate_clusters(documents(spark, texts))))
    assert cluster_ids == {doc_id: doc_id * (doc_id >= 2000) for doc_id in range(3000)}
    assert tiled[0] < 500


def test_work_is_linear_for_many_texts_just_below_threshold(spark, tiled):
    rng = random.Random(2)
    original = generate_prose(0, 200)
    variants = [
        replace_words(original, rng.sample(range(5, 195, 5), 5), n) for n in range(1000)
    ]
    texts = [original, *variants]
    assert (
        find_duplicate_clusters(documents(spark, texts))
        .filter("doc_id <> class_id")
        .isEmpty()
    )
    # Comparing all block pairs would replicate each text 125 times. Only small buckets are tiled.
    assert tiled[0] < 2 * len(texts)


def test_edge_case_rows_are_clustered_and_deduplicated(odd_docs):
    docs = with_conflicting_columns(odd_docs, "class_id", "digest", "row", "node")
    blank_cluster = {0: 0, 1: 0, 2: 0, 3: 0}
    assert to_multiset(find_duplicate_clusters(docs)) == Counter(
        (n, blank_cluster.get(n, n)) for n in range(30)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {row for row in make_edge_case_rows() if row[0] not in (1, 2, 3)}
    assert to_multiset(deduped_df.select(odd_docs.columns)) == Counter(expected)


def test_dropping_duplicates_shuffles_only_rows_with_null_or_duplicate_ids(spark):
    docs = documents(
        spark, [*(generate_prose(n, 30) for n in range(300)), generate_prose(0, 30)]
    )
    null_id_df = docs.filter("doc_id < 5").withColumn("doc_id", lit(None).cast("long"))
    deduped_df = drop_near_duplicates(
        materialize(
            union_all(
                [docs, docs.filter("doc_id IN (7, 300)"), null_id_df, null_id_df]
            ),
            "docs",
        )
    )
    with measured(spark) as metrics:
        id_counts = Counter(row[0] for row in to_tuples(deduped_df))
    assert id_counts == Counter([*range(300), *[None] * 5])
    assert metrics["shuffled"] <= 12
