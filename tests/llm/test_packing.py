"""Tests for length bucketing (checked against brute force) and batch packing."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyveil.llm.packing import optimal_boundaries, pack_batches
from tallyveil.llm.words import WORD, word_count
from tests.llm.corpus import make_edge_case_rows, records, with_conflicting_columns
from tests.support import to_multiset, get_physical_plan


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(num_buckets - 1, len(shorter)))
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*inner, longest]) for inner in candidates
    )


def test_packs_each_token_once_using_fewest_batches(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 20, id * id % 301) AS n"
    )
    packed_df = pack_batches(
        docs, col("n"), max_length=128, buckets=4, batch_tokens=1000
    )
    rows = records(packed_df)

    tokens = Counter(
        (r["doc_id"], r["start"] + offset)
        for r in rows
        for offset in range(r["length"])
    )
    assert tokens == Counter(
        (doc_id, offset) for doc_id, size in docs.collect() for offset in range(size)
    )
    batches = defaultdict(list)
    for row in rows:
        batches[row["batch_id"]].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (width,) = {row["padded_length"] for row in batch}
        assert max(row["length"] for row in batch) <= width <= 1000 / len(batch)
        assert sorted(row["slot"] for row in batch) == list(range(len(batch)))
    widths = Counter(row["padded_length"] for row in rows)
    assert sorted(widths) == optimal_boundaries(
        Counter(row["length"] for row in rows), 4
    )
    assert len(batches) == sum(
        -(-count // (1000 // width)) for width, count in widths.items()
    )

    assert to_multiset(
        pack_batches(docs.repartition(7), col("n"), 128, 4, 1000)
    ) == to_multiset(packed_df)
    assert "SinglePartition" not in get_physical_plan(packed_df)


def test_edge_case_and_duplicate_rows_are_fully_packed(odd_docs):
    packed_df = pack_batches(
        with_conflicting_columns(odd_docs, "size", "length", "bucket"), word_count()
    )
    sizes = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        sizes[doc_id] += len(re.findall(WORD, text or ""))
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == +sizes
    assert set(to_multiset(packed_df.select("batch_id", "slot")).values()) == {1}


def test_rejects_max_length_above_batch_tokens(odd_docs):
    with pytest.raises(ValueError):
        pack_batches(odd_docs, word_count(), max_length=100, batch_tokens=99)
