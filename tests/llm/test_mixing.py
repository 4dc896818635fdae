"""Tests for source mixing by entropy balancing: targets, sampling rates and rounding."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, when

from tallyveil.llm import jobs, mixing
from tallyveil.llm.mixing import plan_mix, repeat_rows, allocate_budget, source_names
from tallyveil.llm.words import WORD, word_count
from tallyveil.operators.frames import literal_frame as frame
from tests.llm.corpus import (
    make_edge_case_rows,
    read_records,
    records,
    with_conflicting_columns,
)
from tests.support import to_multiset


def redistribute_budget(sizes, weights):
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        unit = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = {
            name: 2 * sizes[name]
            for name in uncapped
            if unit * weights[name] > 2 * sizes[name]
        }
        if not over_cap:
            return capped | {name: unit * weights[name] for name in uncapped}
        capped |= over_cap


def test_budget_above_limit_is_redistributed_by_weight():
    limits = {"a": 10, "b": 35, "c": 1000, None: 1000, "unwanted": 50, "empty": 0}
    weights = {"a": 3, "b": 3, "c": 1, None: 2, "empty": 5}
    assert allocate_budget(105, weights, limits) == dict(
        zip(limits, [10, 35, 20, 40, 0, 0])
    )


def test_sources_are_ordered_by_code_point_with_null_last(spark):
    names = ["", "Z", "a10", "a2", "Ａ", "\U00020bb7", None]
    assert (
        source_names(frame(spark, list(zip(names[::-1] * 2)), "source string")) == names
    )


def test_sampled_size_is_close_to_target_for_each_source(spark, larger_sample_dir):
    docs = {doc["doc_id"]: doc for doc in read_records(larger_sample_dir, "documents")}
    sizes, sampled_sizes = Counter(), Counter()
    plan = records(jobs.source_mix(spark, larger_sample_dir))
    for row in plan:
        doc = docs[row["doc_id"]]
        assert row["size"] == len(re.findall(WORD, doc["text"]))
        assert row["copies"] in (math.floor(row["rate"]), math.ceil(row["rate"]))
        assert row["taken"] <= 2 * row["size"]
        sizes[doc["source"]] += row["size"]
        sampled_sizes[doc["source"]] += row["taken"]

    targets = redistribute_budget(
        sizes, {name: (3, 1, 2)[n % 3] for n, name in enumerate(sorted(sizes))}
    )
    assert len(plan) == len(docs)
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    for row in plan:
        source = docs[row["doc_id"]]["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])


def test_rates_follow_exponential_tilt_and_satisfy_constraints(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROUNDING_GROUP", 100)
    docs = spark.range(6000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', string(id % 7)) AS source",
        "1 + id * id % 997 AS n",
    )
    weights = {"hot": 2, **{str(n): 1 + n / 10 for n in range(7)}}
    plan = plan_mix(docs, col("n"), weights, epochs=1.4, max_copies=3)
    tilt = when(col("rate") < 3, log(col("rate") / 1.4) / col("size"))
    totals = expr("sum(rate * size)"), expr("sum(copies * size)")
    for *_, target, expected_size, sampled_size, tilt_range in (
        plan.groupBy("source", "target")
        .agg(*totals, F.max(tilt) - F.min(tilt))
        .collect()
    ):
        assert (expected_size, sampled_size) == pytest.approx(
            (target, target), rel=1e-3
        )
        assert tilt_range < 1e-12
    assert to_multiset(
        plan_mix(docs.repartition(5), col("n"), weights, 1.4, 3)
    ) == to_multiset(plan)


def test_equal_rates_are_rounded_both_up_and_down(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "'only' AS source")
    assert to_multiset(plan_mix(docs, lit(7), {"only": 1}).select("copies")) == {
        (1,): 50,
        (2,): 50,
    }


def test_plan_preserves_edge_case_rows_and_input_columns(odd_docs):
    docs = with_conflicting_columns(
        odd_docs, "size", "Copies", "group", "row", "tilt", "name"
    )
    plan = plan_mix(docs, word_count(), {"web": 1, None: 1})
    plan_rows = records(plan)
    assert to_multiset(plan.select(odd_docs.columns)) == Counter(make_edge_case_rows())
    assert {row["copies"] for row in plan_rows if not row["size"]} == {0}
    assert {
        row["copies"] for row in plan_rows if row["size"] and row["source"] is None
    } == {2}

    mixed_df = repeat_rows(plan)
    assert mixed_df.columns == docs.drop("size", "copies").columns
    assert to_multiset(mixed_df.select("group", "row")) == {
        ("theirs",) * 2: sum(r["copies"] for r in plan_rows)
    }
