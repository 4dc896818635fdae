"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are made-up words."""

import zlib

import pytest
from pyspark.sql import functions as F

from tallyveil.llm import jobs
from tallyveil.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    generate_prose,
    read_records,
    records,
    with_conflicting_columns,
    write_table,
)
from tests.support import to_multiset, get_physical_plan, to_tuples

INSULTS = ["grox", "Zwick!", "frelldo", "frellak", "frellum"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus in which every fifth document is toxic."""
    texts = [
        generate_prose(n, 60)
        + ("" if n % 5 else f" {INSULTS[n // 5 % 5]} {INSULTS[n // 25 % 5]}")
        for n in range(1500)
    ]
    return documents(spark, texts)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(
        corpus, corpus.filter("doc_id % 15 = 0"), prior=0.2, max_unlabelled=1000
    )


def test_detects_toxic_documents_when_most_are_unlabelled(corpus, model):
    scored_df = score_toxicity(corpus, model)
    assert scored_df.filter("predicted <> int(doc_id % 5 = 0)").isEmpty()
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1


def test_detects_toxic_stems_with_unseen_suffix_or_at_end_of_long_text(spark, model):
    long_text = generate_prose(1, 200_000)
    texts = [
        f"{generate_prose(2, 40)} FRELLISH frellop",
        f"{long_text} grox, zwick frellak grox",
        long_text,
    ]
    scored_df = score_toxicity(documents(spark, texts), model)
    assert sorted(to_tuples(scored_df.select("doc_id", "predicted"))) == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]


def test_edge_case_rows_are_non_toxic_and_blank_text_scores_lowest(odd_docs, model):
    scored_df = score_toxicity(
        with_conflicting_columns(odd_docs, "score", "predicted", "toxic"), model
    )
    assert to_multiset(scored_df.select("predicted", "toxic")) == {
        (0, "theirs"): odd_docs.count()
    }
    scores = dict(to_tuples(scored_df.select("text", "score")))
    assert 0 < scores[None] == scores[""] == min(scores.values()) < 0.1


def test_score_falls_back_to_prior_without_informative_positives(odd_docs):
    for positives_df in (odd_docs.limit(0), odd_docs.filter("text IS NULL")):
        scored_df = score_toxicity(
            odd_docs, fit_toxicity(odd_docs, positives_df, prior=0.25)
        )
        assert to_tuples(scored_df.select(F.round("score", 9)).distinct()) == [(0.25,)]


def test_predicts_held_out_labels_without_leakage(spark, larger_sample_dir, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    labels = {
        row["doc_id"]: row["toxic"] for row in read_records(larger_sample_dir, "labels")
    }
    scored_df = jobs.toxicity_scores(spark, larger_sample_dir)
    rows = records(scored_df)
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    outcomes = [
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.7

    flipped_labels = [
        (n, None, 1 - toxic if is_held_out(n) else toxic) for n, toxic in labels.items()
    ]
    text_only_docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_records(larger_sample_dir, "documents")
    ]
    write_table(tmp_path, larger_sample_dir, "labels", flipped_labels)
    write_table(tmp_path, larger_sample_dir, "documents", text_only_docs)
    assert to_multiset(jobs.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        scored_df
    )
