"""Tests for language identification. The unit tests use synthetic languages."""

import numpy as np
import pytest
from pyspark.sql.functions import upper

from tallyveil.llm import jobs
from tallyveil.llm.language import PENALTY, fit_languages, fit_svm, identify_languages
from tallyveil.operators.frames import literal_frame as frame
from tests.llm.corpus import (
    SYLLABLES,
    generate_prose,
    read_records,
    records,
    with_conflicting_columns,
    write_table,
)
from tests.support import to_multiset

# The first three languages differ in only one of their eleven syllables.
SYLLABLES_BY_LANGUAGE = {
    "north": [*SYLLABLES, "år"],
    "east": [*SYLLABLES, "ør"],
    "west": [*SYLLABLES, "yr"],
    "far": ["да", "но", "ми"],
}
LANGUAGE_FAMILIES = dict.fromkeys(["north", "east", "west"], "coastal")


def make_language_samples(spark, seeds):
    rows = [
        (4 * seed + i, generate_prose(4 * seed + i, 60, syllables), lang)
        for seed in seeds
        for i, (lang, syllables) in enumerate(SYLLABLES_BY_LANGUAGE.items())
    ]
    return frame(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        make_language_samples(spark, range(150)),
        max_examples=400,
        families=LANGUAGE_FAMILIES,
    )


def test_distinguishes_similar_languages_within_family(spark, model):
    assert model.families.classes == ("coastal", "far")
    assert [
        len(model.languages[family].planes) for family in model.families.classes
    ] == [3, 0]
    uppercase_docs = make_language_samples(spark, range(200, 250)).withColumn(
        "text", upper("text")
    )
    assert (
        identify_languages(uppercase_docs, model)
        .filter("lang <> lang_pred OR score < 0.5")
        .isEmpty()
    )


def test_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((200, 30)) / 30**0.5
    labels = np.sign(features[:, 0]).astype(int)

    def objective(weights):
        slack = np.maximum(0, 1 - labels * (features @ weights))
        return weights @ weights / 2 + PENALTY * slack @ slack, slack

    reference_weights = np.zeros(30)
    for _ in range(5000):
        reference_weights -= 0.002 * (
            reference_weights
            - 2 * PENALTY * (objective(reference_weights)[1] * labels) @ features
        )
    assert (
        objective(fit_svm(features, labels))[0]
        <= 1.01 * objective(reference_weights)[0]
    )


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    rows = records(
        identify_languages(
            with_conflicting_columns(odd_docs, "score", "lang_pred"), model
        )
    )
    assert len(rows) == odd_docs.count()
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES_BY_LANGUAGE and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


@pytest.mark.parametrize(
    ("known", "expected"), [("false", "und"), ("lang = 'far'", "far")]
)
def test_handles_empty_or_single_language_training_set(spark, known, expected):
    docs = make_language_samples(spark, range(3))
    predictions = identify_languages(docs, fit_languages(docs.filter(known)))
    assert to_multiset(predictions.select("lang_pred")) == {(expected,): 12}


def test_predicts_held_out_documents_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    docs = read_records(larger_sample_dir, "documents")
    predictions = jobs.language_id(spark, larger_sample_dir)
    held_out = {
        row["doc_id"]: row["lang_pred"]
        for row in records(predictions)
        if row["held_out"]
    }
    assert sum(
        held_out.get(doc["doc_id"]) == doc["lang"] for doc in docs
    ) >= 0.98 * len(held_out)

    relabelled = [
        (doc["doc_id"], doc["text"], "xx" if doc["doc_id"] in held_out else doc["lang"])
        for doc in docs
    ]
    write_table(tmp_path, larger_sample_dir, "documents", relabelled)
    assert to_multiset(jobs.language_id(spark, str(tmp_path))) == to_multiset(
        predictions
    )
