"""Tests for quality counts, the CRF (checked against brute force) and filtering decisions."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tallyveil.llm import jobs
from tallyveil.llm.crf import UNKNOWN, LinearChainCRF, forward_backward
from tallyveil.llm.quality import COUNT_COLUMNS, fit_line_model, score_quality
from tallyveil.llm.words import WORD
from tests.llm.corpus import (
    documents,
    generate_prose,
    read_records,
    records,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def compute_reference_counts(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    starts = [i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
    repeated = {start + offset for start in starts for offset in range(3)}
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def score_all_labellings(crf, features):
    emissions = features @ crf.weights
    return {
        labels: emissions @ labels
        + sum(crf.transitions[transition] for transition in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


@pytest.fixture(scope="module")
def model(spark, larger_sample_dir):
    return fit_line_model(jobs.read_table(spark, larger_sample_dir, "documents"))


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCRF(rng.standard_normal(3), rng.standard_normal((2, 2)) * 2)
    sequences = [rng.standard_normal((length, 3)) for length in (5, 1, 7)]
    scores = [score_all_labellings(crf, features) for features in sequences]
    is_start = np.isin(np.arange(13), [0, 5, 6])
    best_labels = [label for score in scores for label in max(score, key=score.get)]
    assert crf.decode(np.concatenate(sequences), is_start).tolist() == best_labels

    labellings = np.array(list(scores[0]))
    path_weights = np.exp(list(scores[0].values()))
    potentials = np.stack([np.ones(5), np.exp(sequences[0] @ crf.weights)])
    steps = list(np.arange(1, 5)[:, None])
    marginals, transition_counts = forward_backward(
        potentials, np.exp(crf.transitions), steps
    )
    assert marginals == pytest.approx(
        np.average(labellings, axis=0, weights=path_weights)
    )
    num_0_to_1 = (np.diff(labellings) == 1).sum(axis=1)
    assert (transition_counts[0, 1], transition_counts.sum()) == pytest.approx(
        (np.average(num_0_to_1, weights=path_weights), 4)
    )


def test_crf_labels_items_with_zero_features_from_their_neighbours():
    features = np.array([1.0, 1, 0, 1, 1, -1, -1, 0, -1, -1] * 20)[:, None]
    labels = np.select([features[:, 0] > 0, features[:, 0] < 0], [1, 0], UNKNOWN)
    crf = LinearChainCRF.fit(features, labels, np.full(20, 10))
    assert (
        crf.decode(features[:10], np.arange(10) == 0).tolist()
        == [True] * 5 + [False] * 5
    )


def test_counts_match_reference_for_sample_and_edge_case_rows(
    spark, sample_dir, odd_docs, model
):
    docs = jobs.read_table(spark, sample_dir, "documents").union(odd_docs)
    scored_df = score_quality(with_conflicting_columns(docs, "kept", "n_words"), model)
    rows = records(scored_df)
    assert len(rows) == docs.count()
    for row in rows:
        num_words, *_, num_repeated = counts = compute_reference_counts(
            row["text"] or ""
        )
        assert [row[name] for name in COUNT_COLUMNS] == counts
        assert row["base_failed"] == (
            num_words < 50 or 100 * num_repeated > 50 * num_words
        )
        assert row["kept"] == (not row["base_failed"] and row["content_share"] >= 0.5)
    assert (
        get_physical_plan(score_quality(odd_docs, model)).count("ArrowEvalPython") == 1
    )


def test_documents_are_filtered_by_content_share(spark, model):
    menus = [
        " | ".join(generate_prose(n, 30).replace(".", "").split())
        for n in range(10, 14)
    ]
    texts = [
        f"{menus[0]}\n\n{generate_prose(1, 108)}\n{menus[1]}",
        "\n".join([*menus, generate_prose(2, 36)]),
    ]
    scored_df = score_quality(documents(spark, texts), model)
    mostly_prose, mostly_menu = records(scored_df.sort("doc_id"))
    assert (mostly_prose["boilerplate_lines"], mostly_prose["kept"]) == ([0, 5], True)
    assert (mostly_menu["boilerplate_lines"], mostly_menu["kept"]) == (
        [0, 1, 2, 3],
        False,
    )
    assert not mostly_menu["base_failed"]

    untrained_model = fit_line_model(documents(spark, [None, " "]))
    assert (
        score_quality(documents(spark, texts), untrained_model)
        .filter("NOT kept")
        .isEmpty()
    )


def test_predictions_agree_with_unseen_labels(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_records(larger_sample_dir, "labels")
    }
    rows = records(
        jobs.line_quality(spark, larger_sample_dir).filter("NOT base_failed")
    )
    confusion_matrix = Counter((labels.get(row["doc_id"]), row["kept"]) for row in rows)
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_short_adjacent_lines_do_not_override_paragraph_label(spark, model):
    short_line, noise = generate_prose(1, 7), generate_prose(2, 90).replace(
        "\n", " "
    ).replace(" ", "### ")
    paragraph = generate_prose(3, 90).replace("\n", " ")
    texts = [
        f"{short_line}\n{paragraph}\n{short_line}",
        f"{generate_prose(4, 9)}\n{noise}\n{generate_prose(5, 9)}",
    ]
    scored_df = score_quality(documents(spark, texts), model).sort("doc_id")
    assert [row["kept"] for row in records(scored_df)] == [True, False]
