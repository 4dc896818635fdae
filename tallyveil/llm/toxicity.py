"""A toxicity classifier trained on confirmed toxic documents and unlabelled documents.

Moderation labels only some toxic documents, so the unlabelled set contains toxic ones too.
Non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017) corrects for this using the
class prior, the fraction of documents that are toxic:

    risk = prior * loss(toxic as toxic)
           + max(0, loss(unlabelled as clean) - prior * loss(toxic as clean))

The model is linear over terms: words and their prefixes, which match stems with unseen suffixes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, log

from tallyveil.llm.fitting import minimize_adam, sample_rows, sigmoid
from tallyveil.llm.tasks import (
    to_list_array,
    map_texts,
    iter_slices,
    ship_package,
    text_or_empty,
)
from tallyveil.llm.words import Words
from tallyveil.storage.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7, 9)
# Thresholds for candidate terms: the log-likelihood ratio of over-representation in toxic
# documents, and the estimated fraction of occurrences that are in toxic documents.
MIN_EVIDENCE = 5.0
MIN_PRECISION = 0.3
# Term density is measured per this many words.
DENSITY_WORDS = 100
# L2 regularisation strength, before dividing by the number of confirmed examples.
WEIGHT_DECAY = 0.005
STEPS = 300
LEARNING_RATE = 0.1

_FEATURES_TYPE = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with a bias and two weights per term: presence and density."""

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        text_indices, features, values = _extract_features(texts, self.terms)
        logits = (
            np.bincount(text_indices, self.weights[features] * values, len(texts))
            + self.bias
        )
        return pa.array(sigmoid(logits))


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 4000,
    max_unlabelled: int = 12_000,
    max_terms: int = 1000,
) -> ToxicityModel:
    """Train a model on ``docs`` (doc_id, text), with ``confirmed`` (doc_id) as positive labels.

    ``prior`` is the fraction of all documents that are toxic. Training uses the full text of at
    most ``max_confirmed`` confirmed and ``max_unlabelled`` random documents. Terms are counted in
    Spark; only features of the ``max_terms`` most discriminative ones are collected to the driver.

    Confirmed ids are deduplicated; null and unknown ids are ignored. If there are no confirmed
    documents or no discriminative terms, the model predicts the prior for every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    prior_logit = math.log(prior / (1 - prior))
    docs = docs.select("doc_id", "text")
    ids = sample_rows(confirmed.select("doc_id").distinct(), "doc_id", max_confirmed)
    toxic = (
        docs.join(broadcast(ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    unlabelled = sample_rows(docs, "doc_id", max_unlabelled)
    examples = materialize(
        toxic.withColumn("toxic", lit(True)).unionByName(
            unlabelled.withColumn("toxic", lit(False))
        ),
        "toxicity-examples",
    )
    terms = _select_discriminative_terms(examples, prior, max_terms)
    if not terms:
        return ToxicityModel((), np.zeros(0), prior_logit)

    def build_feature_lists(texts: pa.Array) -> pa.Array:
        text_indices, features, values = _extract_features(texts, terms)
        entries = pa.StructArray.from_arrays([features, values], ["feature", "value"])
        return to_list_array(entries, np.bincount(text_indices, minlength=len(texts)))

    features_col = map_texts(
        docs.sparkSession, build_feature_lists, _FEATURES_TYPE, "text"
    ).alias("found")
    table = examples.select("doc_id", "toxic", features_col).toArrow()
    parameters = _minimise_risk(
        table.sort_by("toxic").sort_by("doc_id"), 2 * len(terms), prior
    )
    return ToxicityModel(terms, parameters[:-1], float(parameters[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if score >= ``threshold``) for each ``text``.

    Existing columns with those names are replaced. Scores use the full text and no other column, so
    duplicate rows score equally. Null or empty text gets the lowest score. No shuffle is needed.
    """
    score = map_texts(docs.sparkSession, model.scores, "double", "text")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _word_term_arrays(words: Words) -> Iterator[pa.Array]:
    """Yield the distinct words with a trailing space, then their stems (null if too short)."""
    normalised = pc.utf8_trim(pc.utf8_lower(words.distinct), punctuation).cast(
        pa.string()
    )
    yield pc.binary_join_element_wise(normalised, "", " ")
    lengths = pc.utf8_length(normalised)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalised, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _term_counts(
    words: Words, codes: np.ndarray, num_terms: int
) -> tuple[np.ndarray, ...]:
    """Return (text, term, count) arrays, given a column of term codes (or -1) per distinct word."""
    has_term = (codes >= 0).any(axis=0)[words.ids]
    term_ids = codes[:, words.ids[has_term]]
    keys, counts = np.unique(
        (words.owners[has_term] * num_terms + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    return keys // num_terms, keys % num_terms, counts


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count term occurrences in the toxic and unlabelled texts of each slice.

    Words are deduplicated within each text, so a stem with many suffixes gets a high count even
    from a few examples, while a word repeated in a single text does not.
    """
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            words = Words.of(batch["text"][rows])
            encoded = pa.concat_arrays(
                list(_word_term_arrays(words))
            ).dictionary_encode()
            codes = (
                encoded.indices.fill_null(-1)
                .to_numpy()
                .reshape(len(STEM_LENGTHS) + 1, -1)
            )
            num_terms = len(encoded.dictionary)
            _, first_idx = np.unique(
                words.owners * num_terms + codes[0, words.ids], return_index=True
            )
            deduplicated = replace(
                words, ids=words.ids[first_idx], owners=words.owners[first_idx]
            )
            text_indices, terms, counts = _term_counts(deduplicated, codes, num_terms)
            is_toxic = np.asarray(batch["toxic"][rows])[text_indices]
            totals = (
                np.bincount(terms, counts * mask, num_terms).astype(int)
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [encoded.dictionary, *totals], ["term", "toxic", "unlabelled"]
            )


def _extract_features(
    texts: pa.Array, terms: tuple[str, ...]
) -> tuple[np.ndarray, ...]:
    """Return sparse features as (text, feature, value) arrays, ordered by text.

    Presence detects a toxic term anywhere in a long text. Density distinguishes deliberate use from
    the incidental occurrences that accumulate in long texts.
    """
    words = Words.of(texts)
    vocab = pa.array(terms, pa.string())
    codes = [
        pc.index_in(column, vocab).fill_null(-1).to_numpy()
        for column in _word_term_arrays(words)
    ]
    text_indices, term_ids, counts = _term_counts(
        words, np.stack(codes), max(1, len(terms))
    )
    density = np.tanh(counts / (1 + words.counts[text_indices] / DENSITY_WORDS))
    features = np.column_stack([2 * term_ids, 2 * term_ids + 1]).astype(np.int32)
    values = np.column_stack([counts / (counts + 1), density]).astype(np.float32)
    return np.repeat(text_indices, 2), features.ravel(), values.ravel()


def _select_discriminative_terms(
    examples: DataFrame, prior: float, max_terms: int
) -> tuple[str, ...]:
    """Return the terms most significantly over-represented in toxic documents."""
    sizes = dict(examples.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ()
    ship_package(examples.sparkSession)
    term_counts = (
        examples.select("toxic", text_or_empty("text").alias("text"))
        .mapInArrow(_count_terms_by_label, "term string, toxic long, unlabelled long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
    )
    pooled_rate = (col("toxic") + col("unlabelled")) / sum(sizes.values())

    def compute_llr(column: str, size: int) -> Column:
        return coalesce(col(column) * log(col(column) / size / pooled_rate), lit(0.0))

    llr = compute_llr("toxic", sizes[True]) + compute_llr("unlabelled", sizes[False])
    min_lift = max(1.0, MIN_PRECISION / prior)
    meets_precision = (
        col("toxic") / sizes[True] >= min_lift * col("unlabelled") / sizes[False]
    )
    candidates = term_counts.filter(meets_precision & (llr >= MIN_EVIDENCE))
    return tuple(
        row.term for row in candidates.orderBy(llr.desc(), "term").take(max_terms)
    )


def _minimise_risk(examples: pa.Table, num_features: int, prior: float) -> np.ndarray:
    """Minimise the non-negative PU risk with sigmoid loss; return the weights, then the bias."""
    is_toxic = examples["toxic"].to_numpy()
    feature_lists = examples["found"].combine_chunks()
    text_indices = pc.list_parent_indices(feature_lists).to_numpy()
    features, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    # Each risk term is a weighted sum of the example scores.
    toxic_coeffs = prior * is_toxic / is_toxic.sum()
    clean_coeffs = ~is_toxic / (~is_toxic).sum() - toxic_coeffs
    decay = WEIGHT_DECAY / is_toxic.sum()

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights, bias = parameters[:-1], parameters[-1]
        scores = sigmoid(
            np.bincount(text_indices, weights[features] * values, len(is_toxic)) + bias
        )
        # A negative clean-class risk indicates overfitting, so clamp it to zero.
        coeffs = clean_coeffs * (clean_coeffs @ scores > 0) - toxic_coeffs
        logit_grad = coeffs * scores * (1 - scores)
        weight_grad = (
            np.bincount(features, logit_grad[text_indices] * values, num_features)
            + decay * weights
        )
        return np.append(weight_grad, logit_grad.sum())

    initial = np.append(np.zeros(num_features), math.log(prior / (1 - prior)))
    return minimize_adam(
        gradient,
        initial,
        STEPS,
        LEARNING_RATE,
        np.append(np.zeros(num_features), -np.inf),
    )
