"""Hierarchical language identification: predict the family, then the language within it.

Related languages share most of their character n-grams. A binary classifier can focus its weights
on the differences, so each pair gets its own linear support vector machine (SVM), and a text is
scored only by the language classifiers of its predicted family.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyveil.llm.fitting import sample_rows, sigmoid
from tallyveil.llm.tasks import map_texts, lists_to_matrix, matrix_to_lists
from tallyveil.llm.words import utf8_bytes

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused, by family.
RELATED_LANGUAGES = {
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}
FAMILIES = {
    code: family for family, codes in RELATED_LANGUAGES.items() for code in codes
}

FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
PENALTY = 10.0
MAX_EPOCHS = 30
TOLERANCE = 0.05

# ASCII letters and non-ASCII bytes map to themselves; all other bytes map to 0, a word separator.
_LETTER_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else 0 for b in range(256)], np.uint32
)


@dataclass(frozen=True)
class OneVersusOne:
    """A one-vs-one classifier with one hyperplane per class pair, in ``combinations`` order."""

    classes: tuple[str, ...]
    planes: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> OneVersusOne:
        classes = tuple(sorted(set(labels)))
        planes = [
            fit_svm(features, 1 * (labels == positive) - 1 * (labels == negative))
            for positive, negative in combinations(classes, 2)
        ]
        return cls(classes, np.reshape(planes, (len(planes), features.shape[1])))

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and a confidence based on its minimum margin.

        Ties are broken by confidence.
        """
        votes = np.zeros((len(features), len(self.classes)))
        min_margins = np.full(votes.shape, np.inf)
        pairs = combinations(range(len(self.classes)), 2)
        for (positive, negative), margin in zip(pairs, self.planes @ features.T):
            for class_idx, class_margin in ((positive, margin), (negative, -margin)):
                votes[:, class_idx] += class_margin > 0
                min_margins[:, class_idx] = np.minimum(
                    min_margins[:, class_idx], class_margin
                )
        confidence = sigmoid(4 * min_margins)
        best = (votes + confidence / 2).argmax(axis=1)
        return (
            np.array(self.classes, object)[best],
            confidence[np.arange(len(votes)), best],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: OneVersusOne
    languages: Mapping[str, OneVersusOne]

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))
        if self.languages and len(valid_idx):
            features = extract_ngram_features(texts.take(valid_idx))
            families, family_scores = self.families.decide(features)
            for family, classifier in self.languages.items():
                mask = families == family
                labels[valid_idx[mask]], language_scores = classifier.decide(
                    features[mask]
                )
                scores[valid_idx[mask]] = family_scores[mask] * language_scores
        columns = [pa.array(labels, pa.string()), scores.round(6)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_languages(
    docs: DataFrame, max_examples: int = 4000, families: Mapping[str, str] = FAMILIES
) -> LanguageModel:
    """Fit a model on the full text of up to ``max_examples`` rows of ``docs`` (doc_id, text, lang).

    The sample is balanced across languages to avoid class imbalance. Each collected example uses
    16 kB on the driver. A language missing from ``families`` is treated as its own family. Rows
    with a null language or no letters are ignored.
    """
    labelled = docs.select("doc_id", "lang", "text").filter("lang IS NOT NULL")
    ngrams = map_texts(
        docs.sparkSession,
        lambda texts: matrix_to_lists(extract_ngram_features(texts)),
        "array<float>",
        "text",
    )
    sample = sample_rows(labelled, "doc_id", max_examples, classes="lang")
    table = (
        sample.select("doc_id", "lang", ngrams.alias("profile"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = lists_to_matrix(table["profile"], FEATURES)
    has_features = features.any(axis=1)
    features, languages = features[has_features], table["lang"].to_numpy()[has_features]
    family_labels = np.array(
        [families.get(language, language) for language in languages], object
    )
    masks = {name: family_labels == name for name in set(family_labels)}
    return LanguageModel(
        OneVersusOne.fit(features, family_labels),
        {
            name: OneVersusOne.fit(features[mask], languages[mask])
            for name, mask in masks.items()
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), computed from the untruncated ``text``.

    Existing columns with those names are overwritten. Only ``text`` is read, so duplicate rows get
    the same prediction. The result is ``und`` with score 0 if the text is null or has no letters,
    or if the model had no training examples. Exact ties are broken alphabetically. No shuffle is
    required.
    """
    result = map_texts(
        docs.sparkSession, model.predict, "lang_pred string, score double", "text"
    )
    return docs.withColumns(
        {"lang_pred": result["lang_pred"], "score": result["score"]}
    )


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return unit vectors of square-root frequencies of hashed, within-word byte 2- to 4-grams."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", "  "
    )
    data, offsets = utf8_bytes(padded)
    letters = _LETTER_BYTES[data]
    rows = np.repeat(np.arange(len(texts)) * FEATURES, np.diff(offsets))
    bigrams = letters[:-1] << 8 | letters[1:]
    is_letter = letters[1:] > 0
    # An n-gram may start or end with a separator. Any that span one go to bin 0, which is cleared.
    trigrams = (bigrams[:-1] << 8 | letters[2:]) * is_letter[:-1]
    fourgrams = (bigrams[:-2] << 16 | bigrams[2:]) * (is_letter[:-2] & is_letter[1:-1])
    counts = np.zeros((len(texts), FEATURES), np.float32)
    for ngrams in (bigrams, trigrams, fourgrams):
        bins = ngrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS)
        counts += np.bincount(rows[: len(ngrams)] + bins, None, counts.size).reshape(
            counts.shape
        )
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit soft-margin linear SVM weights for labels 1 and -1. Rows labelled 0 are ignored.

    Uses dual coordinate descent on the squared hinge loss (Hsieh et al., 2008).
    """
    weights = np.zeros(features.shape[1], features.dtype)
    alphas = np.zeros(len(labels))
    diagonal = 1 / (2 * PENALTY)
    curvatures = np.einsum("ij,ij->i", features, features) + diagonal
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_delta = 0.0
        for row in rng.permutation(np.flatnonzero(labels)):
            gradient = (
                labels[row] * (features[row] @ weights) - 1 + diagonal * alphas[row]
            )
            delta = max(-alphas[row], -gradient / curvatures[row])
            if delta:
                alphas[row] += delta
                weights += float(delta * labels[row]) * features[row]
                max_delta = max(max_delta, abs(delta))
        if max_delta < TOLERANCE:
            break
    return weights.astype(float)
