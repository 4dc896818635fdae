"""Document quality scoring based on the fraction of text that is content.

A conditional random field (CRF) labels each line as content or boilerplate from its own features
and its neighbours' labels. A short line is content between paragraphs, but boilerplate in a menu.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, xxhash64

from tallyveil.llm.crf import UNKNOWN, LinearChainCRF
from tallyveil.llm.fitting import sample_rows
from tallyveil.llm.line_measures import FEATURES, LineMetrics
from tallyveil.llm.tasks import to_list_array, map_texts, lists_to_matrix
from tallyveil.llm.words import positions_within_groups

BOILERPLATE, CONTENT = 0, 1
# Maximum number of consecutive lines in a training sequence.
RUN_LINES = 32

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "content_share double",
        "boilerplate_lines array<int>",
    ]
)


def fit_line_model(
    docs: DataFrame, max_documents: int = 2000, max_sequences: int = 4000
) -> LinearChainCRF:
    """Train a line classifier on up to ``max_documents`` rows of ``docs`` (doc_id, text).

    No annotated data is needed: ``seed_labels`` labels the high-confidence lines, from which the
    CRF learns its feature and transition weights. Features for at most ``max_sequences`` line
    sequences are collected to the driver. A model trained on no lines labels every line as content.
    """
    sample = sample_rows(docs.select("doc_id", "text"), "doc_id", max_documents)
    sequences_col = map_texts(
        docs.sparkSession, _feature_runs, "array<array<double>>", "text"
    )
    sequences = (
        sample.select("doc_id", posexplode(sequences_col).alias("number", "run"))
        .orderBy(xxhash64("doc_id", "number"), "run")
        .limit(max_sequences)
        .toArrow()["run"]
    )
    feature_matrix = lists_to_matrix(sequences, len(FEATURES))
    lengths = pc.list_value_length(sequences).to_numpy() // len(FEATURES)
    features = dict(zip(FEATURES, feature_matrix.T))
    return LinearChainCRF.fit(
        _length_weighted_features(features), seed_labels(features), lengths
    )


def seed_labels(features: dict[str, np.ndarray]) -> np.ndarray:
    """Heuristically label clear content and boilerplate lines, leaving the rest ``UNKNOWN``."""
    noise = np.max(
        [
            features["symbols"],
            features["letterless"],
            features["capitals"],
            features["repeats"],
        ],
        axis=0,
    )
    is_boilerplate = (noise >= 0.6) & (features["length"] >= 0.25) | (
        features["duplicate"] + features["notice"] > 0
    )
    is_content = (noise <= 0.25) & (
        features["length"] >= np.where(features["sentence_end"], 0.5, 0.75)
    )
    return np.select([is_boilerplate, is_content], [BOILERPLATE, CONTENT], UNKNOWN)


def score_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Compute quality metrics on each full ``text``, label its lines and flag documents to keep.

    Adds these columns, replacing any input columns with the same names:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text;
    - ``boilerplate_lines``: zero-based indices of the lines labelled as boilerplate;
    - ``content_share``: the fraction of ``word_chars`` in content lines;
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` repeated;
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    Null or blank texts get zero counts and a zero content share, and are not kept. Label ties
    resolve to content. Only ``text`` is read, so duplicate rows get identical results. No shuffle
    is required.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        lines = LineMetrics.of(texts)
        is_content = model.decode(
            _length_weighted_features(lines.features()), lines.first
        )

        def sum_by_doc(per_line: np.ndarray) -> np.ndarray:
            return np.bincount(lines.owners, per_line, len(texts)).astype(np.int64)

        counts = (
            lines.words,
            lines.word_chars,
            lines.symbols,
            lines.duplicate,
            lines.repeat_words,
        )
        content_share = sum_by_doc(lines.word_chars * is_content) / np.maximum(
            sum_by_doc(lines.word_chars), 1
        )
        boilerplate = to_list_array(
            lines.numbers[~is_content].astype(np.int32), sum_by_doc(~is_content)
        )
        return pa.StructArray.from_arrays(
            [*map(sum_by_doc, counts), content_share, boilerplate], metric_names
        )

    metric_names = [*COUNT_COLUMNS, "content_share", "boilerplate_lines"]
    metrics = map_texts(docs.sparkSession, compute_metrics, _METRICS_SCHEMA, "text")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        docs.withColumns({name: metrics[name] for name in metric_names})
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
        )
    )


def _length_weighted_features(features: dict[str, np.ndarray]) -> np.ndarray:
    """Scale each line's features by a weight that grows with the log of its word count.

    A paragraph's own features are stronger evidence for its label than the short lines around it.
    """
    return (
        np.column_stack(list(features.values()))
        * (1 - np.log1p(-features["length"]))[:, None]
    )


def _feature_runs(texts: pa.Array) -> pa.Array:
    """Split each text into training sequences, each a flattened array of its lines' features."""
    lines = LineMetrics.of(texts)
    features = np.column_stack(list(lines.features().values()))
    starts = np.flatnonzero(
        positions_within_groups(np.bincount(lines.owners)) % RUN_LINES == 0
    )
    sequences = to_list_array(
        features.ravel(), np.diff(starts, append=len(features)) * len(FEATURES)
    )
    return to_list_array(
        sequences, np.bincount(lines.owners[starts], minlength=len(texts))
    )
