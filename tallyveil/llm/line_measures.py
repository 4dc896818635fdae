"""Exact counts and derived features for each line that contains at least one word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyveil.llm.words import Words, factorize, segment_sums, utf8_bytes

SYMBOLS = b"#*$%&|<>"
SENTENCE_END = r"""[.!?:。！？]["'”’»)]*\s*$"""
# Legal notice and site navigation phrases, matched only in lines of up to NOTICE_WORDS words.
NOTICE = (
    r"all rights reserved|click here|cookies?\b|copyright|©|licen[sc]ed?\b|log ?in\b|"
    r"privacy policy|read more|sign (in|up)\b|subscribe|terms of (service|use)"
)
NOTICE_WORDS = 20

FEATURES = (
    "constant",
    "length",
    "sentence_end",
    "symbols",
    "letterless",
    "capitals",
    "repeats",
    "duplicate",
    "notice",
    "outermost",
)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class LineMetrics:
    """Per-line metrics as parallel arrays. ``owners`` is the index of each line's source text."""

    texts: pa.Array
    owners: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    letterless_words: np.ndarray
    capital_words: np.ndarray
    repeat_words: np.ndarray
    duplicate: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineMetrics:
        split = pc.split_pattern(texts, "\n")
        lines = split.flatten()
        text_idx = pc.list_parent_indices(split).to_numpy()
        words = Words.of(lines)
        nonblank = np.flatnonzero(words.counts)

        def sum_per_line(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
            return words.total(np.asarray(vocab_values, float)[words.ids])[nonblank]

        data, offsets = utf8_bytes(words.distinct)
        line_keys = text_idx * len(lines) + lines.dictionary_encode().indices.to_numpy()
        is_duplicate = np.ones(len(lines), bool)
        is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
        return cls(
            texts=lines.take(nonblank),
            owners=text_idx[nonblank],
            numbers=nonblank - split.offsets.to_numpy()[text_idx[nonblank]],
            words=words.counts[nonblank],
            word_chars=sum_per_line(pc.utf8_length(words.distinct)),
            symbols=sum_per_line(segment_sums(_IS_SYMBOL[data], offsets)),
            letterless_words=sum_per_line(~_has_letter(words.distinct)),
            capital_words=sum_per_line(pc.utf8_is_upper(words.distinct)),
            repeat_words=words.total(
                _in_repeated_trigram(words, text_idx[words.owners])
            )[nonblank],
            duplicate=is_duplicate[nonblank],
        )

    @property
    def first(self) -> np.ndarray:
        """Whether each line is the first of its text."""
        return np.diff(self.owners, prepend=-1) != 0

    def features(self) -> dict[str, np.ndarray]:
        """Compute the ``FEATURES`` for each line, all in the range [0, 1]."""
        suffixes = pc.utf8_slice_codeunits(self.texts, -8)
        short_lines = pc.if_else(self.words <= NOTICE_WORDS, self.texts, "")
        values = {
            "constant": np.ones(len(self.words)),
            "length": self.words / (self.words + 8),
            "sentence_end": pc.match_substring_regex(suffixes, SENTENCE_END),
            "symbols": np.minimum(1, 2 * self.symbols / self.words),
            "letterless": self.letterless_words / self.words,
            "capitals": self.capital_words / self.words,
            "repeats": self.repeat_words / self.words,
            "duplicate": self.duplicate,
            "notice": pc.match_substring_regex(short_lines, NOTICE, ignore_case=True),
            "outermost": self.first | np.roll(self.first, -1),
        }
        return {name: np.asarray(values[name], float) for name in FEATURES}


def _has_letter(words: pa.Array) -> np.ndarray:
    mask = np.array(pc.utf8_is_alpha(words))
    non_alpha_idx = np.flatnonzero(~mask)
    mask[non_alpha_idx] = np.asarray(
        pc.match_substring_regex(words.take(non_alpha_idx), r"\p{L}")
    )
    return mask


def _in_repeated_trigram(words: Words, text_idx: np.ndarray) -> np.ndarray:
    """Flag words in a trigram that repeats within the same text. Trigrams may span lines."""
    ids, vocab_size = words.ids, len(words.distinct)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    # Factorize the leading bigram first so the trigram key fits in 64 bits without collisions.
    bigrams = factorize(
        (text_idx[starts] * vocab_size + ids[starts]) * vocab_size + ids[starts + 1]
    )
    trigrams = factorize(bigrams * vocab_size + ids[starts + 2])
    repeated = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(ids), bool)
    mask[repeated] = mask[repeated + 1] = mask[repeated + 2] = True
    return mask
