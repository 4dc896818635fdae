"""Word tokenization on ASCII whitespace, and text hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(column, lit(WORD)), lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """A batch's words in order, dictionary-encoded so each distinct word is processed once."""

    distinct: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts. Per word, ``ids`` indexes ``distinct`` and ``owners`` indexes ``texts``."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces empty tokens.
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        text_indices = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            encoded.dictionary, ids[non_empty].astype(np.int64), text_indices, counts
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, word_values, len(self.counts))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buf, data = binary.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` between consecutive offsets."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return zero-based positions within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom bijection on uint64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across machines."""
    data, offsets = utf8_bytes(texts)
    indexed_bytes = (positions_within_groups(np.diff(offsets)) << 8 | data).view(
        np.uint64
    )
    return splitmix64(segment_sums(splitmix64(indexed_bytes), offsets))
