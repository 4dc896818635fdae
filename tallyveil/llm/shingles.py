"""Weighted word shingles, with probability Jaccard similarity and ProbMinHash signatures.

The probability Jaccard similarity (Moulton and Jiang, 2018) of weights x and y is the sum, over the
shared elements i, of 1 / sum_j max(x_j / x_i, y_j / y_i). If no shingle repeats, it equals the
standard Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyveil.llm.words import Words, factorize, hash_texts, splitmix64

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes and their counts for a batch of texts, sorted by text and hash."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of ``width`` lowercase words. Shorter or blank texts yield one shingle."""
        words = Words.of(texts)
        padded_lengths = np.maximum(words.counts, width)
        ends = np.cumsum(padded_lengths)
        padding = padded_lengths - words.counts
        word_hashes = np.zeros(padded_lengths.sum() + width - 1, np.uint64)
        positions = (
            np.arange(len(words.ids)) + (np.cumsum(padding) - padding)[words.owners]
        )
        word_hashes[positions] = hash_texts(pc.utf8_lower(words.distinct))[words.ids]

        hashes = word_hashes[: padded_lengths.sum()].copy()
        is_complete = np.ones(padded_lengths.sum(), bool)
        for offset in range(1, width):
            hashes *= _MULTIPLIER
            hashes += word_hashes[offset : offset + len(hashes)]
            is_complete[ends - offset] = False
        hashes = hashes[is_complete]
        bounds = np.append(0, np.cumsum(padded_lengths - width + 1))
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[start:stop].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[bounds] = True
        run_offsets = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, bounds),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    @cached_property
    def shares(self) -> np.ndarray:
        """Shingle weights, normalised to sum to 1 within each text."""
        return self.weights / np.bincount(self.owners, self.weights)[self.owners]

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute a ProbMinHash signature (Ertl, 2020) for each text.

        The chance that two texts match in a register equals their probability Jaccard similarity.

        Each shingle seeds a Poisson process, with its weight as the rate, whose arrivals are
        assigned to random registers. Each register stores the shingle with the earliest arrival.
        All processes advance together, and each stops once its time passes the earliest arrival in
        every register of its text.
        """
        min_times = np.full(len(self) * n_registers, np.inf)
        signatures = np.zeros(len(min_times), np.uint64)
        hashes = self.hashes
        rates = self.weights
        text_ids = self.owners
        times, n_arrivals = np.zeros(len(hashes)), 0
        while len(hashes):
            # Short texts have few processes and need many arrivals, so draw more each iteration.
            arrival_ids = np.arange(
                n_arrivals, n_arrivals + 1 + n_arrivals // 2, dtype=np.uint64
            )
            bits = splitmix64(hashes + _MULTIPLIER * arrival_ids[:, None]).view(
                np.int64
            )
            intervals = np.log(((bits & (1 << 44) - 1) + 0.5) / (1 << 44)) / -rates
            arrivals = times + (
                np.cumsum(intervals, axis=0) if len(arrival_ids) > 1 else intervals
            )
            register_ids = (
                text_ids * n_registers + ((bits >> 44 & 0xFFFFF) * n_registers >> 20)
            ).ravel()
            np.minimum.at(min_times, register_ids, arrivals.ravel())
            min_indices = np.flatnonzero(min_times[register_ids] == arrivals.ravel())
            signatures[register_ids[min_indices]] = hashes[min_indices % len(hashes)]

            stop_times = min_times.reshape(-1, n_registers).max(axis=1)
            active = np.flatnonzero(arrivals[-1] < stop_times[text_ids])
            hashes = hashes[active]
            rates = rates[active]
            text_ids = text_ids[active]
            times = arrivals[-1][active]
            n_arrivals = n_arrivals + len(arrival_ids)
        return signatures.reshape(-1, n_registers)

    def band_keys(self, bands: int, band_rows: int) -> np.ndarray:
        """Return one LSH key per text and band by hashing the band's ``band_rows`` registers."""
        keys = np.tile(splitmix64(np.arange(bands, dtype=np.uint64)), (len(self), 1))
        for registers in np.split(
            self.signatures(bands * band_rows), band_rows, axis=1
        ):
            keys = splitmix64(keys ^ registers)
        return keys.view(np.int64)

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at the given indices."""
        left_slice, right_slice = (
            slice(*self.bounds[text_id : text_id + 2]) for text_id in (left, right)
        )
        positions = np.searchsorted(self.hashes[right_slice], self.hashes[left_slice])
        is_shared = (
            self.hashes[right_slice].take(positions, mode="clip")
            == self.hashes[left_slice]
        )
        x = self.shares[left_slice][is_shared]
        y = self.shares[right_slice][positions[is_shared]]
        # Sorted by y / x, the max term comes from x for earlier shingles and from y for later ones.
        order = np.argsort(y / x, kind="stable")
        x, y = x[order], y[order]
        return float(
            (1 / ((1 - x.sum() + np.cumsum(x)) / x + (1 - np.cumsum(y)) / y)).sum()
        )

    def similarity_limits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on the similarity of every pair of left and right texts.

        Two matrix products give the fraction of each text's weight that falls on shared shingles.
        """
        codes = factorize(self.hashes)
        shared = np.flatnonzero(np.bincount(codes)[codes] > 1)
        chunks, columns = np.divmod(factorize(codes[shared]), _COLUMN_BATCH_SIZE)
        a, b = np.zeros((2, len(left), len(right)))
        for chunk in range(chunks.max(initial=-1) + 1):
            entries = shared[chunks == chunk]
            chunk_columns = columns[chunks == chunk]
            weight_matrix = np.zeros((len(self), chunk_columns.max() + 1))
            weight_matrix[self.owners[entries], chunk_columns] = self.shares[entries]
            a += weight_matrix[left] @ np.ceil(weight_matrix[right]).T
            b += np.ceil(weight_matrix[left]) @ weight_matrix[right].T
        return similarity_upper_bound(a, b)


def similarity_upper_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the maximum similarity of texts with weight fractions a and b on shared shingles.

    The bound is 1 / (1/a + 1/b - 1), and is tight when no shingle repeats.
    """
    return a * b / np.maximum(a + b - a * b, 1e-300)
