"""Re-Pair compression (Larsson and Moffat, 2000) of token ids, with random access."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Storing a rule costs as much as four symbols, so a pair must be replaced more than four times.
MIN_PAIR_COUNT = 5
# Stop after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.03
# Use 16-bit symbols if that leaves room for this many rules, and 32-bit symbols otherwise.
MIN_RULES = 8192


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols. Symbols below ``first_rule`` are terminals (token ids).

    Nonterminal ``first_rule + n`` expands to the pair ``rules[n]``, and ultimately to
    ``lengths[n]`` ids. The lengths allow random access without decoding the preceding symbols.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Compress ``ids`` by repeatedly replacing frequent pairs with new symbols.

        Each pass replaces every pair that is more frequent than the two it overlaps. Sequential
        Re-Pair, which takes the most frequent pair first, would also pick these before their neighbours.
        """
        first_rule = int(ids.max(initial=0)) + 1
        sequence = ids.astype(symbol_type(first_rule))
        rules = np.zeros((0, 2), sequence.dtype)
        sizes = np.ones(first_rule, "<u4")
        while len(sequence) > 1 and (
            max_new_rules := np.iinfo(sequence.dtype).max + 1 - len(sizes)
        ):
            prev_length = len(sequence)
            sequence, new_rules = _replace_pairs(sequence, len(sizes), max_new_rules)
            rules = np.concatenate([rules, new_rules])
            sizes = np.append(sizes, sizes[new_rules].sum(axis=1, dtype=sizes.dtype))
            if len(sequence) > (1 - MIN_GAIN) * prev_length:
                break
        return cls(first_rule, rules, sizes[first_rule:], sequence)

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols that cover that range."""
        first = np.searchsorted(self._starts, start, "right") - 1
        last = np.searchsorted(self._starts, stop)
        offset = self._starts[first]
        ids = np.empty(self._starts[last] - offset, "<u4")
        symbols = self.sequence[first:last]
        positions = self._starts[first:last] - offset
        left_symbols, right_symbols = self.rules.T
        while len(symbols):
            ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.first_rule)
            rule_idx = symbols[nonterminal_idx] - np.int64(self.first_rule)
            left = left_symbols[rule_idx]
            positions = positions[nonterminal_idx]
            symbols = np.concatenate([left, right_symbols[rule_idx]])
            positions = np.concatenate([positions, positions + self._sizes.take(left)])
        return ids[start - offset : stop - offset]

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.append(np.ones(self.first_rule, np.int64), self.lengths)

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.append(0, np.cumsum(self._sizes.take(self.sequence)))


def symbol_type(first_rule: int) -> np.dtype:
    return np.dtype("<u2" if first_rule + MIN_RULES <= 1 << 16 else "<u4")


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, max_new_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass, returning the new sequence and up to ``max_new_rules`` rules."""
    pair_dtype = np.dtype(f"<u{2 * sequence.itemsize}")
    pairs = sequence[1:].astype(pair_dtype) << 8 * sequence.itemsize | sequence[:-1]
    encoded = pa.array(pairs).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    counts = np.bincount(codes).astype(np.uint32)

    # Break ties between overlapping pairs, as in a run of one symbol, in favour of even positions.
    priority = (2 * counts * (counts >= MIN_PAIR_COUNT))[codes]
    priority[::2] += 1
    is_local_max = priority > 1
    is_local_max[1:] &= priority[1:] > priority[:-1]
    is_local_max[:-1] &= priority[:-1] > priority[1:]
    positions = np.flatnonzero(is_local_max)
    candidate_codes = codes[positions]

    candidate_counts = np.bincount(candidate_codes, minlength=len(counts))
    selected = np.flatnonzero(candidate_counts >= MIN_PAIR_COUNT)
    selected = selected[
        np.argsort(-candidate_counts[selected], kind="stable")[:max_new_rules]
    ]
    symbols = np.zeros(len(counts), sequence.dtype)
    symbols[selected] = next_symbol + np.arange(len(selected))
    replacements = symbols[candidate_codes]
    replaced_idx = np.flatnonzero(replacements > 0)
    positions = positions[replaced_idx]

    sequence[positions] = replacements[replaced_idx]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    rules = (
        encoded.dictionary.to_numpy()[selected]
        .astype(pair_dtype)
        .view(sequence.dtype)
        .reshape(-1, 2)
    )
    return sequence.compress(keep_mask), rules
