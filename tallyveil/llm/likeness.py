"""Near-duplicate similarity settings and the text comparisons that run within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyveil.llm.shingles import Shingles


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if their ``width``-word shingle similarity is >= ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    @property
    def least(self) -> float:
        """The threshold minus a floating-point tolerance, so pairs exactly at it still match."""
        return self.threshold - 1e-9

    def pairwise(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each left text is a near duplicate of the corresponding right text."""
        encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        shingles = Shingles.of(encoded.dictionary, self.width)
        pairs = encoded.indices.to_numpy().reshape(2, -1).T
        return pa.array(
            [shingles.similarity(*pair) >= self.least for pair in pairs], pa.bool_()
        )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return spanning-forest edges between matching clusters in blocks ``low`` and ``high``."""
        shingles = self.shingles(tile)
        blocks = tile["block"].to_numpy()
        clusters = tile["party"].to_numpy().copy()
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        is_candidate = shingles.similarity_limits(left, right) >= self.least
        is_candidate &= (blocks[left, None] != blocks[right]) | (left[:, None] < right)
        edges = []
        for text_idx, mask in zip(left, is_candidate):
            candidates = right[mask]
            while len(
                candidates := candidates[clusters[candidates] != clusters[text_idx]]
            ):
                candidate = candidates[0]
                candidates = candidates[1:]
                if shingles.similarity(text_idx, candidate) >= self.least:
                    edges.append((clusters[text_idx], clusters[candidate]))
                    clusters[clusters == max(edges[-1])] = min(edges[-1])
        sources, sinks = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"source": sources, "sink": sinks})

    def shingles(self, table: pa.Table) -> Shingles:
        return Shingles.of(table["text"].combine_chunks(), self.width)
