"""Adaptive dimension sampling (ADSampling; Gao and Long, 2023) over one block of vectors.

After a random rotation, any d of D dimensions account for about d/D of a squared distance. After
each column block, a hypothesis test on the partial distance checks whether a candidate may be
within the query's radius. Rejected candidates are pruned without reading their remaining columns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyveil.llm.words import positions_within_groups

# Number of queries and candidates compared at once. Search radii shrink between candidate batches.
QUERY_BLOCK_SIZE = 64
CANDIDATE_BLOCK_SIZE = 512


@dataclass(frozen=True)
class DimensionScan:
    """Nearest-neighbour scan with pruning. A higher ``caution`` prunes later, improving recall."""

    rotation: np.ndarray
    block_columns: int = 16
    caution: float = 2.1

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors and split them into contiguous column blocks."""
        split_indices = range(
            self.block_columns, len(self.rotation), self.block_columns
        )
        return [
            vectors @ columns
            for columns in np.split(self.rotation, split_indices, axis=1)
        ]

    def survivors(
        self, queries: list[np.ndarray], candidates: list[np.ndarray], radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs that are not pruned by any column block."""
        norms = _squared_norms(queries[0])[:, None] + _squared_norms(candidates[0])
        partial_dist = norms - 2 * queries[0] @ candidates[0].T
        # Add a tolerance so rounding cannot prune a candidate exactly on the radius, even at 0.
        thresholds = radii**2 * (1 + 1e-9) + 1e-12 * sum(map(_squared_norms, queries))
        dims_scanned = queries[0].shape[1]
        query_idx, candidate_idx = np.nonzero(
            partial_dist <= thresholds[:, None] * self._allowance(dims_scanned)
        )
        partial_dist = partial_dist[query_idx, candidate_idx]
        for query_block, candidate_block in zip(queries[1:], candidates[1:]):
            partial_dist += _squared_norms(
                query_block.take(query_idx, axis=0)
                - candidate_block.take(candidate_idx, axis=0)
            )
            dims_scanned += query_block.shape[1]
            unpruned = np.flatnonzero(
                partial_dist <= thresholds[query_idx] * self._allowance(dims_scanned)
            )
            query_idx = query_idx[unpruned]
            candidate_idx = candidate_idx[unpruned]
            partial_dist = partial_dist[unpruned]
        return query_idx, candidate_idx

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        radii: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Return (query id, id, distance) for each query's top ``k`` neighbours within its radius.

        Self-matches are excluded. Distances use the unrotated vectors; ties go to the smaller id.
        """
        blocks, results = self.column_blocks(vectors), []
        for query_start in range(0, len(queries), QUERY_BLOCK_SIZE):
            rows = slice(query_start, query_start + QUERY_BLOCK_SIZE)
            batch_ids = query_ids[rows]
            batch_queries = queries[rows]
            batch_radii = radii[rows].copy()
            query_blocks = self.column_blocks(batch_queries)
            top_k = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            for start in range(0, len(vectors), CANDIDATE_BLOCK_SIZE):
                candidate_blocks = [
                    block[start : start + CANDIDATE_BLOCK_SIZE] for block in blocks
                ]
                query_idx, candidate_idx = self.survivors(
                    query_blocks, candidate_blocks, batch_radii
                )
                not_self = batch_ids[query_idx] != ids[start + candidate_idx]
                query_idx = query_idx[not_self]
                candidate_idx = start + candidate_idx[not_self]
                distances = np.sqrt(
                    np.square(batch_queries[query_idx] - vectors[candidate_idx]).sum(
                        axis=1
                    )
                )
                top_k = _merge_top_k(
                    top_k, (query_idx, ids[candidate_idx], distances), k, batch_radii
                )
            results.append((batch_ids[top_k[0]], *top_k[1:]))
        return tuple(map(np.concatenate, zip(*results)))

    def _allowance(self, num_dims: int) -> float:
        """Return the pruning threshold at ``num_dims``, as a fraction of the squared radius."""
        return min(
            1.0, num_dims / len(self.rotation) * (1 + self.caution / num_dims**0.5) ** 2
        )


def _merge_top_k(top_k: tuple, candidates: tuple, k: int, radii: np.ndarray) -> tuple:
    """Merge (query, id, distance) results and shrink ``radii`` in place to each k-th distance."""
    query_idx, ids, distances = map(np.concatenate, zip(top_k, candidates))
    order = np.lexsort((ids, distances, query_idx))
    rank = positions_within_groups(np.bincount(query_idx))
    kth_idx = order[rank == k - 1]
    top_k_idx = order[rank < k]
    radii[query_idx[kth_idx]] = np.minimum(
        radii[query_idx[kth_idx]], distances[kth_idx]
    )
    return query_idx[top_k_idx], ids[top_k_idx], distances[top_k_idx]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
