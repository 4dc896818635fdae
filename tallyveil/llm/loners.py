"""Find texts that cannot have a near duplicate in their candidate group, using linear work.

Two texts can only share shingles that occur more than once in the group, and a shingle's weight in
the other text is at most its maximum weight across the group. This gives an upper bound on their
similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyveil.llm.likeness import SimilarityConfig
from tallyveil.llm.shingles import similarity_upper_bound
from tallyveil.llm.tasks import to_list_array

_SHINGLE_STATS_TYPE = "array<struct<shingle: long, users: long, top: double>>"


def find_isolated_nodes(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (host, node) for isolated nodes in ``candidates`` (host, block, blocks, node, text).

    Each host's candidate group is split into ``blocks`` blocks. Each block hash-partitions its
    shingles across the same number of shards, and each shard returns those found in multiple texts.
    This keeps both the shards and their responses within the size of a block.
    """

    def emit_shingle_stats(block: pa.Table) -> pa.Table:
        shingles = config.shingles(block)
        stats, _ = _aggregate_shingle_stats(
            shingles.hashes.view(np.int64), 1, shingles.shares
        )
        shards, shard_stats = _group_by_receiver(
            stats, stats.field("shingle").to_numpy() % block["blocks"][0].as_py()
        )
        block_key = {
            name: pa.repeat(block[name][0], len(shards)) for name in ("host", "block")
        }
        return pa.table({**block_key, "shard": shards, "uses": shard_stats})

    def select_isolated(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles = config.shingles(block)
        shared_stats = responses["uses"].combine_chunks().flatten()
        indices = pc.index_in(
            shingles.hashes.view(np.int64), shared_stats.field("shingle")
        )
        max_weights = shared_stats.field("top").take(indices).fill_null(0).to_numpy()
        shared_weight = np.bincount(
            shingles.owners, shingles.shares * (max_weights > 0)
        )
        max_other_weight = np.minimum(1, np.bincount(shingles.owners, max_weights))
        is_isolated = (
            similarity_upper_bound(shared_weight, max_other_weight) < config.least
        )
        return block.select(["host", "node"]).filter(is_isolated)

    blocks = candidates.groupBy("host", "block")
    responses = (
        blocks.applyInArrow(
            emit_shingle_stats,
            f"host long, block long, shard long, uses {_SHINGLE_STATS_TYPE}",
        )
        .groupBy("host", "shard")
        .applyInArrow(
            _merge_shingle_reports, f"host long, block long, uses {_SHINGLE_STATS_TYPE}"
        )
    )
    return blocks.cogroup(responses.groupBy("host", "block")).applyInArrow(
        select_isolated, "host long, node long"
    )


def _merge_shingle_reports(reports: pa.Table) -> pa.Table:
    partials = reports["uses"].combine_chunks()
    source_blocks = reports["block"].to_numpy()[pc.list_parent_indices(partials)]
    stats, inverse = _aggregate_shingle_stats(
        *(field.to_numpy() for field in partials.flatten().flatten())
    )
    shared = stats.field("users").to_numpy()[inverse] > 1
    blocks, block_stats = _group_by_receiver(
        stats.take(inverse[shared]), source_blocks[shared]
    )
    host = pa.repeat(reports["host"][0], len(blocks))
    return pa.table({"host": host, "block": blocks, "uses": block_stats})


def _aggregate_shingle_stats(
    shingles: np.ndarray, doc_counts: np.ndarray | int, weights: np.ndarray
) -> tuple[pa.StructArray, np.ndarray]:
    """Compute the document frequency (``users``) and maximum weight (``top``) per ``shingle``.

    Also returns the index of each input row in the aggregated result.
    """
    distinct, inverse = np.unique(shingles, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    maxima = np.zeros(len(distinct))
    np.add.at(totals, inverse, doc_counts)
    np.maximum.at(maxima, inverse, weights)
    return (
        pa.StructArray.from_arrays(
            [distinct, totals, maxima], ["shingle", "users", "top"]
        ),
        inverse,
    )


def _group_by_receiver(
    stats: pa.StructArray, receivers: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct receivers and the list of shingle stats for each."""
    distinct, sizes = np.unique(receivers, return_counts=True)
    return distinct, to_list_array(
        stats.take(np.argsort(receivers, kind="stable")), sizes
    )
