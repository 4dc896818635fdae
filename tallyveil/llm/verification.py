"""Verify near-duplicate candidates in shared buckets without enumerating every pair.

1. Compare each text with one leader. This resolves most texts in linear time and collapses a group
   of near-duplicates of any size into one cluster (``party``).
2. Group the buckets that still contain several clusters by their largest cluster (``host``). Only
   pairs with a text outside the host cluster remain to be checked.
3. Prune texts with too much unique content to match any other, also in linear time. Large sets of
   non-host texts are mostly unrelated texts quoting the same passage, or heavily edited copies.
4. Compare the remaining texts by block pair, with each task emitting only a spanning forest.

No step drops an edge that would merge two components, or loads a whole bucket into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    mode,
)

from tallyveil.llm.likeness import SimilarityConfig
from tallyveil.llm.loners import find_isolated_nodes
from tallyveil.llm.tasks import map_texts
from tallyveil.operators.joins import skew_join
from tallyveil.storage.scratch import materialize

# Target number of texts per block, reduced if they would exceed the byte limit.
BLOCK_TEXTS = 128
BLOCK_BYTES = 1 << 20


def verify_candidates(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges (source, sink) with the same connected components as all similar pairs.

    Each candidate has a ``node`` id, a ``text``, its size in ``bytes``, its shared ``buckets``, and
    ``company``, the total size of those buckets.
    """
    leader_matches = _match_to_leaders(candidates, similarity)
    texts = candidates.select("node", "text")
    members = _prune_unmatchable_members(
        _build_bucket_members(candidates, leader_matches), texts, similarity
    )
    block_edges = (
        _tiles(members, texts)
        .groupBy("host", "low", "high")
        .applyInArrow(
            lambda tile: similarity.spanning_links(tile), "source long, sink long"
        )
    )
    return leader_matches.toDF("source", "sink").unionByName(block_edges)


def _match_to_leaders(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (node, leader) for each text that matches the most frequent leader of its buckets.

    A bucket's leader is the text with the largest total bucket size (``company``). Among edited
    copies this is the original, which all are similar to even if they are not to each other.
    """
    members = candidates.select("node", "company", explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        expr("min(struct(-company, node)).node AS leader")
    )
    assigned = (
        skew_join(members, leaders, "bucket")
        .filter("leader <> node")
        .groupBy("node")
        .agg(mode("leader", deterministic=True).alias("leader"))
    )
    texts = candidates.select("node", "text")
    pairs = skew_join(
        assigned.join(texts, "node"), texts.toDF("leader", "leader_text"), "leader"
    )
    is_match = map_texts(
        candidates.sparkSession, similarity.pairwise, "boolean", "text", "leader_text"
    )
    compared = materialize(
        pairs.select("node", "leader", is_match.alias("alike")), "followers"
    )
    return compared.filter("alike").drop("alike")


def _build_bucket_members(
    candidates: DataFrame, leader_matches: DataFrame
) -> DataFrame:
    """Return (host, node, party, load) for texts in buckets that contain several clusters.

    ``load`` is the fraction of a block's capacity that the text uses.
    """
    members = candidates.join(leader_matches, "node", "left").select(
        "node",
        coalesce("leader", "node").alias("party"),
        greatest(col("bytes") / BLOCK_BYTES, lit(1 / BLOCK_TEXTS)).alias("load"),
        explode("buckets").alias("bucket"),
    )
    largest_clusters = (
        members.groupBy("bucket", "party")
        .count()
        .groupBy("bucket")
        .agg(
            expr("min(struct(-count, party)).party AS host"),
            count("*").alias("parties"),
        )
        .filter("parties > 1")
    )
    assigned = skew_join(members, largest_clusters, "bucket").select(
        "host", "node", "party", "load"
    )
    return materialize(assigned.distinct(), "seats")


def _prune_unmatchable_members(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot match any other, in groups whose non-host texts exceed one block."""
    large_groups = materialize(
        _assign_blocks(seats).filter("guest_blocks > 1"), "crowds"
    )
    if large_groups.isEmpty():
        return seats
    blocks = large_groups.selectExpr(
        "host", "block", "guest_blocks + home_blocks AS blocks", "node"
    )
    isolated_nodes = find_isolated_nodes(blocks.join(texts, "node"), similarity)
    return materialize(
        seats.join(isolated_nodes, ["host", "node"], "left_anti"), "seats"
    )


def _assign_blocks(seats: DataFrame) -> DataFrame:
    """Hash each member to a ``block``.

    Per host, non-host blocks (``guest_blocks``) are numbered before host blocks (``home_blocks``).
    """

    def count_blocks(predicate: str) -> Column:
        return ceil(expr(f"sum(if({predicate}, least(load, 1), 0))"))

    block_counts = seats.groupBy("host").agg(
        count_blocks("party <> host").alias("guest_blocks"),
        count_blocks("party = host").alias("home_blocks"),
    )
    return skew_join(seats, block_counts, "host").selectExpr(
        "*",
        "if(party = host, guest_blocks + pmod(xxhash64(node), home_blocks),"
        " pmod(xxhash64(node), guest_blocks)) AS block",
    )


def _tiles(seats: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each text for every block pair (low, high) in which it must be compared.

    Non-host blocks are paired with all blocks. Host blocks are not paired with each other.
    """
    other_blocks = (
        "explode(sequence(0L, guest_blocks + if(party = host, 0, home_blocks) - 1))"
    )
    return (
        _assign_blocks(seats)
        .filter("guest_blocks > 0")
        .join(texts, "node")
        .withColumn("other", expr(other_blocks))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("host", "low", "high", "block", "party", "text")
    )
