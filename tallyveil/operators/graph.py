"""Reachability over edge tables with columns ``source`` and ``sink``.

Each operator repeats joins and aggregates until nothing is left to find; there is no depth limit.
Every step is written to the shared folder, so a lost executor costs at most that step.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct

from tallyveil.operators.frames import union_all
from tallyveil.operators.joins import skew_join
from tallyveil.storage.scratch import materialize

# A search writes its state after this many hops.
HOPS_PER_STEP = 4
STEPS_BEFORE_SHORTCUTS = 4


def transitive_closure(edges: DataFrame) -> DataFrame:
    """(source, sink, hops) for each pair of different nodes with a path, and its least length."""

    def shortest(paths: DataFrame) -> DataFrame:
        return paths.groupBy("source", "sink").agg(F.min("hops").alias("hops"))

    return _find_paths_by_doubling(edges.select("source", "sink"), shortest)


def temporal_transitive_closure(edges: DataFrame) -> DataFrame:
    """(source, sink, valid_from, valid_to): periods in which all edges of some path held at once.

    Edges carry ``valid_from`` and an exclusive ``valid_to``, null while they last. A pair's
    periods may overlap, but of those that end together only the longest is kept.
    """

    def longest(paths: DataFrame) -> DataFrame:
        best = F.min(struct("valid_from", "hops")).alias("best")
        grouped = paths.groupBy("source", "sink", "valid_to").agg(best)
        return grouped.select("source", "sink", "valid_to", "best.*")

    paths = _find_paths_by_doubling(
        edges.select("source", "sink", "valid_from", "valid_to"),
        lambda paths: longest(
            paths.filter("valid_to IS NULL OR valid_from < valid_to")
        ),
        "greatest(valid_from, tail.valid_from) AS valid_from",
        "least(valid_to, tail.valid_to) AS valid_to",
    )
    return paths.select("source", "sink", "valid_from", "valid_to")


def _find_paths_by_doubling(
    edges: DataFrame, keep_best: Callable[[DataFrame], DataFrame], *joined_columns: str
) -> DataFrame:
    """All best paths, in a number of steps that is logarithmic in the longest.

    Once paths of up to ``reach`` hops are known, any longer one begins with a best path of exactly
    ``reach`` hops. Extending only those by a known ``tail`` doubles the reach. ``joined_columns``
    are SQL expressions for any further columns of an extended path.
    """

    def step(paths: DataFrame) -> DataFrame:
        return materialize(keep_best(paths.filter("source <> sink")), "paths")

    paths = step(edges.withColumn("hops", lit(1)))
    reach = 1
    while not (heads := paths.filter(col("hops") == reach)).isEmpty():
        tails = paths.select(col("source").alias("sink"), struct("*").alias("tail"))
        longer = skew_join(heads, tails, "sink").selectExpr(
            "source", "tail.sink AS sink", "hops + tail.hops AS hops", *joined_columns
        )
        paths = step(paths.unionByName(longer))
        reach *= 2
    return paths


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label, hops): the fewest hops from any seed (node, label) with that label.

    The work grows with edges times labels, where a closure would grow with pairs of nodes. If the
    graph proves deep, each node also gets one shortcut from an ever more distant ancestor, so that
    a long chain takes a logarithmic number of steps.
    """
    links = (
        edges.selectExpr("source AS node", "sink", "1L AS length").dropna().distinct()
    )
    moves = links = materialize(links, "links")
    shortcuts = links.groupBy("sink", "length").agg(F.min("node").alias("node"))
    improved = reached = seeds.selectExpr("node", "label", "0L AS hops").distinct()
    for step in count(1):
        reached = materialize(_expand_frontier(reached, improved, moves), "reached")
        # Rows improved in earlier turns have already been passed on along their links.
        improved = reached.filter(col("turn") == HOPS_PER_STEP)
        if improved.isEmpty():
            return reached.selectExpr("node", "label", "int(hops) AS hops")
        if step >= STEPS_BEFORE_SHORTCUTS:
            shortcuts = materialize(
                _double_shortcuts(_double_shortcuts(shortcuts)), "shortcuts"
            )
            moves = links.unionByName(shortcuts)
            improved = reached.filter("turn > 0")


def _expand_frontier(
    reached: DataFrame, frontier: DataFrame, moves: DataFrame
) -> DataFrame:
    """Make several moves from the frontier. ``turn`` is the one that set a row's hops, or 0."""
    # With nulls ruled out here, both uses of each turn are the same plan and share its shuffle.
    moves = moves.filter("sink IS NOT NULL")
    found = [reached.withColumn("turn", lit(0))]
    for turn in range(1, HOPS_PER_STEP + 1):
        frontier = (
            skew_join(frontier, moves, "node")
            .groupBy(col("sink").alias("node"), "label")
            .agg(expr("min(hops + length) AS hops"))
        )
        found.append(frontier.withColumn("turn", lit(turn)))
    best = F.min(struct("hops", "turn")).alias("best")
    return (
        union_all(found)
        .groupBy("node", "label")
        .agg(best)
        .select("node", "label", "best.*")
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Each shortcut preceded by the one that leads to its start.

    On a cycle they would grow for ever, so the longest are let go; the links still find every path.
    """
    before = shortcuts.selectExpr("sink AS node", "node AS start", "length AS lead_in")
    joined = skew_join(shortcuts.filter(col("length") < 2**30), before, "node")
    return joined.selectExpr("start AS node", "sink", "lead_in + length AS length")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each linked node but the roots, a root being its component's least node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step adds edges, and long chains halve each time.
    """
    links = edges.filter("source <> sink").select(
        greatest("source", "sink").alias("node"),
        F.least("source", "sink").alias("root"),
    )
    links = materialize(links.distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Move each link's smaller end down to that end's own least neighbour."""
    least = (
        links.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    moved = skew_join(links, least, "root", "left")
    return moved.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the least of those neighbours."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    joined = skew_join(links, least, "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """True if no node points to two roots, and no root points anywhere itself."""
    ends = links.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = ends.groupBy("node").agg(
        F.sum("points").alias("out"), F.count("*").alias("all")
    )
    return degrees.filter((col("out") > 0) & (col("all") > 1)).isEmpty()
