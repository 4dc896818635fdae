"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's token target, those that minimise the relative
entropy to a common base rate are

    rate = min(max_copies, base * exp(tilt[source] * size))

where the tilts minimise a convex dual. Its gradient is each source's expected tokens minus its
target and its Hessian is diagonal, so one Newton step for all sources is one Spark aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyveil.errors import TallyveilError
from tallyveil.llm.fitting import collect_at_most
from tallyveil.llm.tasks import ship_package
from tallyveil.operators.frames import literal_frame
from tallyveil.storage.scratch import materialize

Source = str | None

# Capped because the mix weights list every source and per-source parameters are broadcast.
MAX_SOURCES = 200_000
MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-4
# Rates are rounded within random groups of about this many documents from the same source.
ROUNDING_GROUP = 256

ADDED_COLUMNS = ("size", "source_size", "target", "rate", "copies")


@dataclass
class _SourceConstraint:
    """A source's token constraint and the interval bracketing the tilt that satisfies it."""

    documents: int
    size: int
    target: float
    base: float
    tilt: float = 0.0
    low: float = 0.0
    high: float = 0.0

    def improve(self, expected: float, curvature: float) -> None:
        """Take a Newton step, falling back to bisection if the rate cap makes it overshoot."""
        if expected > self.target:
            self.high = self.tilt
        else:
            self.low = self.tilt
        next_tilt = (
            self.tilt - (expected - self.target) / curvature if curvature else math.inf
        )
        self.tilt = (
            next_tilt
            if self.low < next_tilt < self.high
            else (self.low + self.high) / 2
        )


def source_names(docs: DataFrame) -> list[Source]:
    """Return the distinct ``source`` values sorted by code point, with null last."""
    rows = collect_at_most(docs.select("source").distinct(), MAX_SOURCES, "sources")
    return sorted((row.source for row in rows), key=lambda name: (name is None, name))


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's limit."""
    targets = dict.fromkeys(limits, 0.0)
    active_sources = [source for source in limits if weights.get(source, 0) > 0]
    active_sources.sort(
        key=lambda source: (limits[source] / weights[source], repr(source))
    )
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in active_sources:
        targets[source] = float(
            min(limits[source], budget * weights[source] / remaining_weight)
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Mapping[Source, float],
    epochs: float = 1.5,
    max_copies: int = 2,
) -> DataFrame:
    """Compute per-row copy counts that split ``epochs`` times the total tokens across sources.

    ``docs`` must have ``doc_id`` and ``source``; ``size`` is a row's token count. Every row is
    returned with ``size``, ``source_size``, its source's ``target``, its sampling ``rate``, and
    ``copies`` (the rate rounded up or down). Existing columns with those names are overwritten. The
    result is independent of partitioning. Note that the tilt introduces a length bias: long
    documents are repeated first when upsampling a source and dropped first when downsampling it.

    Null is treated as a regular source, and sources without a weight are not sampled. Rows with a
    zero or null size get no copies. Duplicate rows and rows with a null id each count as a separate
    document, and documents are never truncated. Raises if there are over ``MAX_SOURCES`` sources.
    """
    if epochs <= 0 or max_copies < 1:
        raise ValueError("epochs and max_copies must be positive")
    tokens = greatest(size.cast("long"), lit(0))
    sized = docs.withColumn("size", tokens).drop(*ADDED_COLUMNS[1:])
    df = sized.select(
        "doc_id", "source", "size", struct("*").dropFields("size").alias("row")
    )
    histogram = materialize(df.groupBy("source", "size").count(), "source-sizes")
    constraints = _init_constraints(histogram, weights, epochs, max_copies)
    _solve_dual(histogram, constraints, max_copies)

    # Include size in the hash to reduce skew when ids are null or identical.
    bucket = pmod(xxhash64("doc_id", "size"), ceil(col("documents") / ROUNDING_GROUP))
    rates = (
        _with_rates(df, constraints, max_copies)
        .withColumn("group", xxhash64("source", isnull("source"), bucket))
        .repartition("group")
        .sortWithinPartitions("group", desc("size"), xxhash64("doc_id"), "doc_id")
        .select("row", "group", *ADDED_COLUMNS[:-1])
    )
    ship_package(docs.sparkSession)
    schema = StructType([*rates.schema, StructField("copies", IntegerType())])
    return rates.mapInArrow(_round_rates, schema).select("row.*", *ADDED_COLUMNS)


def repeat_rows(plan: DataFrame) -> DataFrame:
    """Apply a mix plan by repeating each row ``copies`` times and dropping the plan columns."""
    repeats = explode(array_repeat(lit(0), col("copies")))
    return plan.withColumn("copies", repeats).drop(*ADDED_COLUMNS)


def _init_constraints(
    histogram: DataFrame,
    weights: Mapping[Source, float],
    epochs: float,
    max_copies: int,
) -> dict[Source, _SourceConstraint]:
    totals = histogram.groupBy("source").agg(
        F.sum("count"), expr("sum(size * count) AS size")
    )
    sources = collect_at_most(totals, MAX_SOURCES, "sources")
    limits = {row.source: max_copies * row.size for row in sources}
    targets = allocate_budget(
        epochs * sum(row.size for row in sources), weights, limits
    )
    base = float(min(epochs, max_copies))
    constraints = {}
    for source, n_docs, size in sources:
        target = targets[source]
        if 0 < target < limits[source]:
            low = min(0.0, math.log(target / size / base))
            high = math.log(max_copies / base)
            constraints[source] = _SourceConstraint(
                n_docs, size, target, base, low=low, high=high
            )
        else:
            # A target of zero or the source's limit fixes the rate at 0 or max_copies.
            constraints[source] = _SourceConstraint(
                n_docs, size, target, max_copies * float(target > 0)
            )
    return constraints


def _solve_dual(
    histogram: DataFrame, constraints: dict[Source, _SourceConstraint], max_copies: int
) -> None:
    """Update the tilts in place until each source's expected tokens converge to its target."""
    tokens = col("rate") * col("size") * col("count")
    curvature = when(col("tilted") <= max_copies, tokens * col("size")).otherwise(0.0)
    for _ in range(MAX_NEWTON_STEPS):
        rates = _with_rates(histogram, constraints, max_copies)
        moments = rates.groupBy("source").agg(F.sum(tokens), F.sum(curvature)).collect()
        unconverged = [
            (constraints[source], expected, slope)
            for source, expected, slope in moments
            if not math.isclose(expected, constraints[source].target, rel_tol=TOLERANCE)
        ]
        if not unconverged:
            return
        for constraint, expected, slope in unconverged:
            # Floating-point sums are order-dependent, so round to keep the tilts deterministic.
            constraint.improve(float(f"{expected:.6e}"), float(f"{slope:.3e}"))
    raise TallyveilError(f"the mix did not converge in {MAX_NEWTON_STEPS} steps")


def _with_rates(
    df: DataFrame, constraints: dict[Source, _SourceConstraint], max_copies: int
) -> DataFrame:
    parameters = literal_frame(
        df.sparkSession,
        [
            (name, c.documents, c.size, c.target, c.base, c.tilt)
            for name, c in constraints.items()
        ],
        "name string, documents long, source_size long, target double, base double, tilt double",
    )
    return (
        df.join(broadcast(parameters), col("source").eqNullSafe(col("name")))
        .withColumn("tilted", expr("if(size > 0, base * exp(tilt * size), 0)"))
        .withColumn("rate", least("tilted", lit(float(max_copies))))
    )


def _round_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round rates to copy counts, carrying the token rounding error forward within each group.

    Documents are processed longest first, so progressively shorter ones correct the error and each
    group ends within one short document of its expected token count.
    """
    current_group, residual = None, 0.0
    for batch in batches:
        copies = []
        for group, size, rate in zip(
            *(batch[c].to_pylist() for c in ("group", "size", "rate"))
        ):
            if group != current_group:
                current_group, residual = group, 0.0
            base_copies = math.floor(rate)
            residual += (rate - base_copies) * size
            round_up = rate > base_copies and 2 * residual >= size
            residual -= round_up * size
            copies.append(base_copies + round_up)
        yield batch.append_column("copies", pa.array(copies, pa.int32()))
