"""Backfill jobs that replay a source's history through a stream in its original load order.

The history is split into batches by load time at ``cutoffs``. After each batch lands, the stream
starts from its checkpoint, catches up and stops. The stream must not have run on the target before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyveil.errors import PublishError
from tallyveil.masking.policies import LOWER_ROLES
from tallyveil.models.address import ADDRESS_ANNOTATIONS
from tallyveil.models.project import DIMENSION, MART, ComputedModels, sales_models
from tallyveil.operators.frames import labelled, union_all
from tallyveil.sources.loads import split_into_load_batches
from tallyveil.sources.tables import LOADED_TABLES, Sources
from tallyveil.storage.target import Target
from tallyveil.streaming import customers, lines, masking, matching, monitor
from tallyveil.streaming.feeds import Feed, run_until_caught_up
from tallyveil.streaming.sales import maintain_sales_mart

CUTOFFS = ("2023-01-01", "2024-01-01")


def stream_stage_lineitems(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[str] = CUTOFFS,
) -> DataFrame:
    """Stage a stream of order lines, dropping duplicates redelivered by the loader."""
    target = target or Target.scratch(spark)
    _backfill(
        Sources(spark, source_dir),
        "lineitem",
        target,
        cutoffs,
        lambda stream_df: [lines.stage_distinct_lines(stream_df, target)],
    )
    return target.read(lines.TABLE).drop(*lines.PARTITIONS)


def stream_sales_by_region(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[str] = CUTOFFS,
) -> DataFrame:
    """Keep the monthly regional sales mart up to date as order lines stream in."""
    target = target or Target.scratch(spark)
    models = sales_models(spark, source_dir)
    dimension = target.store(
        DIMENSION.relation, models[DIMENSION.name], DIMENSION.annotations
    )
    _backfill(
        models.sources,
        "lineitem",
        target,
        cutoffs,
        lambda stream_df: [
            maintain_sales_mart(stream_df, models["stg_orders"], dimension, target)
        ],
    )
    return target.read(MART.relation)


def stream_masked_addresses(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[str] = CUTOFFS,
) -> DataFrame:
    """Mask a stream of addresses, writing one output per lower-clearance role."""
    target = target or Target.scratch(spark)
    name = "arriving_addresses"

    def build_writers(stream_df: DataFrame) -> list[DataStreamWriter]:
        tagged_df = ADDRESS_ANNOTATIONS.apply(stream_df)
        return [
            masking.append_masked(tagged_df, target, name, role) for role in LOWER_ROLES
        ]

    _backfill(Sources(spark, source_dir), "address", target, cutoffs, build_writers)
    return union_all(
        labelled(
            spark.read.parquet(masking.masked_folder(target, name, role)),
            reader_role=role,
        )
        for role in LOWER_ROLES
    )


def stream_dq_monitor(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[str] = CUTOFFS,
) -> DataFrame:
    """Run data quality checks on the order stream, counting violations and late rows per day."""
    target = target or Target.scratch(spark)
    models = ComputedModels(Sources(spark, source_dir))
    _backfill(
        models.sources,
        "orders",
        target,
        cutoffs,
        lambda stream_df: [
            monitor.monitor_orders(stream_df, models["stg_customers"], target)
        ],
    )
    return target.read(monitor.TABLE)


def stream_dim_customers(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[str] = CUTOFFS,
) -> DataFrame:
    """Create the customer dimension and apply a stream of customer changes to it."""
    target = target or Target.scratch(spark)
    models = ComputedModels(Sources(spark, source_dir))
    customers.create_dimension(target, models[DIMENSION.name])
    geo_lookups = models["stg_nations"], models["stg_regions"]
    _backfill(
        models.sources,
        "customer_updates",
        target,
        cutoffs,
        lambda stream_df: [
            customers.maintain_dimension(stream_df, *geo_lookups, target)
        ],
    )
    return target.read(DIMENSION.relation)


def stream_order_line_match(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    cutoffs: Sequence[str] = CUTOFFS,
) -> DataFrame:
    """Left join the order line and header streams, keeping lines with no header in their window."""
    target = target or Target.scratch(spark)
    sources = Sources(spark, source_dir)
    feeds = {name: _create_feed(spark, name, target) for name in ("lineitem", "orders")}
    for batches in zip(
        *(split_into_load_batches(sources.read(name), cutoffs) for name in feeds)
    ):
        for feed, batch_df in zip(feeds.values(), batches):
            feed.deliver(batch_df)
        run_until_caught_up(
            matching.match_lines(*(feed.stream() for feed in feeds.values()), target)
        )
    matching.flush_pending_lines(target)
    return matching.matched_lines(target)


def _backfill(
    sources: Sources,
    source_name: str,
    target: Target,
    cutoffs: Sequence[str],
    build_writers: Callable[[DataFrame], Sequence[DataStreamWriter]],
) -> None:
    feed = _create_feed(sources.spark, source_name, target)
    for batch_df in split_into_load_batches(sources.read(source_name), cutoffs):
        feed.deliver(batch_df)
        run_until_caught_up(*build_writers(feed.stream()))


def _create_feed(spark: SparkSession, source_name: str, target: Target) -> Feed:
    landing_dir = f"{target.folder}/_feeds/{source_name}"
    if target.files.exists(landing_dir):
        raise PublishError(
            f"target {target.name} has already been backfilled from {source_name}"
        )
    return Feed(spark, LOADED_TABLES[source_name], landing_dir)
