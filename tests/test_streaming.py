"""Tests for streaming jobs under crashes, restarts and out-of-order data."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyveil.errors import PublishError
from tallyveil.incremental import appends
from tallyveil.masking.policies import UNCLEARED_ROLE
from tallyveil.models import sales, staging
from tallyveil.models.address import (
    ADDRESS_ANNOTATIONS,
    mask_addresses_for_uncleared_role,
)
from tallyveil.models.project import DIMENSION, MART, ComputedModels
from tallyveil.models.sql import SALES_BY_REGION_SQL
from tallyveil.operators.frames import literal_frame as frame
from tallyveil.sources.loads import split_into_load_batches
from tallyveil.sources.tables import LOADED_TABLES
from tallyveil.storage import catalog
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import Target
from tallyveil.streaming import customers, jobs, lines, masking, matching, monitor, sql
from tallyveil.streaming.feeds import Feed, run_until_caught_up
from tallyveil.streaming.sales import upsert_sales, maintain_sales_mart
from tests.generated import generate_source_rows
from tests.support import (
    assert_matches_sql,
    to_multiset,
    measured,
    get_physical_plan,
    to_tuples,
)


@pytest.fixture
def models(sources):
    return ComputedModels(sources)


@pytest.fixture
def run_with_crash(spark, sources, tmp_path, monkeypatch):
    """Stream a source newest first, crashing between a batch's publish and checkpoint commit."""

    def publish_then_crash(self, draft, publish=Target.publish):
        publish(self, draft)
        raise RuntimeError("planned failure")

    def run(source_name, build_writer):
        feed = Feed(spark, LOADED_TABLES[source_name], str(tmp_path / source_name))
        oldest_df, middle_df, newest_df = split_into_load_batches(
            sources.read(source_name), ["2024-01-01", "2024-03-10"]
        )
        feed.deliver(newest_df)
        run_until_caught_up(build_writer(feed.stream()))
        feed.deliver(middle_df)
        with monkeypatch.context() as patch:
            patch.setattr(Target, "publish", publish_then_crash)
            with pytest.raises(StreamingQueryException, match="planned failure"):
                run_until_caught_up(build_writer(feed.stream()))
        feed.deliver(oldest_df)
        run_until_caught_up(build_writer(feed.stream(max_bytes_per_batch=1)))

    return run


def test_line_staging_recovers_from_crash(run_with_crash, target, awkward_dir):
    run_with_crash("lineitem", lambda df: lines.stage_distinct_lines(df, target))
    staged_df = target.read(lines.TABLE).drop(*lines.PARTITIONS)
    assert_matches_sql(staged_df, sql.DISTINCT_LINES_SQL, awkward_dir)


def test_sales_mart_recovers_from_crash(run_with_crash, models, target, awkward_dir):
    static_dfs = models["stg_orders"], models[DIMENSION.name]
    run_with_crash("lineitem", lambda df: maintain_sales_mart(df, *static_dfs, target))
    assert_matches_sql(target.read(MART.relation), SALES_BY_REGION_SQL, awkward_dir)


def test_daily_report_recovers_from_crash(run_with_crash, models, target, awkward_dir):
    customers_df = models["stg_customers"]
    run_with_crash(
        "orders", lambda df: monitor.monitor_orders(df, customers_df, target)
    )
    assert_matches_sql(
        target.read(monitor.TABLE), sql.DAILY_ORDER_CHECKS_SQL, awkward_dir
    )


def test_customer_dimension_recovers_from_crash(
    spark, run_with_crash, models, target, awkward_dir
):
    customers.create_dimension(target, models[DIMENSION.name])
    geography_dfs = models["stg_nations"], models["stg_regions"]
    run_with_crash(
        "customer_updates",
        lambda df: customers.maintain_dimension(df, *geography_dfs, target),
    )
    for df in target.read(DIMENSION.relation), spark.table(
        target.qualified(DIMENSION.relation)
    ):
        assert_matches_sql(df, sql.CHANGED_DIMENSION_SQL, awkward_dir)


def test_rejects_second_backfill_of_target(spark, awkward_dir, target):
    jobs.stream_masked_addresses(spark, awkward_dir, target, cutoffs=[])
    with pytest.raises(PublishError):
        jobs.stream_masked_addresses(spark, awkward_dir, target)


def test_address_masking_recovers_from_mid_batch_crash(
    spark, sources, target, tmp_path
):
    feed = Feed(spark, LOADED_TABLES["address"], str(tmp_path))
    feed.deliver(sources.read("address").repartition(4))

    def run_stream(df):
        run_until_caught_up(
            masking.append_masked(
                ADDRESS_ANNOTATIONS.apply(df), target, "arrivals", UNCLEARED_ROLE
            )
        )

    with pytest.raises(StreamingQueryException, match="planned failure"):
        run_stream(
            feed.stream().filter(
                "if(tel = '9-3', raise_error('planned failure'), true)"
            )
        )
    run_stream(feed.stream())
    written_df = spark.read.parquet(
        masking.masked_folder(target, "arrivals", UNCLEARED_ROLE)
    )
    assert to_multiset(written_df) == to_multiset(
        mask_addresses_for_uncleared_role(sources.read("address"))
    )


def test_line_staging_and_sales_upsert_shuffle_scales_with_batch_size(
    spark, models, target
):
    def generate_staged(model, keys, version=1):
        return model.stage(generate_source_rows(spark, model.source, keys, version))

    all_keys = range(100_000)
    sparse_keys = range(0, 100_000, 1000)
    geography_dfs = models["stg_nations"], models["stg_regions"]
    orders_df = materialize(generate_staged(staging.ORDERS, all_keys), "orders")
    dimension_df = sales.customer_dimension(
        generate_staged(staging.CUSTOMERS, all_keys), *geography_dfs
    )
    dimension_df = materialize(dimension_df, "dimension")

    def process_batch(batch_df):
        lines.append_new_lines(target, batch_df)
        upsert_sales(target, batch_df, orders_df, dimension_df)

    process_batch(generate_staged(staging.LINES, all_keys))
    with measured(spark) as row_counts:
        process_batch(
            generate_staged(staging.LINES, sparse_keys).union(
                generate_staged(staging.LINES, sparse_keys, version=2)
            )
        )
    assert row_counts["shuffled"] < 5000
    assert row_counts["written"] < 2000
    assert target.read(lines.TABLE).count() == 100_100
    assert (
        target.read(MART.relation).agg(F.sum("order_count")).first()[0]
        == dimension_df.count()
    )


def test_appends_compact_folders_without_dropping_catalog_entry(
    spark, target, monkeypatch
):
    def append_batch(max_key):
        lines.append_new_lines(
            target,
            staging.LINES.stage(
                generate_source_rows(spark, "lineitem", range(max_key + 1))
            ),
        )

    monkeypatch.setattr(appends, "FAN_IN", 2)
    append_batch(0)
    monkeypatch.setattr(
        catalog, "forget", lambda _spark, name: pytest.fail(f"{name} was dropped")
    )
    for key in range(1, 6):
        append_batch(key)
    assert len(target.version(lines.TABLE).folders) == 3
    catalog_df = spark.table(target.qualified(lines.TABLE))
    assert sorted(to_tuples(catalog_df.select("order_key"))) == [
        (key,) for key in range(6)
    ]


@pytest.fixture
def arrive(spark, target, tmp_path):
    """Stream lines and headers with the given keys, then count all output by (key, header day)."""
    source_names = ("lineitem", "orders")
    feeds = [
        Feed(spark, LOADED_TABLES[name], str(tmp_path / name)) for name in source_names
    ]

    def process_batch(day, line_keys, order_keys):
        loaded_at = datetime(2024, 1, day) if isinstance(day, int) else day
        for feed, keys in zip(feeds, (line_keys, order_keys)):
            null_padding = [None] * (len(feed.source.columns) - 3)
            rows = [
                (key, index * 7919, *null_padding, loaded_at)
                for index, key in enumerate(keys)
            ]
            feed.deliver(
                frame(spark, rows, feed.source.schema).repartition(
                    1 + len(rows) // 5000
                )
            )
        run_until_caught_up(
            matching.match_lines(*(feed.stream() for feed in feeds), target)
        )
        return read_matches(target)

    return process_batch


def read_matches(target):
    return to_multiset(
        matching.matched_lines(target).selectExpr("order_key", "day(order_loaded_at)")
    )


def test_unmatched_lines_stay_pending_only_within_allowed_lateness(arrive, target):
    assert arrive(10, [1, 2, 3], [1]) == {(1, 10): 1}
    assert arrive(12, [1], [2]) == {(1, 10): 2, (2, 12): 1}
    expected = Counter({(1, 10): 2, (2, 12): 1, (3, None): 1})
    assert arrive(20, [4], [3]) == expected

    with pytest.raises(StreamingQueryException, match="LateDataError: 1 headers"):
        arrive(9, [1, 6], [5])
    late_headers_df = target.area("quarantine").read(matching.LATE_HEADERS)
    assert to_tuples(late_headers_df.select("order_key")) == [(5,)]
    expected += {(1, 10): 1, (6, None): 1}
    assert arrive(datetime(9999, 12, 31, 23), [7], []) == expected

    for _ in range(2):
        matching.flush_pending_lines(target)
        assert read_matches(target) == expected + Counter({(4, None): 1, (7, None): 1})


def test_line_matching_recovers_from_mid_batch_crash(arrive, monkeypatch):
    def crash(*_):
        raise RuntimeError("planned failure")

    arrive(10, [1, 2], [1])
    with monkeypatch.context() as patch:
        patch.setattr(Target, "publish", crash)
        with pytest.raises(StreamingQueryException, match="planned failure"):
            arrive(11, [1, 3], [2])
    assert arrive(20, [4], [4]) == {(1, 10): 2, (2, 11): 1, (3, None): 1, (4, 20): 1}


def test_skew_join_splits_hot_keys_in_later_batches_on_either_side(
    spark, arrive, configure, monkeypatch
):
    def append_and_capture_plan(target, table, df, *args):
        df.collect()
        plans.append(get_physical_plan(df))
        appends.append_rows(target, table, df, *args)

    plans = []
    monkeypatch.setattr(matching, "append_rows", append_and_capture_plan)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    arrive(10, [2], [1])
    assert arrive(11, [1] * 20_000, []) == {(1, 10): 20_000}
    assert arrive(12, [], [2] * 20_000) == {(1, 10): 20_000, (2, 12): 20_000}
    uses_skew_join = [
        any("skew=true" in node and "Inner" in node for node in plan.split("\n"))
        for plan in plans
    ]
    assert uses_skew_join == [False, True, True]
