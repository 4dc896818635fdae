"""Tests for incremental tables: batch ordering, idempotency, failure recovery and write scope."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from tallyveil.errors import PublishError
from tallyveil.incremental import addresses, appends, mart, orders, snapshot, sql
from tallyveil.incremental.fact import refresh_fact
from tallyveil.masking.policies import LEVEL_1, MASK_HASH, UNCLEARED_ROLE
from tallyveil.masking.reads import mask_for_role
from tallyveil.models.address import ADDRESS_ANNOTATIONS
from tallyveil.models.project import FACT, MART, ComputedModels
from tallyveil.models.sql import FCT_ORDERS_SQL
from tallyveil.operators.frames import literal_frame as frame
from tallyveil.sources.loads import split_into_load_batches
from tallyveil.sources.tables import LOADED_TABLES
from tallyveil.storage.annotations import Annotations, Tag
from tests.generated import generate_source_rows
from tests.support import (
    assert_matches_sql,
    to_multiset,
    measured,
    stopping_before_publishing,
)

CUTOFFS = ["2023-12-31", "2024-03-10"]


@pytest.fixture(autouse=True)
def short_logs(monkeypatch):
    """Lower the fan-in so that a few batches trigger compaction of logs and parts."""
    monkeypatch.setattr(appends, "FAN_IN", 2)


def reorder_with_duplicate_batch(df):
    first, second, third = split_into_load_batches(df, CUTOFFS)
    return [third, first, second, third]


def last_changed_partitions(target, table):
    current = target.version(table)
    return current.partitions_changed_since(target.version(table, current.number - 1))


def test_merge_orders_handles_out_of_order_batches_and_skips_replays(
    sources, target, awkward_dir
):
    orders.create_orders(target, sources.read("orders"))
    *batches, duplicate_batch = reorder_with_duplicate_batch(
        sources.read("order_updates")
    )
    with stopping_before_publishing(orders.TABLE):
        orders.merge_orders(target, batches[1])
    for batch in batches:
        orders.merge_orders(target, batch)
    merged_version = target.version(orders.TABLE)
    orders.merge_orders(target, duplicate_batch)
    assert target.version(orders.TABLE) == merged_version
    assert_matches_sql(target.read(orders.TABLE), sql.MERGED_ORDERS_SQL, awkward_dir)


def test_fact_refresh_resumes_after_failure_with_different_cutoffs(
    sources, target, awkward_dir
):
    assert refresh_fact(sources, target, "2023-01-01")
    initial_annotations = target.version(FACT.relation).annotations
    with stopping_before_publishing(FACT.relation):
        refresh_fact(sources, target, "2024-07-01")
    assert refresh_fact(sources, target, "2024-03-10 03:00")
    assert not refresh_fact(sources, target, "2024-01-01")
    assert refresh_fact(sources, target)
    assert not refresh_fact(sources, target)
    assert_matches_sql(target.read(FACT.relation), FCT_ORDERS_SQL, awkward_dir)
    assert target.version(FACT.relation).annotations == initial_annotations
    assert list(initial_annotations.columns) == target.read(FACT.relation).columns


def test_order_date_change_refreshes_only_old_and_new_partitions(
    spark, sources, target
):
    mart.create_mart(sources, target)
    facts = target.read(FACT.relation)
    unique_keys = facts.groupBy("order_key").count().filter("count = 1")
    order = facts.join(unique_keys, "order_key").dropna(subset="order_month").first()
    now = datetime(2030, 1, 1)
    date_update = (
        1,
        "U",
        now,
        order.order_key,
        1,
        "F",
        None,
        date(2030, 5, 17),
        None,
        now,
    )

    mart.correct_orders(
        target, frame(spark, [date_update], LOADED_TABLES["order_updates"].schema)
    )

    for table in (FACT.relation, MART.relation):
        assert last_changed_partitions(target, table) == {
            str(order.order_month),
            "2030-05-01",
        }


def test_mart_recovers_from_failure_between_fact_and_mart_writes(
    sources, target, awkward_dir
):
    mart.create_mart(sources, target)
    updates = sources.read("order_updates")
    with stopping_before_publishing(MART.relation):
        mart.correct_orders(target, updates)
    mart.correct_orders(target, updates)
    assert_matches_sql(
        target.read(MART.relation), sql.CORRECTED_SALES_BY_REGION_SQL, awkward_dir
    )
    refreshed_version = target.version(MART.relation)
    mart.correct_orders(target, updates)
    assert target.version(MART.relation) == refreshed_version


def test_history_applies_late_arriving_changes_and_preserves_tags(
    sources, target, awkward_dir
):
    for batch in reorder_with_duplicate_batch(sources.read("customer_updates")):
        snapshot.update_history(target, batch)
    history = target.read(snapshot.TABLE)
    assert_matches_sql(history, sql.CUSTOMER_HISTORY_SQL, awkward_dir)
    tags = target.version(snapshot.TABLE).annotations.tags
    assert tags == {"customer_name": Tag(LEVEL_1, MASK_HASH)}

    snapshot.update_history(
        target, sources.read("customer_updates").filter("c_custkey = 1")
    )
    table = snapshot.history_table(target)
    assert target.read(table.log).filter("batch >= 3").isEmpty()
    table.compact()
    assert_matches_sql(table.read(), sql.CUSTOMER_HISTORY_SQL, awkward_dir)
    assert target.version(table.log).annotations.tags == tags


def test_address_upserts_preserve_tags_and_quarantine_invalid_rows_once(
    sources, target, awkward_dir
):
    source = sources.read("address")
    for batch in reorder_with_duplicate_batch(source):
        addresses.upsert_addresses(target, batch)
    masked = mask_for_role(target.read(addresses.TABLE), UNCLEARED_ROLE)
    assert_matches_sql(masked, sql.CURRENT_MASKED_ADDRESSES_SQL, awkward_dir)
    for path in target.read(addresses.TABLE).inputFiles():
        assert (
            Annotations.of(target.spark.read.parquet(path).schema).tags
            == ADDRESS_ANNOTATIONS.tags
        )
    quarantined = (
        target.area("quarantine").read(addresses.QUARANTINE_TABLE).drop(appends.PART)
    )
    assert (
        to_multiset(quarantined)
        == to_multiset(source.filter("account_id IS NULL"))
        != {}
    )


def test_fact_refresh_handles_lagging_sources_and_partial_loads(
    sources, target, tmp_path, awkward_dir
):
    paths = {
        name: str(tmp_path / f"new {name}")
        for name in ("customer", "orders", "lineitem")
    }
    incremental_sources = sources.relocated(**paths)

    def write_batch(name, condition, mode="append"):
        sources.read(name).filter(condition).write.parquet(paths[name], mode)

    write_batch("customer", "true")
    write_batch("orders", "loaded_at < '2024-01-01'")
    write_batch("lineitem", "l_linenumber <=> 1")
    assert refresh_fact(incremental_sources, target)
    write_batch("orders", "loaded_at >= '2024-01-01'")
    write_batch("lineitem", "NOT l_linenumber <=> 1")
    assert refresh_fact(incremental_sources, target)
    assert_matches_sql(target.read(FACT.relation), FCT_ORDERS_SQL, awkward_dir)

    write_batch("lineitem", "l_orderkey > 20", mode="overwrite")
    assert refresh_fact(incremental_sources, target)
    assert to_multiset(target.read(FACT.relation)) == to_multiset(
        ComputedModels(incremental_sources.relocated())[FACT.name]
    )


def test_fact_refresh_avoids_full_scan_for_small_batch(
    spark, sources, target, tmp_path
):
    paths = {name: str(tmp_path / name) for name in ("customer", "orders", "lineitem")}
    for name, path in paths.items():
        generate_source_rows(spark, name, range(300_000)).write.parquet(path)
    refresh_fact(sources.relocated(**paths), target)

    generate_source_rows(spark, "lineitem", range(299_900, 300_000)).write.parquet(
        paths["lineitem"], "append"
    )
    with measured(spark) as row_counts:
        refresh_fact(sources.relocated(**paths), target)
    assert row_counts["read"] < 100_000
    rebuilt = ComputedModels(sources.relocated(**paths))[FACT.name]
    checksum_aggs = count("*"), F.sum(F.hash("*"))
    assert (
        target.read(FACT.relation).agg(*checksum_aggs).first()
        == rebuilt.agg(*checksum_aggs).first()
    )


@pytest.mark.parametrize(
    ("source", "upsert", "table_of", "rows_after"),
    [
        ("address", addresses.upsert_addresses, addresses.current_addresses, 100_000),
        ("customer_updates", snapshot.update_history, snapshot.history_table, 100_100),
    ],
)
def test_upsert_write_volume_is_proportional_to_batch_size(
    spark, target, source, upsert, table_of, rows_after
):
    upsert(target, generate_source_rows(spark, source, range(100_000)))
    with measured(spark) as row_counts:
        upsert(
            target,
            generate_source_rows(spark, source, range(0, 100_000, 1000), version=2),
        )
    assert 100 <= row_counts["written"] <= 1000
    assert row_counts["shuffled"] <= 5000

    table = table_of(target)
    checksum_aggs = count("*"), bit_xor(xxhash64("*"))
    before = table.read().agg(*checksum_aggs).first()
    table.compact()
    assert table.read().agg(*checksum_aggs).first() == before
    assert before[0] == target.read(table.log).count() == rows_after


def test_upsert_rejects_overwritten_table_without_log(sources, target):
    target.write_table(addresses.TABLE, sources.read("address"), ADDRESS_ANNOTATIONS)
    with pytest.raises(PublishError, match="no log"):
        addresses.upsert_addresses(target, sources.read("address"))


def test_part_count_and_write_amplification_grow_logarithmically(monkeypatch):
    monkeypatch.setattr(appends, "FAN_IN", 8)
    part_sizes, total_rewritten = {}, 0
    for batch_id in range(4000):
        compacted_size = sum(
            part_sizes.pop(part, 0)
            for part in appends.get_parts_to_compact(batch_id - 1)
        )
        part_sizes |= {batch_id - 1: compacted_size} if compacted_size else {}
        part_sizes[batch_id] = 1
        total_rewritten += compacted_size
        assert len(part_sizes) <= 30
    assert sum(part_sizes.values()) == 4000
    assert total_rewritten <= 3 * 4000
