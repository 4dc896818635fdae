"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from tallyveil.analytics import jobs as analytics
from tallyveil.masking import jobs as masking
from tallyveil.models import jobs as models
from tallyveil.models.sales import order_fact
from tallyveil.operators import joins
from tallyveil.operators.joins import skew_join
from tallyveil.quality import jobs as quality
from tallyveil.sources.tables import LOADED_TABLES
from tallyveil.streaming.feeds import Feed, run_until_caught_up, checkpointed_writer
from tests.support import get_physical_plan

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    df = spark.range(0, 90_000, numPartitions=8)
    return df.select(key.alias("key"), xxhash64("id").alias("x"))


def uses_skew_join(df):
    df.collect()
    return "skew=true" in get_physical_plan(df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, configure, how):
    configure(SKEW_JOIN_CONF)
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(8_000).groupBy((col("id") % 4_000).alias("key")).count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.max(struct(*joined_df.columns)))

    assert uses_skew_join(aggregate_by_key(skew_join(skewed_df, lookup_df, "key", how)))
    assert not uses_skew_join(aggregate_by_key(skewed_df.join(lookup_df, "key", how)))


def test_order_fact_uses_skew_join_for_hot_customer_key(spark, configure):
    configure(SKEW_JOIN_CONF)
    columns = "order_key order_date order_month order_status line_item_count total_quantity".split()
    totals_df = make_skewed_df(spark).selectExpr(
        "key AS customer_key",
        "x AS net_sales_amount",
        *(f"0 AS {name}" for name in columns),
    )
    dimension_columns = ("customer_key", "customer_name", "nation_name", "region_name")
    dimension_df = spark.range(5_000).selectExpr(
        *(f"id AS {name}" for name in dimension_columns)
    )
    assert uses_skew_join(order_fact(totals_df, dimension_df))


def test_skew_join_splits_hot_key_in_micro_batch(
    spark, sources, target, tmp_path, configure
):
    configure(SKEW_JOIN_CONF)
    feed = Feed(spark, LOADED_TABLES["orders"], str(tmp_path))
    feed.deliver(sources.read("orders"))
    skew_join_flags = []

    def join_batch(batch_df, _batch_id):
        keys_df = batch_df.select(col("o_custkey").alias("key")).distinct()
        skew_join_flags.append(
            uses_skew_join(skew_join(keys_df, make_skewed_df(spark), "key"))
        )

    run_until_caught_up(
        checkpointed_writer(feed.stream(), target, "probe").foreachBatch(join_batch)
    )
    assert skew_join_flags == [True]


def test_find_unmatched_keys_aggregates_before_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "materialize", lambda df, _label: df)
    unmatched_df = joins.find_unmatched_keys(
        make_skewed_df(spark), spark.range(9).toDF("key"), "key"
    )
    below_join = get_physical_plan(unmatched_df).partition("Join")[2]
    assert "HashAggregate" in below_join.partition("Range (0, 90000")[0]


def test_mart_prunes_lineitem_columns_and_aggregates_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(models.mart_sales_shared_sources(spark, sample_dir))
    above_scan, columns = re.search(
        r"(.*)FileScan parquet \[(l_[^]]*)]", plan, re.DOTALL
    ).groups()
    assert re.findall(r"l_[a-z]+", columns) == [
        *("l_orderkey", "l_quantity", "l_extendedprice", "l_discount")
    ]
    assert "partial_sum" in above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "job",
    [
        masking.mask_hash,
        masking.masked_read,
        masking.policy_level_2,
        models.stg_lineitems,
    ],
)
def test_projections_use_single_scan_without_shuffle(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|loaded_at", plan)


def test_staging_view_supports_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(
        models.stg_lineitems(spark, sample_dir).filter("discount > 0.05")
    )
    assert "GreaterThan(l_discount,0.05)" in plan.partition("PushedFilters")[2]


def test_csv_line_is_parsed_once_despite_downstream_filters(spark, sample_dir):
    assert (
        get_physical_plan(masking.masked_hash_join(spark, sample_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        analytics.sales_rollup,
        analytics.sales_trend,
        analytics.top_customers_by_region,
        analytics.rolling_active_customers,
        analytics.sales_by_region_as_of,
        analytics.cohort_retention,
        analytics.shipping_lag,
        models.mart_sales_shared_sources,
        quality.sales_reconciliation,
        quality.dq_documented_rules,
    ],
)
def test_jobs_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    spark, sample_dir, configure, job
):
    configure(SKEW_JOIN_CONF)
    assert not re.search(
        "Broadcast|Cartesian|Python", get_physical_plan(job(spark, sample_dir))
    )
