"""Tests for full, selective and resumed builds into a target."""

from dataclasses import replace

import pytest

from tallyveil.analytics.activity import orders_by_status
from tallyveil.errors import (
    MaskingError,
    MissingRelationError,
    SourceError,
    UnknownModelError,
)
from tallyveil.masking.declared import build_tag_declarations
from tallyveil.masking.policies import LEVEL_1, LEVEL_2, MASK_ANONYMOUS, MASK_HASH
from tallyveil.models import sales, staging
from tallyveil.models.project import FACT, MODELS, SALES_MODELS, ComputedModels
from tallyveil.models.sql import FCT_ORDERS_SQL, SALES_BY_REGION_SQL
from tallyveil.plans.build import BuildResult, build, get_built_models, resume
from tallyveil.plans.dev_sample import write_sample
from tallyveil.plans.jobs import project_build
from tallyveil.plans.reports import control_totals
from tallyveil.sources.loads import split_into_load_batches
from tallyveil.sources.tables import SALES_SOURCE_KEYS, Sources
from tallyveil.storage.annotations import Tag
from tallyveil.storage.target import Target
from tests.support import (
    assert_matches_sql,
    to_multiset,
    with_failing_row,
    drop_catalog_entries,
    get_physical_plan,
    to_tuples,
)

TABLES = ["dim_customers", "fct_orders", "mart_sales_by_region"]


@pytest.fixture
def deliver(sources, tmp_path):
    """Return a function that appends the early (0) or late (1) batch to temporary sources."""
    paths = {name: str(tmp_path / name) for name in ("customer", "orders", "lineitem")}

    def append_batch(batch_index):
        for name, path in paths.items():
            split_into_load_batches(sources.read(name), ["2024-01-01"])[
                batch_index
            ].write.parquet(path, "append")
        return sources.relocated(**paths)

    return append_batch


def fail_build_during_fact(sources, target):
    failing_fact = replace(
        FACT, compute=lambda *inputs: with_failing_row(sales.order_fact(*inputs))
    )
    models = [failing_fact if model is FACT else model for model in MODELS]
    with pytest.raises(Exception, match="planned failure"):
        build(sources, target, SALES_MODELS, models)


def test_view_stores_no_data_and_reflects_source_changes(
    spark, sources, target, deliver
):
    build(deliver(0), target, ["stg_orders"])
    initial_count = spark.table(target.qualified("stg_orders")).count()
    deliver(1)
    assert initial_count < spark.table(target.qualified("stg_orders")).count()
    status_summary = orders_by_status(target.read("stg_orders"))
    assert to_multiset(status_summary) == to_multiset(
        orders_by_status(staging.ORDERS.read(sources))
    )
    assert target.files.names(f"{target.folder}/stg_orders") == ["_versions"]


def test_selective_build_reads_stored_tables_and_writes_only_selected_model(
    target, deliver, awkward_dir
):
    assert build(deliver(0), target, SALES_MODELS) == BuildResult(TABLES, [])
    before = {name: target.version(name) for name in target.relations()}

    assert build(deliver(1), target, ["fct_orders"]) == BuildResult(["fct_orders"], [])

    assert [name for name in before if target.version(name) != before[name]] == [
        "fct_orders"
    ]
    assert target.version("fct_orders").annotations == before["fct_orders"].annotations
    early_customers_sql = "FROM (FROM src_customer WHERE loaded_at < '2024-01-01')"
    expected_sql = FCT_ORDERS_SQL.replace("FROM src_customer", early_customers_sql)
    assert_matches_sql(target.read("fct_orders"), expected_sql, awkward_dir)


def test_sources_can_be_catalog_tables_of_any_format(
    spark, sources, target, awkward_dir
):
    raw = target.area("raw")
    for name in SALES_SOURCE_KEYS:
        sources.scan(name).write.saveAsTable(raw.qualified(f"src_{name}"), format="orc")
    build(Sources(spark, f"catalog:{raw.name}"), target, SALES_MODELS)
    assert_matches_sql(target.read(TABLES[2]), SALES_BY_REGION_SQL, awkward_dir)


def test_invalid_selections_are_rejected_before_any_write(sources, target):
    with pytest.raises(UnknownModelError, match="fct_order"):
        build(sources, target, ["stg_orders", "fct_order"])
    with pytest.raises(MissingRelationError, match="dim_customers', 'stg_lineitems"):
        build(sources, target, ["stg_orders", "fct_orders"])
    with pytest.raises(MissingRelationError, match="raw_address"):
        build(sources, target)
    with pytest.raises(MissingRelationError, match="no build to resume"):
        resume(sources, target)
    assert target.relations() == []


def test_failed_build_resumes_from_persisted_metadata(
    spark, sources, target, awkward_dir
):
    fail_build_during_fact(sources, target)
    assert not target.has("fct_orders")
    assert not spark.catalog.tableExists(target.qualified("fct_orders"))
    drop_catalog_entries(target)

    reopened = Target(spark, target.name, target.root)
    result = resume(sources, reopened)
    assert result == BuildResult(TABLES[1:], TABLES[:1])
    dimension, fact, mart = control_totals(reopened, result).collect()
    assert (dimension.reused, fact.reused, fact.amount_total) == (
        True,
        False,
        mart.amount_total,
    )
    assert_matches_sql(reopened.read(TABLES[2]), SALES_BY_REGION_SQL, awkward_dir)
    assert resume(sources, reopened) == BuildResult([], TABLES)


def test_failed_build_restarts_when_sources_have_new_data(target, deliver):
    fail_build_during_fact(deliver(0), target)
    assert resume(deliver(1), target) == BuildResult(TABLES, [])


def test_dev_sample_is_masked_and_preserves_referential_integrity(sources, target):
    write_sample(sources, target)

    def get_distinct_values(table, *columns):
        return {
            value
            for row in to_tuples(target.read(table).select(*columns))
            for value in row
        }

    customer_keys = get_distinct_values("customer", "c_custkey")
    assert set() < get_distinct_values("orders", "o_custkey") <= customer_keys
    assert set() < get_distinct_values("address", "account_id") <= customer_keys
    assert (
        set()
        < get_distinct_values("lineitem", "l_orderkey")
        <= get_distinct_values("orders", "o_orderkey") - {None}
    )
    hashed = get_distinct_values("customer", "c_name") | get_distinct_values(
        "address", "prefecture", "city"
    )
    assert {len(value) for value in hashed if value} == {64}
    assert get_distinct_values("address", "zip", "address", "tel", "fax") <= {"", "***"}


def test_selective_build_restarts_when_sources_have_new_data(target, deliver):
    initial_sources = deliver(0)
    build(initial_sources, target, SALES_MODELS)
    build(initial_sources, target, TABLES[1:])
    assert resume(initial_sources, target) == BuildResult([], TABLES[1:])
    assert resume(deliver(1), target) == BuildResult(TABLES[1:], [])


def test_selective_build_requires_same_sources_as_upstream_views(
    spark, sources, target, deliver
):
    build(sources, target, SALES_MODELS[:5])
    with pytest.raises(SourceError, match="missing"):
        build(Sources(spark, "/nowhere"), target, ["dim_customers"])
    with pytest.raises(SourceError, match="stg_customers does not read"):
        build(deliver(0), target, ["dim_customers"])


def test_report_scans_no_source_files_and_fact_is_partitioned_by_month(
    spark, target, awkward_dir
):
    report = project_build(spark, awkward_dir, target)
    assert get_physical_plan(report).count("FileScan") == 3
    assert not any(awkward_dir in path for path in report.inputFiles())
    january_orders = target.read(FACT.relation).filter("order_month = '2024-01-01'")
    assert (
        "2024-01-01"
        in get_physical_plan(january_orders)
        .partition("PartitionFilters")[2]
        .partition("]")[0]
    )


def test_model_output_is_independent_of_materialization(spark, sources, target):
    computed = ComputedModels(sources)
    expected = {
        name: (computed[name].dtypes, to_multiset(computed[name]))
        for name in SALES_MODELS
    }
    for kind in ("view", "table", "ephemeral"):
        materializations = dict.fromkeys(SALES_MODELS, kind) | {TABLES[2]: "view"}
        build(sources, target, SALES_MODELS, materializations=materializations)
        assert set(target.relations()) == {
            name for name in materializations if materializations[name] != "ephemeral"
        }
        drop_catalog_entries(target)
        built = get_built_models(Target(spark, target.name, target.root))
        assert {
            name: (built[name].dtypes, to_multiset(built[name]))
            for name in materializations
        } == expected
        for name in target.relations():
            catalog_entry = spark.catalog.getTable(target.qualified(name))
            assert (catalog_entry.tableType == "VIEW") == (
                materializations[name] == "view"
            )
            assert catalog_entry.description
    with pytest.raises(UnknownModelError, match="snapshot"):
        build(sources, target, SALES_MODELS, materializations={TABLES[0]: "snapshot"})


def test_view_and_table_tags_come_only_from_declarations(spark, sources, target):
    def build_and_get_tags(declared_tags):
        models = ["stg_customers", "stg_nations", "stg_regions", "dim_customers"]
        build(
            sources,
            target,
            models,
            declarations=build_tag_declarations(spark, declared_tags),
        )
        stored_tags = {
            name: target.version(name).annotations.tags for name in target.relations()
        }
        return {
            (name, column): tag
            for name in stored_tags
            for column, tag in stored_tags[name].items()
        }

    initial_tags = {
        ("stg_customers", "market_segment"): Tag(LEVEL_2, MASK_ANONYMOUS),
        ("dim_customers", "customer_name"): Tag(LEVEL_1, MASK_HASH),
    }
    updated_tags = {("stg_customers", "customer_name"): Tag(LEVEL_2, MASK_HASH)}
    assert build_and_get_tags(initial_tags) == initial_tags
    assert build_and_get_tags(updated_tags) == updated_tags
    published_version = target.version("dim_customers")
    for column, value in [
        ("customer_name", "hash"),
        ("customer_key", MASK_HASH),
        ("x", MASK_HASH),
    ]:
        with pytest.raises(MaskingError):
            build_and_get_tags({("dim_customers", column): Tag(LEVEL_1, value)})
    assert target.version("dim_customers") == published_version
