"""Tests for erasure and lineage behaviour not covered by checking job output."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyveil.governance import jobs, lineage, sql
from tallyveil.governance.erasure import erase_accounts, find_erasure_traces
from tallyveil.incremental import addresses, snapshot
from tallyveil.masking.publish import publish_copies
from tallyveil.models.address import ADDRESS_ANNOTATIONS, address_table
from tallyveil.storage import files
from tests.support import (
    assert_matches_sql,
    to_multiset,
    with_failing_row,
    measured,
    to_tuples,
)


def read_stored_accounts(target):
    """Return account IDs from all Parquet files under the target root, except erased_accounts."""
    account_ids = set()
    for path in Path(urlparse(target.root).path).rglob("*.parquet"):
        if "erased_accounts" not in path.parts:
            table = pq.ParquetFile(path).read()
            for key_column in {"account_id", "customer_key"} & set(table.column_names):
                account_ids.update(table[key_column].to_pylist())
    return account_ids - {None}


def test_erased_accounts_are_purged_from_files_and_not_reingested(
    spark, sources, target, awkward_dir
):
    requested_ids = {
        account_id
        for (account_id,) in to_tuples(sources.read("erasure_requests")[["account_id"]])
    }
    addresses.upsert_addresses(target, sources.read("address"))
    target.draft("address", address_table(sources.read("address")), ADDRESS_ANNOTATIONS)
    with pytest.raises(Exception, match="planned failure"):
        target.write_table(
            "address",
            with_failing_row(address_table(sources.read("address"))),
            ADDRESS_ANNOTATIONS,
        )
    assert read_stored_accounts(target) & requested_ids

    jobs.account_erasure(spark, awkward_dir, target)
    assert not read_stored_accounts(target) & requested_ids

    addresses.upsert_addresses(target, sources.read("address"))
    snapshot.update_history(target, sources.read("customer_updates"))
    target.write_table(
        "address", address_table(sources.read("address")), ADDRESS_ANNOTATIONS
    )
    assert (
        read_stored_accounts(target)
        and not read_stored_accounts(target) & requested_ids
    )
    rerun_result = jobs.account_erasure(spark, awkward_dir, target)
    assert_matches_sql(rerun_result, sql.ROWS_AFTER_ERASURE_SQL, awkward_dir)
    assert target.version("address").annotations == ADDRESS_ANNOTATIONS


def test_erasure_reports_and_retains_folders_from_earlier_processes(
    sources, target, monkeypatch
):
    original_addresses = target.store(
        "address", address_table(sources.read("address")), ADDRESS_ANNOTATIONS
    )
    monkeypatch.setattr(files, "_own_folders", set())
    retained_folders = erase_accounts(target, sources.read("erasure_requests"))
    assert retained_folders == target.superseded_folders("address") != []
    assert original_addresses.count() > target.read("address").count()


def test_erasure_traces_cover_retained_folders_of_table_and_published_copy(
    sources, target, monkeypatch
):
    original_addresses = target.store(
        "address", address_table(sources.read("address")), ADDRESS_ANNOTATIONS
    )
    publish_copies(target, "address", ["SECURE_LEVEL_0"])
    monkeypatch.setattr(files, "_own_folders", set())
    requests = sources.read("erasure_requests")
    retained_folders = erase_accounts(target, requests)
    erased_counts = to_tuples(
        original_addresses.join(requests, "account_id", "left_semi")
        .groupBy("account_id")
        .count()
    )
    traces = find_erasure_traces(target).select("folder", "account_id", "row_count")
    assert len(retained_folders) == 2 and erased_counts
    assert sorted(to_tuples(traces)) == sorted(
        (folder, *row) for folder in retained_folders for row in erased_counts
    )


def test_tag_propagation_is_idempotent(spark, target, sources, awkward_dir):
    first_run = jobs.tag_propagation(spark, awkward_dir, target)
    stored_tags = target.read("propagated_tags")
    remaining_columns = sources.read("model_columns").join(
        stored_tags, lineage.COLUMN_KEY, "left_anti"
    )
    second_run = lineage.propagate_tags(stored_tags.unionByName(remaining_columns))
    assert to_multiset(second_run.drop("inherited")) == to_multiset(
        first_run.drop("inherited")
    )
    assert second_run.filter("storable AND inherited").isEmpty()


def test_impact_analysis_does_not_materialize_full_transitive_closure(spark):
    lineage_chain = spark.range(2000).selectExpr(
        "string(id) AS model_name",
        "'value' AS column_name",
        "array(named_struct('model_name', string(id - 1), 'column_name', 'value')) AS derived_from",
    )
    with measured(spark) as row_counts:
        affected = to_tuples(
            lineage.find_affected_models(lineage_chain, ["10", "absent"])
        )
    assert sorted(affected) == sorted(("10", str(n), n - 10) for n in range(10, 2000))
    assert row_counts["written"] < 25 * 2000
