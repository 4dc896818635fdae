"""Tests for data quality check and quarantine behaviour beyond the reported rows."""

import pytest

from tallyveil.errors import QualityError
from tallyveil.models.project import ComputedModels
from tallyveil.operators.frames import literal_frame as frame
from tallyveil.quality import quarantine
from tallyveil.quality.checks import (
    AcceptedValues,
    InRange,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from tallyveil.quality.suite import STAGING_CHECKS, run_suite
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize(
    ("check", "failures", "bad_values"),
    [
        (NotNull("child", "key"), 2, 1),
        (Unique("child", "key"), 1, 1),
        (Relationship("child", "key", "parent"), 4, 2),
        (Relationship("child", "key", "parent", field="other"), 1, 1),
        (InRange("child", "key", 1, 2), 3, 1),
        (AcceptedValues("child", "key", ["1", "9"]), 1, 1),
    ],
)
def test_check_report_matches_violations(spark, check, failures, bad_values):
    models = {
        "child": frame(
            spark, [(1,), (2,), (9,), (9,), (9,), (None,), (None,)], "key int"
        ),
        "parent": frame(spark, [(1, 9), (1, 2), (None, 9)], "key int, other int"),
    }
    (row,) = run_checks(models, [check]).collect()
    assert (row.checked_rows, row.failures, row.bad_values) == (5, failures, bad_values)
    assert not row.passed
    assert check.violations(models).count() == failures


def test_validation_preserves_all_rows_and_accepted_rows_pass_checks(sources, target):
    quarantine.validate_sources(sources, target)
    quarantine.validate_sources(sources, target)

    for name in ("customer", "orders", "lineitem"):
        quarantined_df = target.read(f"quarantined_{name}").drop("outcome")
        assert to_multiset(target.read(f"accepted_{name}")) + to_multiset(
            quarantined_df
        ) == to_multiset(sources.scan(name))
    accepted = quarantine.accepted_models(target)
    checks = [check for check in STAGING_CHECKS if check.model in accepted]
    assert run_suite(accepted, target, checks).passed
    assert not run_suite(ComputedModels(sources), target, checks).passed


def test_nothing_is_published_if_accepted_rows_fail_checks(
    sources, target, monkeypatch
):
    def accept_all(df, rules, parent_keys):
        return df.selectExpr("*", "'accepted' AS outcome")

    monkeypatch.setattr(quarantine, "with_outcome", accept_all)
    with pytest.raises(QualityError, match="unique on stg_customers.customer_key"):
        quarantine.validate_sources(sources, target)
    assert target.relations() == []


def test_not_null_and_unique_checks_share_single_scan(sources):
    models = ComputedModels(sources)
    checks = [Unique("stg_orders", "order_key"), NotNull("stg_orders", "order_date")]
    combined_df = run_checks(models, checks)
    assert get_physical_plan(combined_df).count("FileScan") == 1
    unique_report, not_null_report = (
        to_multiset(run_checks(models, [check])) for check in checks
    )
    assert to_multiset(combined_df) == unique_report + not_null_report
