"""Tests that compare reports with hand-calculated results for a small synthetic shop dataset."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pytest

from tallyveil.cli import available_jobs
from tallyveil.masking.policies import LEVEL_1, MASK_HASH
from tests.awkward_data import write_rows
from tests.support import to_multiset


def day(month, day_of_month):
    return date(2024, month, day_of_month)


def at(month, day_of_month):
    return datetime(2024, month, day_of_month)


JAN, FEB, MAR = day(1, 1), day(2, 1), day(3, 1)
TENTH, HALF = Decimal("0.1"), Decimal("0.5")
HASH_TAG = ("tag", "masking_policy", LEVEL_1, MASK_HASH)

# Orders 10 to 13 have net sales of 140, 35, 200 and 10. Order 13 has an unknown customer, order 14
# has no line items, and one line item has no matching order. Customer 1 moves to the SOUTH region
# in February, and customer 3 has no orders.
TABLES = {
    "src_region": [(1, "NORTH"), (2, "SOUTH")],
    "src_nation": [(1, "A", 1), (2, "B", 1), (3, "C", 2)],
    "src_customer": [
        (1, "One", 1, 0, "HOME", at(1, 1)),
        (2, "Two", 2, 0, "AUTO", at(1, 1)),
        (3, "Three", 1, 0, "HOME", at(1, 1)),
    ],
    "customer_updates": [(1, "U", 1, "One", 3, 0, "HOME", at(2, 1), at(2, 3))],
    "src_orders": [
        (10, 1, "F", 149, day(1, 10), "1", "", at(1, 10)),
        (11, 1, "F", 30, day(3, 10), "1", "", at(3, 10)),
        (12, 2, "F", 200, day(1, 20), "2", "", at(1, 22)),
        (13, 9, "O", 10, day(3, 1), "2", "", at(3, 1)),
        (14, 2, "O", 5, day(3, 5), "2", "", at(3, 5)),
    ],
    "order_updates": [],
    "src_lineitem": [
        (10, 1, 1, 100, TENTH, TENTH, "N", day(1, 12), "VAN", "", at(1, 12)),
        (10, 2, 2, 50, 0, 0, "R", day(2, 9), "VAN", "", at(2, 10)),
        (11, 1, 1, 70, HALF, 0, "N", day(3, 8), "VAN", "", at(3, 11)),
        (12, 1, 4, 200, 0, 0, "N", day(1, 25), "VAN", "", at(1, 25)),
        (13, 1, 1, 10, 0, 0, "N", day(3, 2), "VAN", "", at(3, 2)),
        (99, 1, 1, 7, 0, 0, "N", day(3, 3), "VAN", "", at(3, 3)),
    ],
    "src_address": [
        (1, "X", "1", "Old", "", "", "", "", at(1, 1)),
        (1, "X", "1", "", "", "", "", "", at(2, 1)),
        (2, "X", "1", "Aru", "", "", "", "", at(1, 1)),
    ],
    "role_grants": [
        (1, "SECURE_LEVEL_2", "ROLE", "care", at(1, 1), None),
        (2, "care", "USER", "staying", at(1, 1), None),
        (3, "care", "USER", "leaving", at(1, 1), at(2, 1)),
        (4, "SECURE_LEVEL_1", "USER", "idle", at(1, 1), None),
    ],
    "address_reads": [
        (1, "staying", "care", 1, at(3, 1)),
        (2, "leaving", "care", 1, at(1, 15)),
        (3, "leaving", "care", 1, at(3, 2)),
        (4, "idle", "guest", 2, at(3, 3)),
    ],
    "model_columns": [
        ("raw_address", "city", "string", "The city.", [], []),
        ("mp_address", "city", "string", " ", [HASH_TAG], [("raw_address", "city")]),
        (
            "report",
            "since",
            "date",
            None,
            None,
            [("mp_address", "city"), ("gone", "city")],
        ),
    ],
}

EXPECTED = {
    "sales_rollup": [
        ("nation_year", "NORTH", "A", 2024, 2, 1, 175, 87.5),
        ("nation_year", "NORTH", "B", 2024, 1, 1, 200, 200),
        ("nation_year", None, None, 2024, 1, 1, 10, 10),
        ("region_year", "NORTH", None, 2024, 3, 2, 375, 125),
        ("region_year", None, None, 2024, 1, 1, 10, 10),
        ("region", "NORTH", None, None, 3, 2, 375, 125),
        ("region", None, None, None, 1, 1, 10, 10),
        ("year", None, None, 2024, 4, 3, 385, 96.25),
        ("total", None, None, None, 4, 3, 385, 96.25),
    ],
    "sales_trend": [
        ("NORTH", JAN, 340, 340, None, None),
        ("NORTH", FEB, 0, 340, -1, None),
        ("NORTH", MAR, 35, 375, None, None),
        (None, JAN, 0, 0, None, None),
        (None, FEB, 0, 0, None, None),
        (None, MAR, 10, 10, None, None),
    ],
    "top_customers_by_region": [
        ("NORTH", 2024, 1, 2, 1, 200, 200 / 375),
        ("NORTH", 2024, 2, 1, 2, 175, 175 / 375),
        (None, 2024, 1, 9, 1, 10, 1),
    ],
    "customer_sales_summary": [
        (1, 2, 175, day(1, 10), day(3, 10), 2, 60),
        (2, 1, 200, day(1, 20), day(1, 20), 1, None),
        (3, 0, None, None, None, 0, None),
    ],
    "cohort_retention": [
        (JAN, 0, 2, 2, 1, 340),
        (JAN, 2, 2, 1, 0.5, 35),
        (MAR, 0, 1, 1, 1, 10),
    ],
    "rolling_active_customers": [
        ("NORTH", JAN, 2, 2, 2),
        ("NORTH", MAR, 1, 2, 2),
        (None, MAR, 1, 1, 1),
    ],
    "returns_and_discounts": [
        ("HOME", JAN, 2, 150, 10, 140, 9, 50),
        ("HOME", MAR, 1, 70, 35, 35, 0, 0),
        ("AUTO", JAN, 1, 200, 0, 200, 0, 0),
        (None, MAR, 1, 10, 0, 10, 0, 0),
    ],
    "shipping_lag": [
        ("1", JAN, 2, 0, 2, 30, 30),
        ("1", MAR, 1, 1, -2, -2, -2),
        ("2", JAN, 1, 0, 5, 5, 5),
        ("2", MAR, 1, 0, 1, 1, 1),
    ],
    "late_sales_restatement": [
        (JAN, 3, 1, 290, 340, at(2, 10)),
        (MAR, 2, 0, 45, 45, at(3, 11)),
    ],
    "sales_by_region_as_of": [
        ("NORTH", JAN, 2, 340),
        ("SOUTH", MAR, 1, 35),
        (None, MAR, 1, 10),
    ],
    "sales_by_masked_prefecture": [
        ("", JAN, 1, 1, 140),
        ("", MAR, 1, 1, 35),
        (sha256(b"Aru").hexdigest(), JAN, 1, 1, 200),
        (None, MAR, 1, 1, 10),
    ],
    "sales_reconciliation": [
        (JAN, "once", 2, 290, 290),
        (FEB, "once", 1, 50, 50),
        (MAR, "once", 2, 45, 45),
        (MAR, "no_order", 1, 7, 0),
    ],
    "order_total_reconciliation": [
        (11, 30, 1, 35, "mismatch"),
        (14, 5, 0, None, "no_lines"),
    ],
    "mart_sales_screened": [
        ("NORTH", JAN, 2, 2, 7, 340, 170),
        ("NORTH", MAR, 1, 1, 1, 35, 35),
    ],
    "source_load_delays": [
        ("orders", JAN, 0, 2, 2, 2),
        ("orders", MAR, 0, 0, 0, 3),
        ("lineitem", JAN, 0, 0, 0, 2),
        ("lineitem", FEB, 1, 1, 1, 1),
        ("lineitem", MAR, 0, 3, 3, 3),
        ("customer_updates", FEB, 2, 2, 2, 1),
    ],
    "account_exposure": [(1, 3, 3, 3, 2, 1, at(3, 2)), (2, 1, 0, 0, 0, 0, None)],
    "unused_clearance": [("IDLE", 1, -1, 1)],
    "model_impact": [
        ("raw_address", "raw_address", 0),
        ("raw_address", "mp_address", 1),
        ("raw_address", "report", 2),
        ("mp_address", "mp_address", 0),
        ("mp_address", "report", 1),
    ],
    "documentation_coverage": [
        ("raw_address", 1, 1, 0, 0, 0),
        ("mp_address", 1, 0, 1, 1, 0),
        ("report", 1, 0, 0, 2, 1),
    ],
    "tag_propagation": [
        ("mp_address", "city", LEVEL_1, MASK_HASH, False, True),
        ("report", "since", LEVEL_1, MASK_HASH, True, False),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory, sample_dir):
    data_dir = tmp_path_factory.mktemp("shop")
    for table_name, rows in TABLES.items():
        write_rows(data_dir, Path(sample_dir), table_name, rows)
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_calculated_rows(spark, shop_dir, job):
    assert to_multiset(available_jobs()[job](spark, shop_dir)) == Counter(EXPECTED[job])
