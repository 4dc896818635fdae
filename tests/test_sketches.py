"""Tests comparing the approximate aggregation jobs with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import rand

from tallyveil.analytics.jobs import (
    approx_customer_counts,
    approx_order_value_quantiles,
)
from tallyveil.models.sql import FCT_ORDERS_SQL
from tallyveil.operators.frames import literal_frame as frame
from tallyveil.operators.sketches import approximate_quantiles, find_heavy_hitters
from tallyveil.quality.jobs import (
    HEAVY_HITTER_THRESHOLD,
    JOIN_KEYS,
    approx_heavy_keys,
    approx_source_profile,
)
from tests.support import run_sql, to_tuples


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_finds_heavy_hitters(reported, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key, n in exact_counts.items() if n >= 0.02 * total} <= {
        row[1] for row in reported
    }
    for _, key, estimate, total_rows in reported:
        assert total_rows == total
        assert exact_counts[key] >= 0.01 * total
        assert abs(estimate - exact_counts[key]) <= 0.005 * total


def test_customer_counts(spark, source_dir):
    query = f"""
    SELECT region_name, grain,
           CASE WHEN grain <> 'all' THEN date_trunc(grain, order_month)::DATE END,
           count(*), count(DISTINCT customer_key)
    FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain FROM ({FCT_ORDERS_SQL}))
    WHERE customer_key IS NOT NULL AND order_month IS NOT NULL
    GROUP BY ALL
    """
    exact_counts = {row[:4]: row[4] for row in to_tuples(run_sql(query, source_dir))}
    estimates = to_tuples(approx_customer_counts(spark, source_dir))
    assert Counter(row[:4] for row in estimates) == Counter(exact_counts.keys())
    for row in estimates:
        assert_close_count(row[4], exact_counts[row[:4]])


def test_order_value_quantiles(spark, source_dir):
    query = f"""
    SELECT region_name, year(order_date), list_sort(list(net_sales_amount))
    FROM ({FCT_ORDERS_SQL})
    WHERE order_date IS NOT NULL AND net_sales_amount IS NOT NULL
    GROUP BY ALL
    """
    values_by_group = {row[:2]: row[2] for row in to_tuples(run_sql(query, source_dir))}
    quantiles = to_tuples(approx_order_value_quantiles(spark, source_dir))
    assert Counter(row[:3] for row in quantiles) == Counter(
        (*group, percentile) for group in values_by_group for percentile in (50, 90, 99)
    )
    for region, year, percentile, count, value in quantiles:
        sorted_values = values_by_group[region, year]
        ranks = range(
            bisect_left(sorted_values, value) + 1,
            bisect_right(sorted_values, value) + 1,
        )
        assert count == len(sorted_values)
        assert any(
            abs(rank - count * percentile / 100) <= 0.005 * count + 1 for rank in ranks
        )


def test_quantiles_return_input_values_beyond_double_precision(spark):
    values = [Decimal("1234567890123456789.0001") * n for n in range(1, 4)]
    df = frame(
        spark, [(None, value) for value in values], "kind string, amount decimal(36,4)"
    )
    quantiles_df = approximate_quantiles(df, ["kind"], "amount", [50, 99])
    assert set(to_tuples(quantiles_df)) == {
        (None, 50, 3, values[1]),
        (None, 99, 3, values[2]),
    }


def test_heavy_keys(spark, source_dir):
    reported = to_tuples(approx_heavy_keys(spark, source_dir))
    for name, key in JOIN_KEYS.items():
        query = f"SELECT {key}, count(*) FROM src_{name} WHERE {key} IS NOT NULL GROUP BY ALL"
        exact_counts = dict(to_tuples(run_sql(query, source_dir)))
        assert_finds_heavy_hitters(
            [row for row in reported if row[0] == key], exact_counts
        )


def test_heavy_hitter_threshold_boundaries_with_many_rare_keys(spark):
    keys = [-1] * 2_000 + [-2] * 999 + list(range(97_001))
    random.Random(3).shuffle(keys)
    df = frame(spark, [(key,) for key in keys], "key long").repartition(9, rand(1))
    assert_finds_heavy_hitters(
        to_tuples(find_heavy_hitters(df, "key", HEAVY_HITTER_THRESHOLD)), Counter(keys)
    )


def test_source_profile(spark, source_dir):
    profile = to_tuples(approx_source_profile(spark, source_dir))
    assert Counter(row[0] for row in profile) == {
        "src_customer": 6,
        "src_orders": 8,
        "src_lineitem": 11,
        "src_address": 9,
    }
    for table, column, *counts, estimate in profile:
        values = run_sql(f"SELECT {column} FROM {table}", source_dir)[0].to_pylist()
        assert counts == [len(values), values.count(None), values.count("")]
        assert_close_count(estimate, len(set(values) - {None}))
