"""Tests for the sales models, using synthetic rows with manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyveil.models import sales, staging
from tallyveil.operators.frames import literal_frame as frame
from tallyveil.quality.checks import run_checks
from tallyveil.quality.suite import SALES_CHECKS
from tests.support import to_tuples

JANUARY = date(1996, 1, 1)
FEBRUARY = date(1996, 2, 1)


def make_staged_orders(spark, rows):
    source_df = frame(spark, rows, "o_orderkey long, o_custkey long, o_orderdate date")
    default_exprs = "'F' AS o_orderstatus", "0 AS o_totalprice", "'' AS o_orderpriority"
    return staging.ORDERS.stage(source_df.selectExpr("*", *default_exprs))


def make_staged_lines(spark, rows):
    schema = "l_orderkey long, l_linenumber int, l_quantity int, l_extendedprice double"
    source_df = frame(spark, rows, f"{schema}, l_discount double")
    default_exprs = "0.5 AS l_tax", "'R' AS l_returnflag", "NULL AS l_shipdate"
    return staging.LINES.stage(source_df.selectExpr("*", *default_exprs))


@pytest.fixture(scope="module")
def models(spark):
    customer_rows = [(1, "A", 0), (2, "B", 1), (3, "C", 7)]
    customers_df = frame(
        spark, customer_rows, "c_custkey long, c_name string, c_nationkey int"
    )
    customers_df = customers_df.selectExpr("*", "'' AS c_mktsegment", "0 AS c_acctbal")
    nation_rows = [(0, "N", 0), (1, "M", 9)]
    staging_models = {
        "stg_customers": staging.CUSTOMERS.stage(customers_df),
        "stg_regions": frame(
            spark, [(0, "EAST")], "region_key long, region_name string"
        ),
        "stg_nations": frame(
            spark, nation_rows, "nation_key int, nation_name string, region_key int"
        ),
        "stg_orders": make_staged_orders(
            spark,
            [
                (10, 1, date(1996, 1, 31)),
                (11, 1, date(1996, 1, 1)),
                (12, 2, date(1996, 2, 29)),
                (13, 99, date(1996, 2, 1)),
                (14, 1, date(1996, 1, 15)),
                (15, None, date(1996, 2, 10)),
            ],
        ),
        "stg_lineitems": make_staged_lines(
            spark,
            [
                (10, 1, 2, 100.0, 0.1),
                (10, 1, 1, 50.0, 0.0),
                (11, None, 3, 10.01, 0.05),
                (12, 1, 1, 20.0, 0.5),
                (13, 1, 4, 40.0, None),
                (15, 1, 1, 0.01, 0.0),
                (77, 1, 1, 5.0, 0.0),
            ],
        ),
    }
    totals_df = sales.orders_with_items(
        staging_models["stg_orders"], staging_models["stg_lineitems"]
    )
    dimension_df = sales.customer_dimension(
        staging_models["stg_customers"],
        staging_models["stg_nations"],
        staging_models["stg_regions"],
    )
    fact_df = sales.order_fact(totals_df, dimension_df)
    return staging_models | {
        "int_orders_with_items": totals_df,
        "dim_customers": dimension_df,
        "fct_orders": fact_df,
        "mart_sales_by_region": sales.sales_by_region(fact_df),
    }


def test_fact_drops_orders_without_lines_and_keeps_unknown_customers(models):
    columns = "order_key", "region_name", "nation_name", *sales.ORDER_MEASURES
    assert sorted(to_tuples(models["fct_orders"].select(*columns))) == [
        (10, "EAST", "N", 2, 3, Decimal("140")),
        (11, "EAST", "N", 0, 3, Decimal("9.5095")),
        (12, None, "M", 1, 1, Decimal("10")),
        (13, None, None, 1, 4, None),
        (15, None, None, 1, 1, Decimal("0.01")),
    ]


def test_mart_keeps_null_region_and_averages_over_all_orders(models):
    assert set(to_tuples(models["mart_sales_by_region"])) == {
        ("EAST", JANUARY, 2, 1, 6, Decimal("149.5095"), Decimal("74.754750")),
        (None, FEBRUARY, 3, 2, 6, Decimal("10.01"), Decimal("3.336667")),
    }


def test_checks_fail_only_for_injected_errors(models):
    report = run_checks(models, SALES_CHECKS).collect()
    assert len(report) == 22
    assert {row[:3]: row.failures for row in report if not row.passed} == {
        ("stg_orders", "customer_key", "not_null"): 1,
        ("stg_orders", "customer_key", "relationships"): 1,
        ("stg_lineitems", "order_key", "relationships"): 1,
        ("fct_orders", "net_sales_amount", "not_null"): 1,
        ("mart_sales_by_region", "region_name", "not_null"): 1,
    }


def test_duplicate_order_doubles_totals_and_conflicting_order_joins_all_lines(spark):
    orders_df = make_staged_orders(
        spark, [(1, 5, JANUARY), (1, 5, JANUARY), (1, 6, JANUARY)]
    )
    lines_df = make_staged_lines(spark, [(1, 1, 1, 10.0, 0.0), (1, 2, 2, 20.0, 0.0)])
    totals_df = sales.orders_with_items(orders_df, lines_df).select(
        "customer_key", *sales.ORDER_MEASURES
    )
    assert sorted(to_tuples(totals_df)) == [(5, 4, 6, 60), (6, 2, 3, 30)]


def test_decimal_cast_rounds_floats_as_printed_and_nulls_invalid_values(spark):
    prices = [1.005, -2.675, float("nan"), float("inf"), 1e10]
    lines_df = make_staged_lines(spark, [(1, 1, 1, price, 0.0) for price in prices])
    assert [row.extended_price for row in lines_df.collect()] == [
        *(Decimal("1.01"), Decimal("-2.68")),
        *(None, None, None),
    ]
