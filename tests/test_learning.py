"""Test fitted models against brute-force reference fits and held-out data."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from tallyveil.learning import jobs, return_risk
from tallyveil.learning.forecast import forecast_sales
from tallyveil.learning.segments import SegmentModel, fit_segments
from tallyveil.learning.tag_suggestions import suggest_tags
from tallyveil.masking.declared import (
    find_declaration_problems,
    masking_tags,
    tag_settings,
)
from tallyveil.models.sql import ORDERS_WITH_ITEMS_SQL
from tallyveil.operators.frames import literal_frame as frame
from tallyveil.sources.tables import Sources
from tests.support import assert_matches_sql, to_tuples

RFM_SCHEMA = "customer_key long, recency_days int, order_count long, net_sales_amount decimal(38,4)"
EXAMPLES_SCHEMA = (
    "ship_mode string, discount decimal(12,2), quantity decimal(12,2), returned boolean, "
    "is_training boolean"
)

RFM_SQL = f"""
SELECT customer_key, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
       count(*) AS order_count, sum(net_sales_amount) AS net_sales_amount
FROM ({ORDERS_WITH_ITEMS_SQL})
WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND net_sales_amount IS NOT NULL
GROUP BY customer_key
"""

EXAMPLES_SQL = """
SELECT l_orderkey AS order_key, l_linenumber AS line_number, l_shipmode AS ship_mode,
       least(greatest(coalesce(l_discount, 0), 0), 1)::DECIMAL(12,2) AS discount,
       coalesce(l_quantity, 0)::DECIMAL(12,2) AS quantity,
       CASE l_returnflag WHEN 'R' THEN true WHEN 'A' THEN false WHEN 'N' THEN false END AS returned,
       coalesce(returned IS NOT NULL AND l_shipdate < '2024-01-01', false) AS is_training
FROM src_lineitem
"""


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_min_clustering_cost(points, restarts=60):
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(restarts):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < 5:
            min_sq_dist = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_sq_dist / min_sq_dist.sum())]
            )
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def compute_min_log_loss(training):
    """Minimize log loss on unaggregated line items using Newton's method with step halving."""
    one_hot_modes = pd.get_dummies(training.ship_mode, dummy_na=True)
    features = np.column_stack(
        [training.discount, training.quantity, one_hot_modes]
    ).astype(float)
    signed_features = (
        features * np.where(training.returned.astype(bool), 1, -1)[:, None]
    )
    weights = np.zeros(features.shape[1])

    def loss(candidate_weights):
        return np.logaddexp(0, -signed_features @ candidate_weights).mean()

    for _ in range(100):
        error_probs = np.exp(-np.logaddexp(0, signed_features @ weights))
        hessian = signed_features.T @ (
            signed_features * (error_probs * (1 - error_probs))[:, None]
        )
        step = np.linalg.solve(
            hessian + 1e-9 * np.eye(len(weights)), signed_features.T @ error_probs
        )
        weights = min((weights + step / 2**halvings for halvings in range(8)), key=loss)
    return loss(weights)


def assert_near_optimal_log_loss(scored):
    training = scored[scored.is_training]
    training_loss = log_loss(
        training.returned.astype(bool), training.return_probability
    )
    assert training_loss <= 1.01 * compute_min_log_loss(training)


@pytest.mark.parametrize("data", ["larger_sample_dir", "awkward_dir"])
def test_segments_have_near_optimal_clustering_cost(spark, target, request, data):
    source_dir = request.getfixturevalue(data)
    result = jobs.customer_segments(spark, source_dir, target)
    assert_matches_sql(result.drop("segment"), RFM_SQL, source_dir)

    pdf = result.toArrow().to_pandas()
    log_sales = np.log1p(pdf.net_sales_amount.astype(float).clip(lower=0))
    points = np.column_stack([pdf.recency_days, np.log(pdf.order_count), log_sales])
    assert SegmentModel.load(target).means == pytest.approx(points.mean(axis=0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array([points[pdf.segment == n].mean(axis=0) for n in range(5)])
    distances = squared_distances(points, centroids)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert distances[
        pdf.index, pdf.segment
    ].sum() <= 1.25 * compute_min_clustering_cost(points)


def test_segments_are_independent_of_row_order_and_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (
            key,
            rng.randrange(400),
            rng.randrange(1, 30),
            Decimal(rng.randrange(-50, 9000)),
        )
        for key in range(300)
    ]
    shuffled = frame(spark, rng.sample(rows, len(rows)), RFM_SCHEMA).repartition(7)
    assert fit_segments(frame(spark, rows, RFM_SCHEMA)) == fit_segments(shuffled)


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_assigns_one_segment_per_distinct_point_up_to_k(spark, distinct_points):
    recencies = [0, 1, 2, 3, 100_000][:distinct_points] + [0] * 500
    customers = frame(
        spark,
        [(n, days, 1, Decimal(5)) for n, days in enumerate(recencies)],
        RFM_SCHEMA,
    )
    segments = fit_segments(customers).assign(customers).select("segment").distinct()
    assert sorted(to_tuples(segments)) == [(n,) for n in range(distinct_points)]


@pytest.mark.parametrize("data", ["larger_sample_dir", "awkward_dir"])
def test_return_model_reaches_near_optimal_log_loss(spark, target, request, data):
    source_dir = request.getfixturevalue(data)
    result = jobs.return_risk_model(spark, source_dir, target)
    assert_matches_sql(result.drop("return_probability"), EXAMPLES_SQL, source_dir)

    scored = result.toArrow().to_pandas()
    assert scored.return_probability.between(0, 1).all()
    assert_near_optimal_log_loss(scored)
    held_out = scored[~scored.is_training & scored.returned.notna()]
    metrics = target.read("return_model_evaluation").where("NOT is_training").first()
    assert metrics.line_count == len(held_out)
    assert metrics.log_loss == pytest.approx(
        log_loss(held_out.returned.astype(bool), held_out.return_probability)
    )


def test_return_model_handles_outliers_and_single_class_or_unseen_ship_modes(spark):
    rng = random.Random(2)
    quantities = [rng.randrange(100) for _ in range(2000)]
    rows = [
        ("VAN", Decimal(0), Decimal(n), rng.random() < n / 100, True)
        for n in quantities
    ]
    rows += [("VAN", Decimal(0), Decimal(9_999_999_999), True, True)]
    rows += [(None, Decimal(0), Decimal(90), False, True)] * 100
    rows += [("DRONE", Decimal(0), Decimal(50), None, False)]
    examples = frame(spark, rows, EXAMPLES_SCHEMA)
    scored = return_risk.score_lines(examples, return_risk.fit_return_model(examples))
    assert_near_optimal_log_loss(scored.toArrow().to_pandas())
    assert 0.01 < scored.where("ship_mode = 'DRONE'").first().return_probability < 0.99


@pytest.mark.parametrize(
    ("label", "is_training", "expected"),
    [(True, True, 1), (False, True, 0), (True, False, 0.5)],
)
def test_return_model_predicts_base_rate_without_both_classes(
    spark, label, is_training, expected
):
    one = Decimal(1)
    rows = [("VAN", one, one, label, is_training), (None, one, one, not label, False)]
    examples = frame(spark, rows, EXAMPLES_SCHEMA)
    scored = return_risk.score_lines(examples, return_risk.fit_return_model(examples))
    assert to_tuples(scored.select("return_probability")) == [(expected,)] * 2


def test_forecast_extrapolates_exact_trend_and_seasonality(spark):
    def compute_sales(year, month):
        return 10 * (12 * (year - 2022) + month) + (500 if month == 12 else 0)

    months = [(year, month) for year in (2022, 2023) for month in (1, 6, 12)]
    rows = [(None, date(*month, 1), Decimal(compute_sales(*month))) for month in months]
    schema = "region_name string, order_month date, net_sales_amount decimal(38,4)"
    forecast = forecast_sales(frame(spark, rows, schema)).collect()
    assert {row.forecast_month: row.forecast_amount for row in forecast} == {
        date(2024, month, 1): (
            pytest.approx(compute_sales(2024, month)) if month in (1, 6, 12) else None
        )
        for month in range(1, 13)
    }


def test_suggestions_recover_held_out_tags(spark, larger_sample_dir):
    columns = Sources(spark, larger_sample_dir).read("model_columns")
    is_held_out = (size(masking_tags()) > 0) & (
        F.hash("model_name", "column_name") % 4 == 0
    )
    ground_truth = columns.where(is_held_out).select(
        "model_name", "column_name", masking_tags()[0]["tag_name"].alias("true_tag")
    )
    suggestions = suggest_tags(
        columns.withColumn("tag_settings", when(~is_held_out, col("tag_settings")))
    )
    pdf = (
        suggestions.join(ground_truth, ["model_name", "column_name"], "left")
        .toArrow()
        .to_pandas()
    )

    assert len(pdf) == columns.where(is_held_out | (size(masking_tags()) == 0)).count()
    assert (
        pdf["rank"] == pdf.tag_probability.rank(method="min", ascending=False)
    ).all()
    held_out = pdf[pdf.true_tag.notna()]
    untagged = pdf[pdf.true_tag.isna()]
    ranked_higher = held_out["rank"].to_numpy()[:, None] < untagged["rank"].to_numpy()
    assert ranked_higher.mean() > 0.75
    assert (held_out.suggested_tag_name == held_out.true_tag).mean() > 0.8


@pytest.mark.parametrize(
    "job",
    [jobs.customer_segments, jobs.return_risk_model, jobs.masking_tag_suggestions],
)
def test_empty_sources_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("data", ["larger_sample_dir", "awkward_dir"])
def test_suggested_tags_are_valid_declarations(spark, request, data):
    suggestions = jobs.masking_tag_suggestions(spark, request.getfixturevalue(data))
    tag_columns = col("suggested_tag_name"), col("suggested_tag_value")
    declarations = suggestions.where(tag_columns[0].isNotNull()).select(
        "*", tag_settings(*tag_columns)
    )
    assert find_declaration_problems(declarations).isEmpty()
    assert (
        declarations.count()
        == suggestions.where("coalesce(data_type, 'string') = 'string'").count()
    )


def test_return_model_fits_high_cardinality_ship_modes_and_separable_data(spark):
    examples = spark.range(20_000).selectExpr(
        "string(id % 5000) AS ship_mode",
        "CAST(0 AS decimal(12,2)) AS discount",
        "CAST(id div 5000 AS decimal(12,2)) AS quantity",
        "id div 5000 > id % 5000 % 3 AS returned",
        "true AS is_training",
    )
    scored = return_risk.score_lines(examples, return_risk.fit_return_model(examples))
    assert return_risk.log_loss(scored).first().log_loss < 0.001
