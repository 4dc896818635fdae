"""Model training and scoring jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyveil.analytics.activity import get_regional_activity, monthly_sales
from tallyveil.learning import return_risk
from tallyveil.learning.forecast import forecast_sales
from tallyveil.learning.segments import SegmentModel, compute_rfm_features, fit_segments
from tallyveil.learning.tag_suggestions import suggest_tags
from tallyveil.models import staging
from tallyveil.models.project import ORDER_TOTALS, ComputedModels, sales_models
from tallyveil.sources.tables import Sources
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.target import Target

_log = logging.getLogger(__name__)


def customer_segments(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Cluster customers into five segments and save the model and segment assignments."""
    target = target or Target.scratch(spark)
    features_df = compute_rfm_features(
        ComputedModels(Sources(spark, source_dir))[ORDER_TOTALS.name]
    )
    fit_segments(features_df).save(target)
    segment_annotations = Annotations(
        "Each customer's buying habits and the segment that they fall into."
    )
    return target.store(
        "customer_segments",
        SegmentModel.load(target).assign(features_df),
        segment_annotations,
    )


def return_risk_model(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    train_before: str = "2024-01-01",
) -> DataFrame:
    """Train a return probability model on shipments before ``train_before`` and score every line.

    The model is saved as ``return_model``, and its log loss on the training and holdout sets as
    ``return_model_evaluation``.
    """
    target = target or Target.scratch(spark)
    source_df = Sources(spark, source_dir).read("lineitem", "l_shipmode")
    lines_df = staging.LINES.stage(source_df, "l_shipmode AS ship_mode")
    examples_df = return_risk.build_line_examples(lines_df, train_before)
    model_df = target.store(
        "return_model", return_risk.fit_return_model(examples_df), return_risk.MODEL
    )
    scored_df = return_risk.score_lines(examples_df, model_df)
    losses_df = return_risk.log_loss(scored_df)
    evaluation_df = target.store(
        "return_model_evaluation", losses_df, return_risk.EVALUATION_ANNOTATIONS
    )
    if holdout_metrics := evaluation_df.filter("NOT is_training").first():
        _log.info(
            "log loss %.4f on %d lines outside training",
            holdout_metrics.log_loss,
            holdout_metrics.line_count,
        )
    return scored_df


def regional_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit trend and seasonality to each region's monthly sales and forecast twelve months."""
    return forecast_sales(
        monthly_sales(get_regional_activity(sales_models(spark, source_dir)))
    )


def masking_tag_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the untagged columns by how likely they are to hold personal data."""
    return suggest_tags(Sources(spark, source_dir).read("model_columns"))
