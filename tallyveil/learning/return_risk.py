"""Predict the probability that an order line is returned, using logistic regression."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    max_by,
    percentile_approx,
    struct,
    when,
)

from tallyveil.learning.logistic import fit_logistic
from tallyveil.operators.frames import literal_frame, weighted_count_if
from tallyveil.operators.joins import skew_join
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.scratch import materialize

MODEL = Annotations(
    "Logistic model of returns: a row per shipping mode seen in training, and one for all others.",
    {
        "mode": "'=' and the shipping mode, 'none' for lines without one, null for unseen modes.",
        "intercept": "Log odds of a return at no discount and no quantity.",
        "per_discount": "Change in log odds per unit of discount.",
        "per_quantity": "Change in log odds per unit of quantity.",
    },
)

EVALUATION_ANNOTATIONS = Annotations(
    "How well the return model fits labelled lines, inside and outside its training period.",
    {"line_count": "Labelled lines.", "log_loss": "Mean negative log likelihood."},
)

_MODEL_SCHEMA = (
    "mode string, intercept double, per_discount double, per_quantity double"
)
_PROBABILITY_EPSILON = 1e-15


def build_line_examples(lines: DataFrame, train_before: str) -> DataFrame:
    """Build the features, label and training flag from staged lines that include ``ship_mode``."""
    is_labelled = col("return_flag").isin("R", "A", "N")
    is_before_cutoff = col("ship_date") < lit(train_before).cast("date")
    return lines.select(
        "order_key",
        "line_number",
        "ship_mode",
        expr("CAST(least(greatest(discount, 0), 1) AS decimal(12,2)) AS discount"),
        expr("CAST(coalesce(quantity, 0) AS decimal(12,2)) AS quantity"),
        when(is_labelled, col("return_flag") == "R").alias("returned"),
        coalesce(is_labelled & is_before_cutoff, lit(False)).alias("is_training"),
    )


def fit_return_model(examples: DataFrame) -> DataFrame:
    """Fit the model on the training examples and return the coefficients described by ``MODEL``.

    Lines with identical features and label are aggregated into one weighted example. This leaves
    the likelihood unchanged and scans the lines only once, regardless of the iteration count.
    """
    spark = examples.sparkSession
    training = (
        examples.filter("is_training")
        .groupBy(
            _ship_mode_category().alias("mode"), "discount", "quantity", "returned"
        )
        .count()
    )
    training = materialize(training, "training")
    num_positive, num_negative, median_quantity = training.agg(
        weighted_count_if(col("returned")),
        weighted_count_if(~col("returned")),
        percentile_approx(col("quantity").cast("double"), 0.5),
    ).first()
    if not (num_positive and num_negative):
        log_odds = math.inf if num_positive else -math.inf if num_negative else 0.0
        return literal_frame(spark, [(None, log_odds, 0.0, 0.0)], _MODEL_SCHEMA)

    features = {
        "discount": col("discount").cast("double"),
        "quantity": col("quantity") - median_quantity,
    }
    centred = training.withColumns(features).withColumnRenamed("returned", "label")
    intercepts, (per_discount, per_quantity) = fit_logistic(
        centred, "mode", list(features)
    )
    fallback = intercepts.agg(
        max_by("intercept", struct("count", "mode")).alias("intercept")
    )
    return intercepts.unionByName(fallback, allowMissingColumns=True).select(
        "mode",
        (col("intercept") - per_quantity * median_quantity).alias("intercept"),
        lit(per_discount).alias("per_discount"),
        lit(per_quantity).alias("per_quantity"),
    )


def score_lines(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``return_probability``. Unseen modes fall back to the most frequent training mode."""
    fallback = model.filter("mode IS NULL").select(struct("*")).scalar()
    intercepts = model.select("mode", "intercept")
    log_odds = expr(
        "coalesce(intercept, general.intercept)"
        " + general.per_discount * discount + general.per_quantity * quantity"
    )
    return (
        skew_join(
            examples.withColumn("mode", _ship_mode_category()),
            intercepts,
            "mode",
            "left",
        )
        .withColumn("general", fallback)
        .select(
            *examples.columns, (1 / (1 + exp(-log_odds))).alias("return_probability")
        )
    )


def log_loss(scored: DataFrame) -> DataFrame:
    """Compute training and holdout log loss, as described by ``EVALUATION_ANNOTATIONS``."""
    likelihood = expr("if(returned, return_probability, 1 - return_probability)")
    return (
        scored.filter("returned IS NOT NULL")
        .groupBy("is_training")
        .agg(
            count("*").alias("line_count"),
            avg(-log(greatest(likelihood, lit(_PROBABILITY_EPSILON)))).alias(
                "log_loss"
            ),
        )
    )


def _ship_mode_category() -> Column:
    """Encode ``ship_mode`` as a non-null category, prefixed to avoid colliding with 'none'."""
    return coalesce(concat(lit("="), "ship_mode"), lit("none"))
