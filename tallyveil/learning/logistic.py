"""Logistic regression with a few shared slopes and per-group intercepts, for any number of groups.

One-hot encoding would collect every group name to the driver. The Hessian's intercept block is
diagonal, so Newton's method eliminates the intercepts per group and collects only the slope system.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, greatest, lit, log, log1p, when

from tallyveil.operators.joins import skew_join
from tallyveil.storage.scratch import materialize

MAX_STEPS = 60
# Stop when the relative loss improvement is below this threshold for two consecutive steps.
TOLERANCE = 1e-5

_STEP_SIZES = [0.0, *(2.0**power for power in (-12, -8, -4, -2, -1, 0, 1, 2, 4))]
# A single outlier gives its slope very high curvature and therefore tiny Newton steps, so the line
# search also tries scaling up the step for one slope at a time.
_STEP_MULTIPLIERS = [16.0**power for power in range(1, 10)]


def fit_logistic(
    examples_df: DataFrame, group_col: str, feature_cols: Sequence[str]
) -> tuple[DataFrame, list[float]]:
    """Fit the model and return a (``group_col``, count, intercept) DataFrame and the slopes.

    ``examples_df`` must have ``label`` and ``count`` columns. Features should be centred on typical
    values, and ``group_col`` must not contain nulls.
    """
    positive_rate = F.sum(col("label").cast("int") * col("count")) / F.sum("count")
    intercepts_df = examples_df.groupBy(group_col).agg(
        F.sum("count").alias("examples"),
        log((positive_rate + 1e-6) / (1 - positive_rate + 1e-6)).alias("intercept"),
    )
    slopes, stalled_steps = np.zeros(len(feature_cols)), 0
    for _ in range(MAX_STEPS):
        derivatives_df = materialize(
            _compute_derivatives(
                examples_df, intercepts_df, group_col, feature_cols, slopes
            ),
            "derivatives",
        )
        direction = _slope_direction(derivatives_df, len(feature_cols))
        cross_term = sum(
            col("coupling")[i] * float(slope_step)
            for i, slope_step in enumerate(direction)
        )
        intercept_step = (-col("gradient") - cross_term) / col("curvature")
        intercept_steps_df = derivatives_df.select(
            group_col, "examples", "intercept", intercept_step.alias("move")
        )

        trials = [
            (step_size, slopes + step_size * direction) for step_size in _STEP_SIZES
        ]
        for unit_vector, multiplier in product(
            np.eye(len(feature_cols)), _STEP_MULTIPLIERS
        ):
            trials.append((1.0, slopes + direction * (1 + unit_vector * multiplier)))
        losses = _compute_trial_losses(
            skew_join(examples_df, intercept_steps_df, group_col), feature_cols, trials
        )
        step_size, slopes = trials[int(np.argmin(losses))]
        intercepts_df = intercept_steps_df.withColumn(
            "intercept", col("intercept") + step_size * col("move")
        )
        stalled_steps = (
            stalled_steps + 1
            if losses[0] - min(losses) <= TOLERANCE * (losses[0] + 0.01)
            else 0
        )
        if stalled_steps == 2:
            break
    return (
        intercepts_df.selectExpr(group_col, "examples AS count", "intercept"),
        slopes.tolist(),
    )


def _compute_derivatives(
    examples_df: DataFrame,
    intercepts_df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    slopes: np.ndarray,
) -> DataFrame:
    """Compute each group's loss gradient and Hessian with respect to its intercept and the slopes."""
    features = [col(name) for name in feature_cols]
    log_odds = col("intercept") + sum(
        x * float(slope) for x, slope in zip(features, slopes)
    )
    positive_prob = 1 / (1 + exp(-log_odds))
    negative_prob = 1 / (1 + exp(log_odds))
    residuals_df = skew_join(examples_df, intercepts_df, group_col).withColumns(
        {
            "error": col("count")
            * when(col("label"), -negative_prob).otherwise(positive_prob),
            "weight": col("count") * positive_prob * negative_prob,
        }
    )

    def weighted_sums(weight_col: str, terms: Sequence[Column]) -> Column:
        return array(*(F.sum(col(weight_col) * term) for term in terms))

    return residuals_df.groupBy(group_col, "examples", "intercept").agg(
        F.sum("error").alias("gradient"),
        (F.sum("weight") + 1e-12).alias("curvature"),
        weighted_sums("weight", features).alias("coupling"),
        weighted_sums("error", features).alias("slope_gradient"),
        weighted_sums("weight", [a * b for a, b in product(features, features)]).alias(
            "slope_curvature"
        ),
    )


def _slope_direction(derivatives_df: DataFrame, num_features: int) -> np.ndarray:
    """Compute the slopes' Newton direction using the Schur complement of the intercept block."""
    elimination_factors = [
        col("coupling")[i] / col("curvature") for i in range(num_features)
    ]
    gradient_terms = [
        col("slope_gradient")[i] - elimination_factors[i] * col("gradient")
        for i in range(num_features)
    ]
    hessian_terms = [
        col("slope_curvature")[i * num_features + j] * (1 + 1e-9 * (i == j))
        - elimination_factors[i] * col("coupling")[j]
        for i, j in product(range(num_features), repeat=2)
    ]
    totals = np.array(
        derivatives_df.agg(*map(F.sum, (*gradient_terms, *hessian_terms))).first()
    )
    hessian = totals[num_features:].reshape(num_features, num_features)
    scale = np.sqrt(np.abs(np.diag(hessian))) + 1e-100
    return (
        -np.linalg.pinv(hessian / np.outer(scale, scale))
        @ (totals[:num_features] / scale)
        / scale
    )


def _compute_trial_losses(
    df: DataFrame,
    feature_cols: Sequence[str],
    trials: Sequence[tuple[float, np.ndarray]],
) -> list[float]:
    """Compute the mean log loss of each (intercept step size, slopes) trial in a single pass."""
    trials_sql = ", ".join(
        f"array({', '.join(f'{float(value)!r}D' for value in (step_size, *slopes))})"
        for step_size, slopes in trials
    )
    terms_sql = " + ".join(
        f"trial[{i}] * {name}" for i, name in enumerate(("move", *feature_cols))
    )
    negative_margin = expr(f"if(label, -1, 1) * (intercept + {terms_sql})")
    loss = greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
    trials_df = df.selectExpr(
        "*", f"posexplode(array({trials_sql})) AS (number, trial)"
    )
    mean_losses_df = trials_df.groupBy("number").agg(
        F.sum(loss * col("count")) / F.sum("count")
    )
    return [mean_loss for _, mean_loss in sorted(mean_losses_df.collect())]
