"""Bounded, deterministic sampling of training data and the optimiser shared by the small models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, create_map, lit, shiftrightunsigned, xxhash64

from tallyveil.errors import TallyveilError

MAX_CLASSES = 500


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising an error rather than truncating if they exceed ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TallyveilError(f"there are more than {max_rows} {description}")
    return rows


def deterministic_uniform(key: str, salt: str) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(key, lit(salt)), 11) / float(1 << 53)


def sample_rows(
    df: DataFrame, key: str, size: int, classes: str | None = None
) -> DataFrame:
    """Sample up to ``size`` rows with the lowest key hashes, regardless of partitioning.

    If ``classes`` names a non-null column, the sample is stratified with an equal quota per class.
    Thresholds are computed from the keys alone and applied as a filter, so no text is shuffled.
    """
    label = col(classes) if classes else lit("all")
    key_hash = deterministic_uniform(key, "sample")
    hashes = df.select(label.alias("label"), key_hash.alias("draw"))
    class_counts = dict(
        collect_at_most(hashes.groupBy("label").count(), MAX_CLASSES, "classes")
    )
    quota = size // max(1, len(class_counts))
    if all(total <= quota for total in class_counts.values()):
        return df

    thresholds = {
        name: (1.2 * quota + 50) / total for name, total in class_counts.items()
    }
    candidates = hashes.filter(col("draw") < _lookup(thresholds, col("label")))
    cumulative_counts = Counter()
    for name, value, count in sorted(
        candidates.groupBy("label", "draw").count().collect()
    ):
        cumulative_counts[name] += count
        if cumulative_counts[name] > quota:
            thresholds[name] = min(thresholds[name], value)
    return df.filter(key_hash < _lookup(thresholds, label))


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_parameters: np.ndarray,
    num_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise an objective with Adam, clipping the parameters to ``lower_bound`` at each step."""
    parameters = initial_parameters.astype(float)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(parameters)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters = np.maximum(parameters - learning_rate * update, lower_bound)
    return parameters


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


def _lookup(mapping: dict[str, float], key: Column) -> Column:
    return create_map(*(lit(part) for entry in mapping.items() for part in entry))[key]
