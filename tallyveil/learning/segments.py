"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, datediff, expr, lit

from tallyveil.functions.money import total
from tallyveil.operators.frames import cached, literal_frame
from tallyveil.session import map_concurrently
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import Target

FEATURES = (
    "double(recency_days)",
    "ln(order_count)",
    "ln(1 + greatest(net_sales_amount, 0))",
)
MODEL_TABLE = "customer_segment_model"

# K-means converges to a local optimum, so run it with several seeds and keep the best fit.
RESTARTS = 4

# A fit has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01

POINTS_PER_TASK = 200_000
MIN_TASKS = 4

_MODEL_ANNOTATIONS = Annotations(
    "Scaling and centres of the customer segments, over recency, frequency and value.",
    {
        "means": "Mean of each feature.",
        "deviations": "Standard deviation of each feature; 0 if it is constant.",
        "centres": "The scaled centre of each segment, in order of segment number.",
    },
)


@dataclass(frozen=True)
class SegmentModel:
    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    def point(self) -> list[Column]:
        """Return the feature columns, standardised to zero mean and unit variance."""
        return [
            (expr(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid."""
        if not self.centres:
            return customers.withColumn("segment", lit(None).cast("int"))
        features = self.point()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centroid))
                for centroid in self.centres
            )
        )
        nearest_index = array_position(distances, array_min(distances)) - 1
        return customers.withColumn("segment", nearest_index.cast("int"))

    def save(self, target: Target) -> None:
        schema = "means array<double>, deviations array<double>, centres array<array<double>>"
        model_df = literal_frame(
            target.spark, [(self.means, self.deviations, self.centres)], schema
        )
        target.write_table(MODEL_TABLE, model_df, _MODEL_ANNOTATIONS)

    @classmethod
    def load(cls, target: Target) -> SegmentModel:
        return cls(*target.read(MODEL_TABLE).first())


def compute_rfm_features(order_totals: DataFrame) -> DataFrame:
    """Compute each customer's recency, order count and net sales as of the latest order date."""
    valid_orders = order_totals.dropna(
        subset=["customer_key", "order_date", "net_sales_amount"]
    )
    customers = valid_orders.groupBy("customer_key").agg(
        F.max("order_date").alias("last_order"),
        F.count("*").alias("order_count"),
        total("net_sales_amount").alias("net_sales_amount"),
    )
    customers = materialize(customers, "habits")
    recency = datediff(customers.agg(F.max("last_order")).scalar(), "last_order")
    return customers.select(
        "customer_key", recency.alias("recency_days"), "order_count", "net_sales_amount"
    )


def fit_segments(customers: DataFrame, num_segments: int = 5) -> SegmentModel:
    """Cluster all customers. The model is independent of input row order and partitioning."""
    num_customers, scaler = _fit_scaler(customers)
    if not num_customers:
        return scaler
    # Initialisation samples by partition and row position, so derive both from the key alone.
    features_df = (
        customers.repartition(
            max(num_customers // POINTS_PER_TASK, MIN_TASKS), "customer_key"
        )
        .sortWithinPartitions("customer_key")
        .select(array_to_vector(array(*scaler.point())).alias("features"))
    )

    def fit_with_seed(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=num_segments, seed=seed, initSteps=4, maxIter=100, tol=TOLERANCE
        ).fit(features_df)
        centroids = sorted(
            [_round_for_determinism(x) for x in centroid]
            for centroid in model.clusterCenters()
        )
        return _round_for_determinism(model.summary.trainingCost), centroids

    with cached(features_df):
        _, centroids = min(
            map_concurrently(customers.sparkSession, fit_with_seed, range(RESTARTS))
        )
    return SegmentModel(scaler.means, scaler.deviations, centroids)


def _fit_scaler(customers: DataFrame) -> tuple[int, SegmentModel]:
    count, means, stddevs = customers.agg(
        F.count("*"),
        array(*(expr(f"coalesce(avg({x}), 0)") for x in FEATURES)),
        array(
            *(expr(f"if(min({x}) < max({x}), stddev_pop({x}), 0)") for x in FEATURES)
        ),
    ).first()
    return count, SegmentModel(
        [_round_for_determinism(x) for x in means],
        [_round_for_determinism(x) for x in stddevs],
    )


def _round_for_determinism(value: float) -> float:
    """Round to 10 significant digits, since later digits depend on the summation order."""
    return float(f"{value:.10g}")
