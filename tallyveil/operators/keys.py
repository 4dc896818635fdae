"""Look up a batch's keys in a large table, at a cost that scales with the batch size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyveil.operators.joins import skew_join
from tallyveil.storage.scratch import materialize

# Number of buckets to split the key range into, and the maximum number of ranges in the filter.
RANGE_BUCKETS = 1024
MAX_RANGES = 16


class KeySet:
    """The distinct non-null values of the integer column ``key`` in ``df``.

    The keys are materialized so that Spark knows their size. It broadcasts a small key set without
    shuffling the table, and otherwise shuffles both sides.
    """

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self.frame = materialize(df.select(key).dropna().distinct(), "keys")
        self._in_range = _build_range_filter(self.frame, key)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the keys in this set, with data skipping on files sorted by the key."""
        return skew_join(df.filter(self._in_range), self.frame, self.key, "left_semi")


def _build_range_filter(keys: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate that covers all keys and excludes the widest gaps."""
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket_width = (max_key - min_key) // RANGE_BUCKETS + 1
    buckets_df = keys.groupBy(expr(f"{key} div {bucket_width}")).agg(
        F.min(key), F.max(key)
    )
    _, mins, maxes = zip(*sorted(buckets_df.collect()))
    gaps = sorted(
        ((mins[i] - maxes[i - 1], i) for i in range(1, len(mins))), reverse=True
    )
    split_indices = sorted(
        i for gap, i in gaps[: MAX_RANGES - 1] if gap > 4 * bucket_width
    )
    ranges = zip([0, *split_indices], [*split_indices, len(mins)])
    return expr(
        " OR ".join(
            f"{key} BETWEEN {mins[start]}L AND {maxes[end - 1]}L"
            for start, end in ranges
        )
    )
