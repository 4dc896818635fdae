"""Column-level data quality checks and a runner that reports their results."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from tallyveil.operators.frames import aggregate_to_rows, weighted_count_if, union_all
from tallyveil.operators.joins import flag_matches, skew_join, find_unmatched_keys

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for single-column checks. All checks except ``NotNull`` ignore nulls."""

    name: ClassVar[str]
    model: str
    column: str

    @abstractmethod
    def mark_bad(
        self, counts_df: DataFrame, models: Models
    ) -> tuple[DataFrame, Column]:
        """Return the (``value``, ``count``) rows and a predicate matching the invalid values."""

    def failures(self, is_invalid: Column) -> Column:
        """Return an aggregate expression that counts failures from the value counts."""
        return weighted_count_if(is_invalid)


@dataclass(frozen=True)
class ValueCheck(Check):
    """A check that validates each value independently."""

    @abstractmethod
    def is_bad(self, value: Column) -> Column:
        """Return a predicate that is true when the value fails the check."""

    def mark_bad(
        self, counts_df: DataFrame, models: Models
    ) -> tuple[DataFrame, Column]:
        return counts_df, self.is_bad(col("value"))

    def violations(self, models: Models) -> DataFrame:
        """Return the model's rows that fail the check."""
        return models[self.model].filter(self.is_bad(col(self.column)))


@dataclass(frozen=True)
class NotNull(ValueCheck):
    name = "not_null"

    def is_bad(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    name = "accepted_values"
    accepted: Sequence[str]

    def is_bad(self, value: Column) -> Column:
        return ~value.isin(*self.accepted)


@dataclass(frozen=True)
class InRange(ValueCheck):
    name = "in_range"
    least: int
    greatest: int

    def is_bad(self, value: Column) -> Column:
        return ~value.between(self.least, self.greatest)


@dataclass(frozen=True)
class Unique(Check):
    """Uniqueness check. Each duplicated value counts as one failure, however often it occurs."""

    name = "unique"

    def mark_bad(
        self, counts_df: DataFrame, models: Models
    ) -> tuple[DataFrame, Column]:
        return counts_df, expr("value IS NOT NULL AND count > 1")

    def failures(self, is_invalid: Column) -> Column:
        return count_if(is_invalid)

    def violations(self, models: Models) -> DataFrame:
        """Return (key_value, occurrences) for each duplicated value."""
        df, is_invalid = self.mark_bad(
            _value_counts(models[self.model], self.column), models
        )
        return df.filter(is_invalid).toDF("key_value", "occurrences")


@dataclass(frozen=True)
class Relationship(Check):
    """Foreign key check against ``field`` in the ``parent`` model (default: same column name)."""

    name = "relationships"
    parent: str
    field: str | None = None

    def mark_bad(
        self, counts_df: DataFrame, models: Models
    ) -> tuple[DataFrame, Column]:
        match_col = f"in_{self.parent}_{self.field or self.column}"
        parent_df = self._parent_keys(models).toDF("value").distinct()
        joined_df = counts_df.join(
            parent_df.withColumn(match_col, lit(True)), "value", "left"
        )
        return joined_df, expr(f"value IS NOT NULL AND {match_col} IS NULL")

    def violations(self, models: Models) -> DataFrame:
        """Return the model's rows whose foreign key has no match in the parent."""
        return skew_join(
            models[self.model], self._orphans(models), self.column, "left_semi"
        )

    def flagged(self, models: Models, flag_col: str) -> DataFrame:
        """Return all the model's rows with a boolean ``flag_col`` that is true for violations."""
        return flag_matches(
            models[self.model], self._orphans(models), self.column, flag_col
        )

    def _orphans(self, models: Models) -> DataFrame:
        return find_unmatched_keys(
            models[self.model], self._parent_keys(models), self.column
        )

    def _parent_keys(self, models: Models) -> DataFrame:
        return models[self.parent].select(
            col(self.field or self.column).alias(self.column)
        )


def run_checks(models: Models, checks: Iterable[Check]) -> DataFrame:
    """Return one row per check from a single query plan, so a failed check never blocks another.

    Columns: model_name, column_name, check_name, row_count, checked_rows (non-null rows),
    failures, bad_values (distinct) and passed. Checks on the same column share one scan and one
    aggregation, and only distinct values are joined. Columns with only ``NotNull`` checks reuse
    the aggregation of another column in the same model.
    """
    by_column = defaultdict(list)
    null_checks = defaultdict(list)
    for check in checks:
        by_column[check.model, check.column].append(check)
    for (model, column), group in list(by_column.items()):
        if all(isinstance(check, NotNull) for check in group):
            null_checks[model] += by_column.pop((model, column))
    report_dfs = [
        _check_values(models, group, null_checks.pop(model, []))
        for (model, _), group in by_column.items()
    ]
    report_dfs += [
        _check_not_null(models[model], group) for model, group in null_checks.items()
    ]
    return union_all(report_dfs).withColumn("passed", col("failures") == 0)


def _check_values(
    models: Models, checks: Sequence[Check], null_checks: Sequence[Check]
) -> DataFrame:
    aggs = [
        count(check.column).alias(f"present_{i}") for i, check in enumerate(null_checks)
    ]
    counts_df = _value_counts(models[checks[0].model], checks[0].column, *aggs)
    row_count = weighted_count_if(lit(True))
    checked_rows = weighted_count_if(col("value").isNotNull())
    results = [
        _not_null_result(check, row_count, weighted_count_if(lit(True), f"present_{i}"))
        for i, check in enumerate(null_checks)
    ]
    for check in checks:
        counts_df, is_invalid = check.mark_bad(counts_df, models)
        results.append(
            _result_struct(
                check,
                row_count,
                checked_rows,
                check.failures(is_invalid),
                count_if(is_invalid),
            )
        )
    return aggregate_to_rows(counts_df, results)


def _check_not_null(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    results = (
        _not_null_result(check, count("*"), count(check.column)) for check in checks
    )
    return aggregate_to_rows(df, results)


def _not_null_result(check: Check, row_count: Column, non_nulls: Column) -> Column:
    return _result_struct(
        check,
        row_count,
        non_nulls,
        row_count - non_nulls,
        F.least(row_count - non_nulls, lit(1)),
    )


def _result_struct(
    check: Check,
    row_count: Column,
    checked_rows: Column,
    failures: Column,
    bad_values: Column,
) -> Column:
    return struct(
        lit(check.model).alias("model_name"),
        lit(check.column).alias("column_name"),
        lit(check.name).alias("check_name"),
        row_count.alias("row_count"),
        checked_rows.alias("checked_rows"),
        failures.alias("failures"),
        bad_values.alias("bad_values"),
    )


def _value_counts(df: DataFrame, column: str, *aggs: Column) -> DataFrame:
    return df.groupBy(col(column).alias("value")).agg(count("*").alias("count"), *aggs)
