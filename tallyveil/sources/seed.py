"""Parse the numbered lines of CSV files with headers into typed rows.

Spark's CSV reader silently repairs malformed quoting, and its type inference turns ``0042`` into
42. To avoid both, each line is validated and split with regular expressions in the JVM. Multiline
records are not supported, so a malformed record cannot affect adjacent ones.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract_all,
    split,
    translate,
    when,
)

from tallyveil.errors import SourceError
from tallyveil.functions.text import identifier
from tallyveil.session import run_concurrently
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.target import Target

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep very long fields from growing the backtracking stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_DIGITS_PATTERN = "[0-9]{1,18}"
_LEAP_YEAR_PATTERN = (
    "(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
)
_MONTH_DAY_PATTERN = (
    "(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
    "|(?:0[13578]|1[02])-31)"
)

# Validation patterns for every type except string and decimal.
_TYPE_PATTERNS = {
    "bigint": f"-?{_DIGITS_PATTERN}",
    "unsigned": _DIGITS_PATTERN,
    "boolean": "(?i:true|false)",
    "date": f"[0-9]{{4}}-{_MONTH_DAY_PATTERN}|{_LEAP_YEAR_PATTERN}-02-29",
}

REJECT_ANNOTATIONS = Annotations(
    "CSV records that the seed load refused. The text is unmasked.",
    {
        "file_id": "The path of the file that holds the record, or its number in an archive.",
        "line_no": "Line within the file, from 1.",
        "reason": "bad_quoting, field_count, or bad_ and the name of a mistyped column.",
        "line_text": "The record as it was written.",
    },
)


@dataclass(frozen=True)
class Seed:
    """A table loaded from CSV. Columns are matched by position.

    Supported types are ``string``, ``bigint``, ``unsigned`` (a bigint written without a sign),
    ``decimal(p,s)``, ``date`` (ISO) and ``boolean``. Values that would be rounded are rejected.
    """

    name: str
    columns: Mapping[str, str]
    annotations: Annotations = field(default_factory=Annotations)

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    @property
    def field_patterns(self) -> list[str]:
        return [_field_pattern(data_type) for data_type in self.columns.values()]


def parse_seed_fields(
    lines_df: DataFrame, seed: Seed, *passthrough_columns: str
) -> DataFrame:
    """Parse valid records into unquoted, untrimmed string columns. Empty fields become null."""
    text = col("line_text")
    fields = when(
        text.contains('"'),
        regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    ).otherwise(split(text, ","))
    valid_df = _records(lines_df).filter(_matches_field_patterns(seed.field_patterns))
    # Exploding a one-element array blocks predicate pushdown, which would split each line again.
    fields_df = valid_df.select(
        *passthrough_columns, explode(array(fields)).alias("_fields")
    )
    return fields_df.selectExpr(
        *passthrough_columns,
        *(
            f"{_unquote_sql(f'_fields[{position}]')} AS {identifier(name)}"
            for position, name in enumerate(seed.columns)
        ),
    )


def seed_rows(lines_df: DataFrame, seed: Seed) -> DataFrame:
    """Return one typed row per valid record, keeping duplicates."""
    typed_columns = [
        col(identifier(name)).cast("bigint" if data_type == "unsigned" else data_type)
        for name, data_type in seed.columns.items()
    ]
    return parse_seed_fields(lines_df, seed).select(typed_columns)


def find_seed_rejects(lines_df: DataFrame, seed: Seed) -> DataFrame:
    """Return the records ``seed_rows`` rejects, with file, line number and first failure reason."""
    patterns = seed.field_patterns
    untyped_patterns = [_FIELD_PATTERN] * len(patterns)
    reason = when(
        ~_matches_field_patterns([f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"]),
        "bad_quoting",
    ).when(~_matches_field_patterns(untyped_patterns), "field_count")
    for position, name in enumerate(seed.columns, start=1):
        if patterns[position - 1] != _FIELD_PATTERN:
            partially_typed_patterns = patterns[:position] + untyped_patterns[position:]
            reason = reason.when(
                ~_matches_field_patterns(partially_typed_patterns), f"bad_{name}"
            )
    invalid_df = _records(lines_df).filter(~_matches_field_patterns(patterns))
    return invalid_df.select("file_id", "line_no", reason.alias("reason"), "line_text")


def quarantine_rejects(lines_df: DataFrame, seed: Seed, target: Target) -> DataFrame:
    """Store the rejected records in the target's quarantine area and return them."""
    rejects_df = find_seed_rejects(lines_df, seed).withColumn(
        "file_id", col("file_id").cast("string")
    )
    return target.area("quarantine").store(
        f"{seed.name}_rejects", rejects_df, REJECT_ANNOTATIONS
    )


def load_seed(lines_df: DataFrame, seed: Seed, target: Target) -> DataFrame:
    """Overwrite the seed table and its quarantine table, and return the stored seed table."""
    seed_df, _ = run_concurrently(
        target.spark,
        lambda: target.store(seed.name, seed_rows(lines_df, seed), seed.annotations),
        lambda: quarantine_rejects(lines_df, seed, target),
    )
    return seed_df


def infer_types(
    lines_df: DataFrame,
    seed: Seed,
    overrides: Mapping[str, str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Infer each column's type from all valid records.

    ``needs_override`` flags a column that would be loaded as a number and lose leading zeros.
    ``per`` lists columns of ``lines_df``, such as ``file_id``, to group the report by.
    """
    unpivoted_df = parse_seed_fields(lines_df, seed, *per).unpivot(
        list(per), [identifier(name) for name in seed.columns], "column_name", "value"
    )
    value = col("value")
    stats_df = unpivoted_df.groupBy(*per, "column_name").agg(
        count(value).alias("value_count"),
        when(bool_and(value.rlike(rf"\A-?{_DIGITS_PATTERN}\z")), "bigint")
        .otherwise("string")
        .alias("inferred_type"),
        count_if(value.rlike(r"\A0[0-9]++\z")).alias("zero_led_values"),
    )
    resolved_type = coalesce(
        *(
            when(col("column_name") == name, data_type)
            for name, data_type in overrides.items()
        ),
        col("inferred_type"),
    )
    return stats_df.select(
        *per,
        "column_name",
        "value_count",
        "inferred_type",
        resolved_type.alias("resolved_type"),
        "zero_led_values",
        ((resolved_type != "string") & (col("zero_led_values") > 0)).alias(
            "needs_override"
        ),
    )


def infer_seed(lines_df: DataFrame, name: str, overrides: Mapping[str, str]) -> Seed:
    """Infer a seed's schema: column names from the shared header, types from the values."""
    normalized_header = translate("line_text", '\ufeff"', "")
    headers = (
        lines_df.filter("line_no = 1").select(normalized_header).distinct().head(2)
    )
    if len(headers) != 1:
        raise SourceError(f"the files of seed {name} must share one header")
    column_names = headers[0][0].split(",")
    if len(set(column_names)) < len(column_names):
        raise SourceError(f"the header of seed {name} repeats a column")
    for column, data_type in overrides.items():
        _field_pattern(data_type)
        if column not in column_names:
            raise SourceError(f"seed {name} has no column {column} to override")
    string_seed = Seed(name, dict.fromkeys(column_names, "string"))
    types_df = infer_types(lines_df, string_seed, overrides).select(
        "column_name", "resolved_type"
    )
    return replace(
        string_seed,
        columns={**string_seed.columns, **overrides, **dict(types_df.collect())},
    )


def _field_pattern(data_type: str) -> str:
    """Return a regex matching valid quoted or unquoted fields of the given type."""
    if data_type == "string":
        return _FIELD_PATTERN
    value_pattern = _TYPE_PATTERNS.get(data_type)
    if decimal_match := re.fullmatch(r"decimal\((\d+), ?(\d+)\)", data_type):
        precision, scale = map(int, decimal_match.groups())
        if scale <= precision and 0 < precision <= 38:
            integer_pattern = f"(?=[0-9])0*+[0-9]{{0,{precision - scale}}}"
            value_pattern = rf"-?{integer_pattern}(?:\.(?=[0-9])[0-9]{{0,{scale}}}0*+)?"
    if value_pattern is None:
        raise SourceError(f"a seed column cannot have the type {data_type}")
    return f'(?:{value_pattern}|"(?:{value_pattern})?"|)'


def _records(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_no IS DISTINCT FROM 1 AND line_text <> ''")


def _matches_field_patterns(field_patterns: Sequence[str]) -> Column:
    return col("line_text").rlike(rf"\A{','.join(field_patterns)}\z")


def _unquote_sql(field_sql: str) -> str:
    unquoted = (
        f"""replace(substring({field_sql}, 2, length({field_sql}) - 2), '""', '"')"""
    )
    return f"""nullif(if(startswith({field_sql}, '"'), {unquoted}, {field_sql}), '')"""
