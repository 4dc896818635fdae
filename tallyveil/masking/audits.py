"""Audits that measure what masked data still exposes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tallyveil.functions.masks import REDACTED
from tallyveil.functions.text import identifier
from tallyveil.masking.policies import (
    MASK_ANONYMOUS,
    MASK_HASH,
    MaskingPolicies,
    get_clearance,
)
from tallyveil.masking.reads import (
    mask_for_each_role,
    mask_for_role,
    get_masks_for_clearance,
)
from tallyveil.operators.frames import (
    aggregate_to_rows,
    empty_frame,
    labelled,
    weighted_count_if,
    union_all,
)
from tallyveil.operators.joins import flag_matches
from tallyveil.storage.annotations import COMMENT, Annotations, Tag, get_tag
from tallyveil.storage.target import Target

SAFE_GROUP_SIZE = 5


def annotation_report(df: DataFrame) -> DataFrame:
    """Report each column's description, masking tag and non-null count."""

    def string_literal(value: str | None, name: str) -> Column:
        return lit(value).cast("string").alias(name)

    entries = []
    for field in df.schema:
        tag_name, tag_value = get_tag(field) or (None, None)
        entries.append(
            struct(
                string_literal(field.name, "column_name"),
                string_literal(field.metadata.get(COMMENT), "description"),
                string_literal(tag_name, "tag_name"),
                string_literal(tag_value, "tag_value"),
                count(field.name).alias("value_count"),
            )
        )
    return aggregate_to_rows(df, entries)


def preview_tag(
    df: DataFrame, key: str, column: str, tag_name: str, roles: Iterable[str]
) -> DataFrame:
    """Preview ``column`` as each role would see it if tagged for hashing or anonymisation."""
    tags = {
        "tagged_hash": Tag(tag_name, MASK_HASH),
        "tagged_anonymous": Tag(tag_name, MASK_ANONYMOUS),
    }
    preview_df = df.select(key, *(col(column).alias(name) for name in tags))
    masked_df = mask_for_each_role(Annotations(tags=tags).apply(preview_df), roles)
    return masked_df.select(key, "reader_role", *tags)


def column_visibility(
    unmasked_df: DataFrame,
    views: Mapping[str, DataFrame],
    columns: Sequence[str],
    policies: MaskingPolicies,
) -> DataFrame:
    """Count null, empty, redacted, distinct and plaintext values per role and string column."""
    value = col("value")
    view_stats = (
        union_all(
            labelled(view.select(*columns), reader_role=role)
            for role, view in views.items()
        )
        .unpivot("reader_role", list(columns), "column_name", "value")
        .groupBy("reader_role", "column_name", "value")
        .count()
        .groupBy("reader_role", "column_name")
        .agg(
            weighted_count_if(value.isNull()).alias("null_rows"),
            weighted_count_if(value == "").alias("empty_rows"),
            weighted_count_if(value == REDACTED).alias("starred_rows"),
            count(value).alias("distinct_values"),
        )
    )
    plaintext_counts = _count_plaintext_rows(
        unmasked_df, list(views), columns, policies
    )
    return view_stats.join(
        plaintext_counts, ["reader_role", "column_name"], "right"
    ).fillna(0)


def _count_plaintext_rows(
    unmasked_df: DataFrame,
    roles: Sequence[str],
    columns: Sequence[str],
    policies: MaskingPolicies,
) -> DataFrame:
    """Count plaintext rows per role and column.

    Masked output alone cannot identify plaintext, so it is compared with the stored values.
    """
    entries = []
    for role in roles:
        masks = get_masks_for_clearance(unmasked_df, get_clearance(role), policies)
        for column in columns:
            stored = col(column)
            is_plaintext = ~stored.isin("", REDACTED) & (
                stored == expr(masks.get(column, column))
            )
            entries.append(
                struct(
                    lit(role).alias("reader_role"),
                    lit(column).alias("column_name"),
                    count_if(is_plaintext).alias("plaintext_rows"),
                )
            )
    return aggregate_to_rows(unmasked_df, entries)


def group_sizes(
    masked_df: DataFrame, group_cols: Sequence[str], min_size: int = SAFE_GROUP_SIZE
) -> DataFrame:
    """Count rows and accounts per group for a k-anonymity check.

    Groups with fewer than ``min_size`` accounts are flagged as a re-identification risk.
    """
    return (
        masked_df.groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            count_distinct("account_id").alias("account_count"),
        )
        .withColumn("at_risk", col("account_count") < min_size)
    )


def hash_exposure(
    masked_df: DataFrame, known_hashes_df: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Count the digests in ``masked_df`` that a dictionary attack could reverse.

    ``known_hashes_df`` holds the digests of known values. They are pooled across ``columns``, since
    an unsalted hash is the same in every column. The report contains only counts.
    """
    known_digests = known_hashes_df.select(explode(array(*columns)).alias("digest"))
    digest_counts = (
        masked_df.unpivot(by, list(columns), "column_name", "digest")
        .groupBy(by, "column_name", "digest")
        .count()
    )
    is_hashed = col("digest") != ""
    is_exposed = is_hashed & col("known")
    return (
        flag_matches(digest_counts, known_digests, "digest", "known")
        .groupBy(by, "column_name")
        .agg(
            weighted_count_if(is_hashed).alias("hashed_rows"),
            weighted_count_if(is_exposed).alias("exposed_rows"),
            count_if(is_hashed).alias("hashed_values"),
            count_if(is_exposed).alias("exposed_values"),
        )
    )


def count_visible_values(target: Target, role: str) -> DataFrame:
    """Return each value ``role`` sees in the target's tagged columns, with its tag and count."""
    schema = (
        "relation_name string, column_name string, tag_name string, tag_value string, "
        "seen_value string"
    )
    dfs = [empty_frame(target.spark, StructType.fromDDL(schema))]
    for name in target.relations():
        entries = [
            struct(
                *map(lit, (name, column, *tag)), col(identifier(column)).cast("string")
            )
            for column, tag in target.version(name).annotations.tags.items()
        ]
        if entries:
            typed_entries = array(*(entry.cast(dfs[0].schema) for entry in entries))
            masked_df = mask_for_role(target.read(name), role, target.policies)
            dfs.append(masked_df.select(inline(typed_entries)))
    return union_all(dfs).groupBy(dfs[0].columns).agg(count("*").alias("row_count"))
