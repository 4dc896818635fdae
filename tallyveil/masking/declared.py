"""Tags and descriptions as declared in the ``model_columns`` table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from tallyveil.errors import MaskingError
from tallyveil.masking.policies import STANDARD_POLICIES, MaskingPolicies
from tallyveil.operators.frames import literal_frame
from tallyveil.storage.annotations import Annotations, Tag

META_KEY = "tag"
TAG_TYPE = "masking_policy"
MAX_TAGS_PER_MODEL = 5000


def masking_tags(meta_key: str = META_KEY) -> Column:
    """Return a column's masking tags as a non-null array, ignoring other meta keys and types."""
    tags = F.filter(
        "tag_settings",
        lambda entry: (entry.meta_key == meta_key) & (entry.tag_type == TAG_TYPE),
    )
    return coalesce(tags, array())


def tag_settings(name: Column, value: Column) -> Column:
    """Build a ``tag_settings`` array that declares one masking tag."""
    fields = {
        "meta_key": META_KEY,
        "tag_type": TAG_TYPE,
        "tag_name": name,
        "tag_value": value,
    }
    setting = struct(*(lit(content).alias(field) for field, content in fields.items()))
    return array(setting).alias("tag_settings")


def build_tag_declarations(
    spark: SparkSession, tags: Mapping[tuple[str, str], Tag]
) -> DataFrame:
    """Build a declarations DataFrame from a mapping of (model, column) to tag."""
    rows = [(*column, *tag) for column, tag in tags.items()]
    tags_df = literal_frame(
        spark, rows, "model_name string, column_name string, n string, v string"
    )
    return tags_df.select("model_name", "column_name", tag_settings(col("n"), col("v")))


def declared_tags(
    declarations: DataFrame, models: Sequence[str]
) -> dict[str, dict[str, Tag]]:
    """Return the declared tags of ``models``, keyed by model and column.

    Raises ``MaskingError`` if a column has multiple tags or a model exceeds ``MAX_TAGS_PER_MODEL``.
    The target performs the remaining validation before writing.
    """
    tag_rows = (
        declarations.filter(col("model_name").isin(*models))
        .select("model_name", "column_name", inline(masking_tags()))
        .head(MAX_TAGS_PER_MODEL * len(models) + 1)
    )
    tags = {model: {} for model in models}
    for row in tag_rows:
        model_tags = tags[row.model_name]
        if row.column_name in model_tags:
            raise MaskingError(
                f"{row.model_name}.{row.column_name} is tagged more than once"
            )
        if len(model_tags) == MAX_TAGS_PER_MODEL:
            raise MaskingError(
                f"{row.model_name} has more than {MAX_TAGS_PER_MODEL} tags"
            )
        model_tags[row.column_name] = Tag(row.tag_name, row.tag_value)
    return tags


def declared_annotations(
    model_columns: DataFrame,
    model: str,
    columns: Sequence[str],
    meta_key: str = META_KEY,
) -> Annotations:
    """Return the descriptions and tags declared for a model stored with ``columns``.

    Raises ``MaskingError`` if a column has multiple tags, since no precedence is defined, or if a
    tagged column is not stored. Tag names and values are validated by the policies.
    """
    declarations = (
        model_columns.filter(col("model_name") == model)
        .select("column_name", "description", masking_tags(meta_key).alias("tags"))
        .filter(col("column_name").isin(*columns) | (size("tags") > 0))
    )
    descriptions, tags, seen = {}, {}, set()
    # At most one row per stored column is valid, so one extra row is enough to detect an error.
    for name, description, settings in declarations.head(len(columns) + 1):
        if name not in columns:
            raise MaskingError(f"{model}.{name} is tagged but not stored")
        if name in seen or len(settings) > 1:
            raise MaskingError(f"{model}.{name} is declared or tagged more than once")
        seen.add(name)
        if description is not None:
            descriptions[name] = description
        if settings:
            tags[name] = Tag(settings[0].tag_name, settings[0].tag_value)
    return Annotations(
        f"Model {model}, annotated as declared.", descriptions, tags, all_tags=True
    )


def find_declaration_problems(
    model_columns: DataFrame, policies: MaskingPolicies = STANDARD_POLICIES
) -> DataFrame:
    """Return one row per column and problem type, with the number of masking tags affected."""

    def count_invalid(field: str, allowed: Iterable[str]) -> Column:
        return size("tags") - size(
            F.filter("tags", lambda tag: tag[field].isin(*allowed))
        )

    counts = model_columns.withColumn("tags", masking_tags()).select(
        "model_name",
        "column_name",
        count_invalid("tag_name", policies.levels).alias("unknown_tag"),
        count_invalid("tag_value", policies.methods).alias("bad_value"),
        when(size("tags") > 1, size("tags")).alias("several_tags"),
        when(col("data_type") != "string", size("tags")).alias("not_string"),
    )
    key_cols = counts.columns[:2]
    problems = create_map(
        *(item for name in counts.columns[2:] for item in (lit(name), name))
    )
    return counts.select(
        *key_cols, explode(problems).alias("problem", "tag_count")
    ).filter("tag_count > 0")
