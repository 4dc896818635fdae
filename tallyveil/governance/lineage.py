"""Column lineage analysis: masking tag gaps, tag propagation and model dependencies."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    trim,
    when,
)

from tallyveil.masking.declared import masking_tags
from tallyveil.masking.policies import (
    MASK_ANONYMOUS,
    MASK_HASH,
    STANDARD_POLICIES,
    MaskingPolicies,
)
from tallyveil.operators.graph import propagate_labels
from tallyveil.operators.joins import flag_matches, skew_join
from tallyveil.storage.scratch import materialize

COLUMN_KEY = ["model_name", "column_name"]

# Sentinel label for tags that require redaction rather than hashing. Sorts below every tag level.
_REDACT_LABEL = 0


def declared_level(policies: MaskingPolicies = STANDARD_POLICIES) -> Column:
    """Return the highest level among a column's masking tags, ignoring tag values, or 0 if none."""
    tag_names = masking_tags()["tag_name"]
    levels = [
        when(array_contains(tag_names, tag), level)
        for tag, level in policies.levels.items()
    ]
    return greatest(lit(0), *levels)


def find_tag_gaps(
    model_columns: DataFrame, policies: MaskingPolicies = STANDARD_POLICIES
) -> DataFrame:
    """Find columns that are downstream or upstream of a column with a higher tag level.

    ``required_level`` is the highest level propagated in that direction and ``distance`` is the
    shortest path to it. Both directions are traversed at once: each column gets an ID, and the
    negated IDs form a second copy of the graph with its edges reversed.
    """
    level = declared_level(policies).alias("declared_level")
    nodes, edges = _build_lineage_graph(model_columns, level)
    all_edges = edges.selectExpr(
        "stack(2, source, sink, -sink, -source) AS (source, sink)"
    )
    seeds = nodes.filter("declared_level > 0").selectExpr(
        "explode(array(id, -id)) AS node", "declared_level AS label"
    )
    direction = (
        when(col("node") > 0, "downstream").otherwise("upstream").alias("direction")
    )
    return (
        propagate_labels(seeds, all_edges)
        .groupBy(F.abs("node").alias("id"), direction)
        .agg(
            F.max("label").alias("required_level"),
            max_by("hops", "label").alias("distance"),
        )
        .join(nodes, "id")
        .filter("required_level > declared_level")
        .select(
            *COLUMN_KEY, "direction", "declared_level", "required_level", "distance"
        )
    )


def propagate_tags(
    model_columns: DataFrame, policies: MaskingPolicies = STANDARD_POLICIES
) -> DataFrame:
    """Compute the effective tag of each column that is tagged or has a tagged upstream column.

    The effective tag has the highest level of those tags, and hashes only if they all hash.
    ``inherited`` is true if the column's own tags would yield a different tag or none, and
    ``storable`` is true if its data type supports tags. Each level and the redaction requirement
    are propagated through the lineage graph as separate labels.
    """
    tags = F.filter(masking_tags(), lambda tag: tag.tag_name.isin(*policies.levels))
    nodes, edges = _build_lineage_graph(
        model_columns,
        declared_level(policies).alias("own_level"),
        exists(tags, lambda tag: ~tag.tag_value.eqNullSafe(MASK_HASH)).alias(
            "own_redaction"
        ),
        expr("coalesce(data_type, 'string') = 'string' AS storable"),
    )
    seeds = nodes.filter("own_level > 0").selectExpr(
        "id AS node",
        f"explode(array(own_level, if(own_redaction, {_REDACT_LABEL}, own_level))) AS label",
    )
    tag_name = coalesce(
        *(when(col("level") == level, tag) for tag, level in policies.levels.items())
    )
    return (
        propagate_labels(seeds, edges)
        .groupBy(col("node").alias("id"))
        .agg(
            F.max("label").alias("level"),
            (F.min("label") == _REDACT_LABEL).alias("redaction"),
        )
        .join(nodes, "id")
        .select(
            *COLUMN_KEY,
            tag_name.alias("tag_name"),
            when(col("redaction"), MASK_ANONYMOUS)
            .otherwise(MASK_HASH)
            .alias("tag_value"),
            expr("level <> own_level OR redaction <> own_redaction AS inherited"),
            "storable",
        )
    )


def find_affected_models(
    model_columns: DataFrame, changed: Collection[str]
) -> DataFrame:
    """Return (changed_model, model_name, distance) for each model affected by ``changed`` models.

    A model depends on another if any of its columns derives from a column the other declares.
    ``distance`` is the shortest path length, 0 for the changed model itself. Traversal starts from
    the changed models, so it stores at most one row per (changed model, model) pair.
    """
    derivations = model_columns.select(
        inline("derived_from"), col("model_name").alias("sink")
    )
    valid_derivations = skew_join(
        derivations, model_columns.select(COLUMN_KEY), COLUMN_KEY, "left_semi"
    )
    seeds = model_columns.filter(col("model_name").isin(*changed)).selectExpr(
        "model_name AS node", "model_name AS label"
    )
    reachable = propagate_labels(
        seeds, valid_derivations.withColumnRenamed("model_name", "source")
    )
    return reachable.selectExpr(
        "label AS changed_model", "node AS model_name", "hops AS distance"
    )


def compute_documentation_coverage(model_columns: DataFrame) -> DataFrame:
    """Count each model's columns (total, documented, tagged) and lineage links (total, broken)."""
    column_counts = model_columns.groupBy("model_name").agg(
        count("*").alias("column_count"),
        count_if(trim("description") != "").alias("described_columns"),
        count_if(size(masking_tags()) > 0).alias("tagged_columns"),
    )
    derivations = model_columns.select(
        inline("derived_from"), col("model_name").alias("owner")
    )
    link_counts = (
        flag_matches(derivations, model_columns, COLUMN_KEY, "known")
        .groupBy(col("owner").alias("model_name"))
        .agg(
            count("*").alias("lineage_links"),
            count_if(~col("known")).alias("broken_links"),
        )
    )
    return column_counts.join(link_counts, "model_name", "left").fillna(0)


def _build_lineage_graph(
    model_columns: DataFrame, *attributes: Column
) -> tuple[DataFrame, DataFrame]:
    """Return column nodes, with ``attributes`` and a positive ``id``, and source-to-derived edges."""
    node_id = (monotonically_increasing_id() + 1).alias("id")
    columns_with_id = model_columns.select(
        *COLUMN_KEY, "derived_from", *attributes, node_id
    )
    nodes = materialize(columns_with_id, "columns")
    derivations = nodes.select(inline("derived_from"), col("id").alias("sink"))
    source_nodes = nodes.select(*COLUMN_KEY, col("id").alias("source"))
    return nodes, skew_join(derivations, source_nodes, COLUMN_KEY).select(
        "source", "sink"
    )
