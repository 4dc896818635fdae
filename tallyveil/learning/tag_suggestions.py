"""Suggest masking tags for untagged columns, based on the names and descriptions of tagged ones."""

from __future__ import annotations

from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from tallyveil.masking.declared import masking_tags
from tallyveil.masking.policies import STANDARD_POLICIES, MaskingPolicies
from tallyveil.operators.frames import cached
from tallyveil.operators.ranking import rank_by_probability
from tallyveil.storage.annotations import Tag
from tallyveil.storage.scratch import materialize

# Number of hash buckets. Feature hashing keeps the model size independent of the data size.
FEATURES = 2**14

# L2 penalty that prevents overfitting to words that occur in only a few columns.
REGULARISATION = 0.002

# Class labels: no tag, a tag that the policies would reject, then one label per valid tag.
_UNTAGGED, _OTHER_TAG, _FIRST_TAG = range(3)

_ID_COLUMNS = ("model_name", "column_name", "data_type")


def suggest_tags(
    model_columns: DataFrame, policies: MaskingPolicies = STANDARD_POLICIES
) -> DataFrame:
    """Rank untagged columns by their predicted probability of being tagged, starting at rank 1.

    A multinomial logistic regression predicts each column's tag, or lack of one, from its name,
    description and data type. The untagged class includes columns that should have been tagged, so
    ``tag_probability`` is an underestimate, but the ranking holds if tags are missing at random
    (Elkan and Noto, "Learning Classifiers from Only Positive and Unlabeled Data", 2008). The
    suggestion is the most likely tag that ``policies`` supports for the column's type. If there is
    none, the suggestion is null, and a high rank means that the type needs a policy first.
    """
    tags = [Tag(*pair) for pair in product(policies.levels, policies.methods)]
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True
    )
    tokens_df = model_columns.select(
        *_ID_COLUMNS, _feature_tokens().alias("words"), _label(tags).alias("label")
    )
    with cached(hashing_tf.transform(tokens_df).drop("words")) as examples:
        labels = {
            int(row.label) for row in examples.select("label").distinct().collect()
        }
        scored = _with_probabilities(examples, labels).filter(col("label") == _UNTAGGED)
        observed_tags = {
            label: tag for label, tag in enumerate(tags, _FIRST_TAG) if label in labels
        }
        suggestions = scored.select(
            *_ID_COLUMNS,
            F.round(1 - col("chances")[_UNTAGGED], 4).alias("tag_probability"),
            _most_likely_tag(observed_tags, policies)["name"].alias(
                "suggested_tag_name"
            ),
            _most_likely_tag(observed_tags, policies)["value"].alias(
                "suggested_tag_value"
            ),
        )
        suggestions = materialize(suggestions, "suggestions")
    return rank_by_probability(suggestions, "tag_probability", "rank")


def _with_probabilities(examples: DataFrame, labels: set[int]) -> DataFrame:
    """Add the predicted class probabilities. Training is skipped with fewer than two classes."""
    if len(labels) < 2:
        return examples.withColumn("chances", array(lit(1.0)))
    model = LogisticRegression(
        family="multinomial", regParam=REGULARISATION, standardization=False, tol=1e-3
    ).fit(examples)
    return model.transform(examples).withColumn(
        "chances", vector_to_array("probability")
    )


def _most_likely_tag(
    tags_by_label: dict[int, Tag], policies: MaskingPolicies
) -> Column:
    type_name = substring_index(coalesce("data_type", lit("string")), "(", 1)
    candidates = [
        when(
            type_name.isin(*policies.methods[tag.value]),
            struct(col("chances")[label], *map(lit, tag)),
        )
        for label, tag in tags_by_label.items()
    ]
    candidate_array = array(*candidates).cast(
        "array<struct<chance:double,name:string,value:string>>"
    )
    return array_max(candidate_array)


def _feature_tokens() -> Column:
    def tokenize(column: str) -> Column:
        text = lower(coalesce(column, lit("")))
        words = regexp_extract_all(text, lit(r"(\p{L}+)"))
        return transform(words, lambda word: concat(lit(f"{column}:"), word))

    full_name = array(lower("column_name"))
    return concat(
        full_name,
        tokenize("column_name"),
        tokenize("data_type"),
        tokenize("description"),
    )


def _label(tags: list[Tag]) -> Column:
    declared_tags = masking_tags()
    first_tag = get(declared_tags, 0)
    label = when(size(declared_tags) == 0, _UNTAGGED)
    for index, tag in enumerate(tags, _FIRST_TAG):
        label = label.when(
            (first_tag.tag_name == tag.name) & (first_tag.tag_value == tag.value), index
        )
    return label.otherwise(_OTHER_TAG).cast("double")
