"""Turn raw documents into training batches: filter toxicity, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the source directory. All but the last
return the columns of ``documents``; any other input column is dropped. See the operators'
docstrings for how null ids, duplicate rows and very long texts are handled. An empty input
produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyveil.llm.jobs import read_table, round_robin_weights, toxicity_model
from tallyveil.llm.line_dedup import drop_common_lines
from tallyveil.llm.mixing import plan_mix, repeat_rows
from tallyveil.llm.near_dedup import drop_near_duplicates
from tallyveil.llm.packing import pack_batches
from tallyveil.llm.toxicity import score_toxicity
from tallyveil.llm.words import word_count
from tallyveil.storage.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, keeping null and empty texts.

    The classifier is trained on the labels in ``sf_dir``.
    """
    scored = score_toxicity(docs.select(COLUMNS), toxicity_model(spark, sf_dir))
    return scored.filter("predicted = 0 OR coalesce(text, '') = ''").select(COLUMNS)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and recompute ``n_chars`` for affected rows."""
    char_count = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return (
        drop_common_lines(docs.select(COLUMNS))
        .withColumn("n_chars", char_count)
        .select(COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster; blank texts form one cluster."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights; drop those with no words."""
    return repeat_rows(
        plan_mix(docs.select(COLUMNS), word_count(), round_robin_weights(docs))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every word of every row, including repeated rows, into batches."""
    return pack_batches(docs, word_count())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
