"""Jobs that run each corpus operator on the Parquet tables in a source directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, crc32, lit, sha2

from tallyveil.llm.extraction import extract_main_text
from tallyveil.llm.language import fit_languages, identify_languages
from tallyveil.llm.line_dedup import drop_common_lines
from tallyveil.llm.mixing import Source, plan_mix, source_names
from tallyveil.llm.near_dedup import find_duplicate_clusters
from tallyveil.llm.neighbours import search
from tallyveil.llm.packing import pack_batches
from tallyveil.llm.quality import COUNT_COLUMNS, fit_line_model, score_quality
from tallyveil.llm.token_shards import read_token_shards, write_token_shards
from tallyveil.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyveil.llm.vector_index import build_index
from tallyveil.llm.words import word_count
from tallyveil.storage.scratch import materialize, scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def held_out() -> Column:
    """Flag the deterministic 25% holdout split, whose labels are never used for training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def round_robin_weights(docs: DataFrame) -> dict[Source, int]:
    """Build the default mix weights by cycling ``SOURCE_WEIGHTS`` over the sorted sources."""
    return dict(zip(source_names(docs), cycle(SOURCE_WEIGHTS)))


def toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Fit a toxicity model from positive labels. Negative labels only inform the class prior."""
    labels = read_table(spark, source_dir, "labels").filter(~held_out())
    is_toxic = col("toxic") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0] or 0.0
    docs = read_table(spark, source_dir, "documents").filter(~held_out())
    return fit_toxicity(docs, labels.filter(is_toxic), prior)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan a source mix of 1.5x the corpus word count, with at most two copies per document."""
    docs = read_table(spark, source_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("words")), "sizes"
    )
    return plan_mix(sizes, col("words"), round_robin_weights(sizes)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, source_dir))
    return scored.select("doc_id", held_out(), "score", "predicted")


def main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    pages = read_table(spark, source_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that are long enough and mostly content."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_quality(docs, fit_line_model(docs))
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "content_share"
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_table(spark, source_dir, "documents"))


def token_shards(
    spark: SparkSession,
    source_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token shards, then read back a per-document summary.

    ``folder`` defaults to a new scratch directory, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    folder = folder or scratch_path(spark, "token-shards")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_shards(
        read_table(spark, source_dir, "documents"), folder, tokenizer_path, END_ID
    )
    stored = read_token_shards(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_table(spark, source_dir, "documents")
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and hash each document's remaining text."""
    cleaned = drop_common_lines(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    fingerprint = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", fingerprint)


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id that is a multiple of 100."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 100 = 0"))


def length_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into batches that minimise padding, without dropping any words."""
    return pack_batches(read_table(spark, source_dir, "documents"), word_count())
