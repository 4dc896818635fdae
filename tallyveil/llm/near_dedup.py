"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    explode,
    first,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    unhex,
)

from tallyveil.llm.likeness import SimilarityConfig
from tallyveil.llm.shingles import Shingles
from tallyveil.llm.tasks import map_texts, matrix_to_lists, text_or_empty
from tallyveil.llm.verification import verify_candidates
from tallyveil.operators.graph import connected_components
from tallyveil.operators.joins import skew_join
from tallyveil.storage.scratch import materialize

BANDS, BAND_ROWS = 24, 5


def find_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Return (doc_id, class_id) per document, where ``class_id`` is its cluster's minimum id.

    Clusters are the connected components of a similarity graph. An edge connects two documents if
    the exact probability Jaccard similarity of their full texts' weighted shingles is at least
    ``config.threshold``. LSH misses a pair with similarity s only if all ``bands`` differ, which
    has probability ``(1 - s**band_rows) ** bands``: by default 7e-5 at 0.8 and 5e-10 at 0.9.
    Identical texts are deduplicated before the search.

    A text shorter than one shingle only matches texts with the same words. Null and blank texts
    form one cluster. Rows that share an id are treated as one document, represented by one of their
    texts. Rows with a null id are excluded. Only ``doc_id`` and ``text`` are read.
    """
    return _assign_clusters(docs, config, bands, band_rows).drop("repeated")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Keep the rows with the minimum ``doc_id`` in each cluster, preserving all columns.

    Rows are also deduplicated by id and text, which is the only deduplication applied to null ids.
    That step groups only rows with a null or repeated id, and its key includes the text digest so
    that a hot id does not send all of its rows to one task.
    """
    duplicates = materialize(
        _assign_clusters(docs, config, bands, band_rows).filter(
            "doc_id <> class_id OR repeated"
        ),
        "copies",
    )
    keyed_rows = docs.select("doc_id", struct("*").alias("row"))
    unique_rows = skew_join(
        keyed_rows.dropna(subset="doc_id"),
        duplicates.select("doc_id"),
        "doc_id",
        "left_anti",
    )
    repeated_ids = duplicates.filter("doc_id = class_id").select("doc_id")
    deduplicated_rows = (
        skew_join(keyed_rows, repeated_ids, "doc_id", "left_semi")
        .unionByName(keyed_rows.filter("doc_id IS NULL"))
        .withColumn("digest", _digest("row.text"))
        .dropDuplicates(["doc_id", "digest"])
    )
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, bands: int, band_rows: int
) -> DataFrame:
    """Return (doc_id, class_id, repeated), where ``repeated`` flags ids with multiple rows."""

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(
            Shingles.of(texts, config.width).band_keys(bands, band_rows)
        )

    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    buckets = map_texts(
        docs.sparkSession, compute_band_keys, "array<long>", "text"
    ).alias("buckets")
    signatures = materialize(
        docs.select(
            "doc_id", struct(_digest().alias("digest"), buckets).alias("signature")
        )
        .groupBy("doc_id")
        .agg(F.min("signature").alias("signature"), (count("*") > 1).alias("repeated"))
        .select("doc_id", "repeated", "signature.*"),
        "signatures",
    )
    representatives = materialize(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("node"), first("buckets").alias("buckets")
        ),
        "originals",
    )
    components = connected_components(
        verify_candidates(_find_candidates(docs, representatives), config)
    )
    clusters = representatives.join(components, "node", "left").select(
        "digest", coalesce("root", "node").alias("class_id")
    )
    return skew_join(signatures, clusters, "digest").select(
        "doc_id", "class_id", "repeated"
    )


def _find_candidates(docs: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return representatives that share an LSH bucket, with text. Only these need verification."""
    bucket_members = representatives.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        bucket_members.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    candidates = (
        skew_join(bucket_members, shared_buckets, "bucket")
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
    )
    with_texts = (
        skew_join(docs.withColumnRenamed("doc_id", "node"), candidates, "node")
        .groupBy("node", "company")
        .agg(
            first("buckets").alias("buckets"),
            min_by(text_or_empty("text"), F.hex(_digest())).alias("text"),
        )
    )
    return materialize(with_texts.withColumn("bytes", octet_length("text")), "suspects")


def _digest(column: str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return unhex(sha2(coalesce(column, lit("")), 256)).substr(1, 16)
