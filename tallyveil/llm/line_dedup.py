"""Cross-document line deduplication using only built-in Spark functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallyveil.llm.words import WHITE_SPACE
from tallyveil.operators.joins import skew_join
from tallyveil.storage.scratch import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines from ``text`` whose key appears in at least ``min_documents`` documents.

    The deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased. Keys
    shorter than ``min_length`` code points are ignored, so blank lines are kept. Every row is
    returned with its remaining lines in order, plus ``n_lines`` (the original line count) and
    ``n_dropped``. Existing columns with those names are overwritten.

    Lines are shuffled only as hashes and positions; each text is shuffled once, to join it to the
    positions to drop. Two-stage aggregation and a skew join handle hot keys, such as a line that
    appears in every document.

    Null or empty text counts as one empty line and is returned unchanged. Rows that share a
    ``doc_id``, including a null one, count as one document and are all cleaned. A line repeated
    within a document counts once. There is no limit on text length.
    """
    doc_key = struct(col("doc_id").alias("id"), xxhash64("text").alias("version"))
    line_key = translate(
        btrim("line", lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase
    )
    lines = materialize(
        # Hash in a separate select: alongside the explode, the text would be rehashed per line.
        docs.select(doc_key.alias("doc"), "text")
        .select("doc", posexplode(_split_lines("text")).alias("position", "line"))
        .filter(length(btrim("line", lit(WHITE_SPACE))) >= min_length)
        .select("doc", "position", unhex(md5(line_key)).alias("line_hash")),
        "line-hashes",
    )
    common_lines = (
        lines.select("line_hash", "doc.id")
        .distinct()
        .groupBy("line_hash")
        .count()
        .filter(col("count") >= min_documents)
    )
    to_drop = (
        skew_join(lines, common_lines.select("line_hash"), "line_hash", "left_semi")
        .groupBy("doc")
        .agg(collect_set("position").alias("dropped"))
    )

    keyed = docs.drop("n_lines", "n_dropped").select(
        doc_key.alias("doc"), struct("*").alias("row")
    )
    joined = skew_join(keyed, to_drop, "doc", "left").withColumn(
        "lines", _split_lines("row.text")
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    rebuilt = array_join(transform(kept_positions, lambda pos: col("lines")[pos]), "\n")
    text = when(isnull("dropped") | isnull("row.text"), col("row.text")).otherwise(
        rebuilt
    )
    return joined.select(
        col("row").withField("text", text).alias("row"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def _split_lines(column: str) -> Column:
    return split(coalesce(col(column), lit("")), "\n")
