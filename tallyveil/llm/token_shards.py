"""Corpus storage as grammar-compressed token ids, with random access to documents.

The store is a Parquet directory, so Spark commits it atomically on any file system and prunes
shards by id range. Each row is one shard of consecutive documents:

- ``part``, ``offset``, ``n_tokens``: the shard's partition id, its token offset within that
  partition, and its token count. Partitions are numbered in document order.
- ``first_doc_id``, ``last_doc_id``, ``doc_ids`` and ``doc_ends``: the shard's document ids and the
  token offset at which each document ends.
- ``first_rule``, ``rules``, ``lengths``, ``sequence``: the shard's ``Grammar``, as little-endian
  unsigned integers. Lengths take four bytes, and ``symbol_type`` determines the symbol width.
"""

from __future__ import annotations

import os
from collections.abc import Collection, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, broadcast, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyveil.llm.grammar import Grammar, symbol_type
from tallyveil.llm.tasks import iter_slices, ship_package, text_or_empty
from tallyveil.llm.tokens import shared_encoder
from tallyveil.operators.frames import literal_frame

SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_ends": pa.list_(pa.int64()),
        "first_rule": pa.int64(),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

# Shards are large, already compressed rows, and a reader holds one row group in memory at a time.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 2 << 20,
) -> None:
    """Tokenize each full ``text``, append ``end_id`` and write shards by ascending ``doc_id``.

    ``path`` must not exist. ``tokenizer_file`` is a local file in the ``tokenizers`` format and is
    broadcast to the executors. A shard holds up to ``shard_bytes`` of text, or one larger document.

    A null or empty text is encoded as just ``end_id``. Every row is written: null ids sort first,
    and rows with the same id are ordered by text. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = shared_encoder(tokenizer_broadcast.value)
        position = {"part": TaskContext.get().partitionId(), "offset": 0}
        for batch in batches:
            for row_slice in iter_slices(batch["text"], max_bytes=shard_bytes):
                token_ids, bounds = encoder.encode(batch["text"][row_slice])
                shard = _shard(
                    batch["doc_id"][row_slice], token_ids, bounds[1:], end_id
                )
                yield pa.RecordBatch.from_pylist([position | shard], SHARD_SCHEMA)
                position["offset"] += shard["n_tokens"]

    (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", text_or_empty("text"))
        .mapInArrow(encode_shards, from_arrow_schema(SHARD_SCHEMA))
        .write.options(**_PARQUET_OPTIONS)
        .parquet(path)
    )


def read_token_shards(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. If ``doc_ids`` is given, only those
    documents are decoded, and only the row groups that may contain them are read.
    """
    ship_package(spark)
    shards = spark.read.schema(from_arrow_schema(SHARD_SCHEMA)).parquet(path)
    # Safe to collect: one total per write partition.
    partition_totals = dict(sorted(shards.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = list(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        shards = shards.where(
            (col("last_doc_id") >= min(requested_ids, default=0))
            & (col("first_doc_id") <= max(requested_ids, default=0))
            & arrays_overlap("doc_ids", lit(list(requested_ids)).cast("array<long>"))
        )

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _decode_documents(
                    batch.slice(row, 1).to_pylist()[0], requested_ids
                )

    with_offsets = shards.join(
        broadcast(literal_frame(spark, partition_offsets, "part int, before long")),
        "part",
    )
    return with_offsets.mapInArrow(decode_shards, from_arrow_schema(DOCUMENT_SCHEMA))


def _shard(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_ends: np.ndarray, end_id: int
) -> dict:
    grammar = Grammar.compress(np.insert(token_ids, doc_ends, end_id))
    return {
        "n_tokens": len(token_ids) + len(doc_ends),
        "first_doc_id": pc.min(doc_ids).as_py(),
        "last_doc_id": pc.max(doc_ids).as_py(),
        "doc_ids": doc_ids.to_pylist(),
        "doc_ends": doc_ends + np.arange(1, len(doc_ends) + 1),
        "first_rule": grammar.first_rule,
        "rules": grammar.rules.tobytes(),
        "lengths": grammar.lengths.tobytes(),
        "sequence": grammar.sequence.tobytes(),
    }


def _decode_documents(
    shard: dict, requested_ids: frozenset[int] | None
) -> pa.RecordBatch:
    symbol_dtype = symbol_type(shard["first_rule"])
    grammar = Grammar(
        shard["first_rule"],
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_dtype),
    )
    all_tokens = grammar.decode(0, shard["n_tokens"]) if requested_ids is None else None
    documents = [
        {
            "doc_id": doc_id,
            "start": shard["before"] + shard["offset"] + start,
            "n_tokens": stop - start,
            "ids": (
                grammar.decode(start, stop) if requested_ids else all_tokens[start:stop]
            ).tobytes(),
        }
        for doc_id, start, stop in zip(
            shard["doc_ids"], [0, *shard["doc_ends"]], shard["doc_ends"]
        )
        if requested_ids is None or doc_id in requested_ids
    ]
    return pa.RecordBatch.from_pylist(documents, DOCUMENT_SCHEMA)
