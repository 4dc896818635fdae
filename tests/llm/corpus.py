"""Small test corpora. All text is synthetic, generated from nonsense syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyveil.operators.frames import literal_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke li mo nu pa re si to vu".split()

# Covers blank text, text without letters, unusual whitespace and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "12 34 ### 56",
    "a\u00a0b\u2003c\x1cd\x85e\x00f",
    "\U00020bb7野 İSTANBUL straße e\u0301",
    "x y z\r\nx y z\r\n x y z\n\nx y z\r",
    "it's <|endoftext|>  twice ,. spaced \n",
]


def generate_prose(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate text with twelve words per sentence and three sentences per line."""
    rng = random.Random(seed)
    separators = {11: ". ", 23: ". ", 35: ".\n"}
    text = "".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        + separators.get(i % 36, " ")
        for i in range(num_words)
    )
    return text.rstrip(" .\n") + "."


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Replace the words of ``text`` at the given positions with placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}x{suffix}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return literal_frame(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, a text over 1 MB, nulls in every column and duplicates."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 170_000),
        *(generate_prose(n, 40 + 9 * n) for n in range(1, 20)),
    ]
    rows = [
        (
            doc_id,
            text,
            ["aa", "bb", None][doc_id % 3],
            ["web", None][doc_id % 2],
            doc_id or None,
        )
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[-1],
        rows[0],
        (None, generate_prose(99, 80), None, None, None),
        (None,) * 5,
    ]


def with_conflicting_columns(rows: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns with the given names to ``rows``, plus one whose name needs quoting."""
    return rows.withColumns(dict.fromkeys([*column_names, "odd.name"], lit("theirs")))


def write_table(
    output_dir: Path, schema_dir: str, table_name: str, rows: list[tuple]
) -> None:
    schema = pq.read_schema(f"{schema_dir}/{table_name}.parquet").remove_metadata()
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, output_dir / f"{table_name}.parquet")


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
