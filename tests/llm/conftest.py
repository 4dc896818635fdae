"""Fixtures for the edge-case and empty corpora."""

import pytest

from tallyveil.operators.frames import literal_frame
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    write_table,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return literal_frame(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory, sample_dir):
    """Write corpus tables with unique, non-null IDs and edge-case values in the other columns."""
    output_dir = tmp_path_factory.mktemp("odd_corpus")
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, 2.0],
        [2.0, 1.0],
    ]
    tables = {
        "documents": make_edge_case_rows()[:-4],
        "labels": [(n, None, [1, 0, None][n % 3]) for n in range(40)],
        "pages": [(n, None, html) for n, html in enumerate(EDGE_CASE_TEXTS)],
        "embeddings": [(100 * n, vector, None) for n, vector in enumerate(vectors)],
    }
    for table_name, rows in tables.items():
        write_table(output_dir, sample_dir, table_name, rows)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory, sample_dir):
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in ("documents", "labels", "pages", "embeddings"):
        write_table(output_dir, sample_dir, table_name, [])
    return str(output_dir)
