"""Tests for line-level deduplication across documents."""

import re

from tallyveil.llm import jobs, sql
from tallyveil.llm.line_dedup import drop_common_lines
from tallyveil.operators.frames import literal_frame as frame
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, get_physical_plan


def test_job_matches_reference_sql(spark, larger_sample_dir, odd_corpus_dir):
    for data_dir in (larger_sample_dir, odd_corpus_dir):
        assert_matches_sql(
            jobs.line_dedup(spark, data_dir), sql.LINE_DEDUP_SQL, data_dir
        )


def test_dedup_keys_ignore_only_surrounding_whitespace_and_ascii_case(spark):
    expected_by_text = {
        "Menu\n\nfirst\nÉté\ntwo": ("\nfirst\nÉté\ntwo", 5, 1),
        " \tMENU\r\n\nété\nmenu\x0b\ntwo": ("\nété\ntwo", 5, 2),
        "menu": ("", 1, 1),
        "me nu\n\nété\nmenu\u00a0\n": ("me nu\n\nété\nmenu\u00a0\n", 5, 0),
        "own\nown\nown": ("own\nown\nown", 3, 0),
        "": ("", 1, 0),
        None: (None, 1, 0),
    }
    cleaned = drop_common_lines(documents(spark, expected_by_text), min_documents=3)
    assert to_multiset(cleaned.select("text", "n_lines", "n_dropped")).keys() == set(
        expected_by_text.values()
    )
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(cleaned))


def test_counts_documents_by_id_and_cleans_every_row(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "b\na\nc"), (None, "d\nb"), (None, "d")]
    docs = with_conflicting_columns(
        frame(spark, rows, "doc_id long, text string"), "doc", "lines", "n_lines"
    )
    cleaned = drop_common_lines(docs, min_documents=2)
    assert to_multiset(cleaned.select("doc_id", "text")) == {
        (1, "a"): 2,
        (1, "a\nc"): 1,
        (None, "d"): 2,
    }
    assert cleaned.columns == [
        "doc_id",
        "text",
        "doc",
        "lines",
        "odd.name",
        "n_lines",
        "n_dropped",
    ]


def test_preserves_line_order_in_large_document(spark):
    unique_lines = [str(i) for i in range(100_000)]
    cleaned = drop_common_lines(
        documents(spark, ["\nshared\n".join(unique_lines), "shared"]), 2
    )
    assert to_multiset(cleaned.select("text")) == {
        ("\n".join(unique_lines),): 1,
        ("",): 1,
    }
