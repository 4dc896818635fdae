"""Tests for behaviour common to all corpus jobs and for their shared helpers."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tallyveil.errors import TallyveilError
from tallyveil.llm import __main__ as command_line
from tallyveil.llm import jobs
from tallyveil.llm.fitting import collect_at_most, sample_rows
from tallyveil.llm.tasks import map_texts, iter_slices
from tallyveil.llm.words import WORD, Words, hash_texts
from tallyveil.session import map_concurrently
from tests.support import to_multiset, to_tuples

EDGE_CASE_ROW_COUNTS = {
    jobs.source_mix: 30,
    jobs.toxicity_scores: 30,
    jobs.main_text: 10,
    jobs.line_quality: 30,
    jobs.near_duplicates: 30,
    jobs.token_shards: 30,
    jobs.language_id: 30,
    jobs.line_dedup: 30,
    jobs.nearest_neighbours: 2,
    jobs.length_batches: 109,
}


@pytest.mark.parametrize("job", EDGE_CASE_ROW_COUNTS, ids=lambda job: job.__name__)
def test_job_handles_edge_case_and_empty_tables(
    spark, odd_corpus_dir, empty_corpus_dir, job
):
    data_dirs = odd_corpus_dir, empty_corpus_dir
    edge_result, empty_result = map_concurrently(
        spark, lambda data_dir: job(spark, data_dir).toArrow(), data_dirs
    )
    assert (len(edge_result), len(empty_result)) == (EDGE_CASE_ROW_COUNTS[job], 0)
    assert (edge_result.schema.names, edge_result.schema.types) == (
        empty_result.schema.names,
        empty_result.schema.types,
    )
    assert not any(
        edge_result[name].null_count
        for name in edge_result.schema.names
        if name != "url"
    )


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0abé"), min_size=1))
def test_tokenizer_splits_on_ascii_whitespace(texts):
    tokenized = Words.of(pa.array(["skipped", *texts])[1:])
    actual = list(
        zip(
            tokenized.owners.tolist(),
            tokenized.distinct.take(tokenized.ids).to_pylist(),
        )
    )
    assert actual == [
        (n, word) for n, text in enumerate(texts) for word in re.findall(WORD, text)
    ]


@given(st.lists(st.text(max_size=4), min_size=1))
def test_hashes_match_iff_texts_are_equal(texts):
    hashes = hash_texts(pa.array(texts)).tolist()
    assert hashes == [hash_texts(pa.array([text]))[0] for text in texts]
    assert len(set(hashes)) == len(set(texts))


def test_slices_are_bounded_without_splitting_texts():
    texts = pa.array(["x" * size for size in [400_000] * 3 + [3_000_000] + [0] * 600])
    assert [(row_slice.start, row_slice.stop) for row_slice in iter_slices(texts)] == [
        *[(0, 2), (2, 3), (3, 4), (4, 516), (516, 604)]
    ]


def test_replaces_invalid_utf8_bytes(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert to_tuples(
        invalid_df.select(map_texts(spark, lambda texts: texts, "string", "text"))
    ) == [("a\ufffdb",)]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label = (
        when(col("id") < 30, "rare").when(col("id") % 9 == 0, "some").otherwise("most")
    )
    df = spark.range(20_000).withColumn("kind", label)
    sample = sample_rows(df, "id", 300, classes="kind")
    assert to_multiset(sample.select("kind")) == {
        ("rare",): 30,
        ("some",): 100,
        ("most",): 100,
    }
    assert to_multiset(
        sample_rows(df.repartition(7), "id", 300, classes="kind")
    ) == to_multiset(sample)
    assert sample_rows(df.withColumn("id", col("id") % 500), "id", 300).count() <= 300


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(TallyveilError, match="more than 2 things"):
        collect_at_most(spark.range(3), 2, "things")


def test_job_runs_from_command_line(spark, odd_corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda: spark)
    output_dir = str(tmp_path / "texts")
    command_line.main(
        ["main_text", "--sources", odd_corpus_dir, "--output", output_dir]
    )
    assert (
        spark.read.parquet(output_dir).count() == EDGE_CASE_ROW_COUNTS[jobs.main_text]
    )
    assert set(command_line.JOBS) == EDGE_CASE_ROW_COUNTS.keys()
