"""End-to-end tests of the pipeline stages on a corpus seeded with synthetic cases."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyveil.llm.jobs import read_table
from tallyveil.llm.words import word_count
from tallyveil.storage.scratch import materialize
from tests.llm.corpus import (
    replace_words,
    generate_prose,
    records,
    with_conflicting_columns,
    write_table,
)
from tests.support import to_multiset

BANNER = "Follow us for more of the same."


@pytest.fixture
def planted_dir(sample_dir, tmp_path):
    """Write 300 clean and 100 toxic documents, half labelled, plus duplicates of the first two."""
    clean = [
        generate_prose(n, 100 + n) + f"\n{BANNER}" * (n % 10 == 9) for n in range(300)
    ]
    toxic = [f"{generate_prose(n, 80)} grox zwick" for n in range(300, 400)]
    texts = [
        *clean,
        *toxic,
        clean[0],
        replace_words(clean[0], [50]),
        replace_words(clean[1], [0]),
    ]
    rows = [(n, text, "aa", "abc"[n % 3], len(text)) for n, text in enumerate(texts)]
    write_table(tmp_path, sample_dir, "documents", rows)
    write_table(
        tmp_path,
        sample_dir,
        "labels",
        [(n, 1, int(n >= 300)) for n in range(0, 400, 2)],
    )
    return str(tmp_path)


def run_stages(spark, docs, source_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, source_dir), name)
        yield docs


def test_each_stage_processes_full_output_of_previous_stage(spark, planted_dir):
    docs = read_table(spark, planted_dir, "documents")
    *stage_dfs, packed_df = run_stages(spark, docs, planted_dir)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    non_toxic, line_deduped, near_deduped, mixed = map(records, stage_dfs)

    assert sorted(row["doc_id"] for row in non_toxic) == [*range(300), 400, 401, 402]
    expected = {
        row["doc_id"]: row["text"].removesuffix(f"\n{BANNER}") for row in non_toxic
    }
    assert {row["doc_id"]: row["text"] for row in line_deduped} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    assert sorted(row["doc_id"] for row in near_deduped) == list(range(300))

    before_mix, after_mix = Counter(), Counter()
    for word_counts, rows in ((before_mix, near_deduped), (after_mix, mixed)):
        for row in rows:
            word_counts[row["source"]] += len(row["text"].split())
    remaining_budget = 1.5 * before_mix.total() - 2 * before_mix["a"]
    targets = {
        "a": 2 * before_mix["a"],
        "b": remaining_budget / 3,
        "c": remaining_budget * 2 / 3,
    }
    assert after_mix == pytest.approx(targets, rel=0.01)
    sizes_df = stage_dfs[-1].select("doc_id", word_count().alias("length"))
    assert to_multiset(packed_df.groupBy("doc_id").sum("length")) == to_multiset(
        sizes_df.groupBy("doc_id").sum("length")
    )
    assert to_multiset(corpus_pipeline.run(spark, planted_dir)) == to_multiset(
        packed_df
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, odd_docs, odd_corpus_dir, name, stage
):
    docs = with_conflicting_columns(
        odd_docs, "score", "predicted", "n_dropped", "class_id", "size", "copies"
    )
    result_df = stage(spark, docs, odd_corpus_dir)
    assert result_df.dtypes == odd_docs.dtypes
    expected_blank_counts = {
        "toxicity": 4,
        "line_dedup": 4,
        "near_dedup": 2,
        "mixing": 0,
    }
    assert (
        result_df.filter("coalesce(text, '') = ''").count()
        == expected_blank_counts[name]
    )


def test_empty_corpus_produces_no_batches(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
