"""Tests for tokenizer parity and lossless round trips through grammar compression and shards."""

import os
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyveil.llm import jobs, tokens
from tallyveil.llm.grammar import MIN_PAIR_COUNT, Grammar
from tallyveil.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_records,
    with_conflicting_columns,
)
from tests.support import to_tuples

FRAGMENTS = [
    *"  \n\n\t\r.,'s1aZé×\u00a0\x85\u3000中\U0001f600",
    *("the", "'ll", "<|endoftext|>", "<|", "|>"),
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokens.Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_encoding_matches_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoding_is_correct_with_full_cache_or_other_tokenizer_type(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 10)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    texts = [*EDGE_CASE_TEXTS[1:], generate_prose(0, 500)]
    encoder = tokens.Encoder(tokenizer_json)
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert (
        encode_texts(encoder, texts)
        == encode_texts(encoder, texts)
        == [encoding.ids for encoding in expected]
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=60),
    st.sampled_from([0, 57_341, 70_000]),
    st.data(),
)
def test_grammar_decodes_any_span_to_original_ids(pattern, id_offset, data):
    ids = np.array(pattern * 12, "<u4") + id_offset
    grammar = Grammar.compress(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_compresses_repeats_and_caps_rules_at_symbol_limit():
    for pattern in ([7], range(100)):
        grammar = Grammar.compress(
            np.tile(np.array(pattern, "<u4"), 100_000 // len(pattern))
        )
        assert len(grammar.sequence) + 2 * len(grammar.rules) < 500

    ids = np.tile(np.random.default_rng(0).permutation(57_000).astype("<u4"), 6)
    grammar = Grammar.compress(ids)
    assert grammar.first_rule + len(grammar.rules) == 1 << 16
    assert (grammar.decode(0, len(ids)) == ids).all()


def test_batched_pair_replacement_compresses_almost_as_well_as_sequential(ids_of):
    sequence = ids_of(generate_prose(0, 3000))
    num_rules = 0
    grammar = Grammar.compress(np.array(sequence, "<u4"))
    while (most_common := Counter(pairwise(sequence)).most_common(1)[0])[
        1
    ] >= MIN_PAIR_COUNT:
        num_rules, compressed = num_rules + 1, []
        for symbol in sequence:
            compressed.append(symbol)
            if tuple(compressed[-2:]) == most_common[0]:
                compressed[-2:] = [-num_rules]
        sequence = compressed
    assert len(grammar.sequence) + 4 * len(grammar.rules) <= 1.1 * (
        len(sequence) + 4 * num_rules
    )


def test_edge_case_rows_round_trip_in_order(
    spark, odd_docs, tmp_path, tokenizer_file, ids_of
):
    shard_dir = str(tmp_path / "shards")
    write_token_shards(
        with_conflicting_columns(odd_docs, "part", "ids"),
        shard_dir,
        tokenizer_file,
        end_id=9,
    )
    sorted_rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (-1 if row[0] is None else row[0], row[1] or ""),
    )
    ids_per_doc = [np.array([*ids_of(text), 9], "<u4") for _, text, *_ in sorted_rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    assert to_tuples(read_token_shards(spark, shard_dir).sort("start")) == [
        (row[0], start, len(ids), ids.tobytes())
        for row, start, ids in zip(sorted_rows, starts, ids_per_doc)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(odd_docs, shard_dir, tokenizer_file, end_id=9)


def test_reads_documents_by_id_from_compressed_shards(spark, tmp_path, tokenizer_file):
    shard_dir = tmp_path / "shards"
    docs = documents(spark, (generate_prose(n, 500) for n in range(600)))
    write_token_shards(
        docs, str(shard_dir), tokenizer_file, end_id=0, shard_bytes=300_000
    )
    all_rows = to_tuples(read_token_shards(spark, str(shard_dir)).sort("doc_id"))
    selected_df = read_token_shards(spark, str(shard_dir), [0, 345, 599, 9999])
    assert sorted(to_tuples(selected_df)) == [
        all_rows[doc_id] for doc_id in (0, 345, 599)
    ]
    assert read_token_shards(spark, str(shard_dir), []).isEmpty()
    stored_bytes = sum(path.stat().st_size for path in shard_dir.glob("*.parquet"))
    assert stored_bytes < sum(len(ids) for *_, ids in all_rows) / 3


def test_job_output_matches_tokenizer(spark, sample_dir, ids_of):
    start, expected = 0, []
    for doc in sorted(
        read_records(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*ids_of(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(to_tuples(jobs.token_shards(spark, sample_dir))) == expected
