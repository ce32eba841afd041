"""Tests that sequence packing preserves all tokens, leaves no gaps and needs little padding."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import bins, reports
from shoptrail.llm.packing import (
    pack_chunks,
    build_packed_sequences,
    tokenize_and_chunk,
)
from shoptrail.llm.token_ids import TextEncoder
from shoptrail.llm.vocabularies import read_vocabulary
from tests.brute_force import group_by_key
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, read_sample_rows

EDGE_CASE_TEXTS = [
    "it 's ΟΔΟΣ e \u0301 12 3",
    "a<|endoftext|>b <|endoftext|>",
    "İ\x1cx\u3000y\u00a0",
]
FRAGMENTS = [
    *"asStÉéßÿ1'.,<= \n\x00\x1c\x85\u0301\u0338Σ",
    "<|endoftext|>",
    "<|EndOfText|>",
]


def compute_reference_pieces(rows, tokenizer_json: bytes, capacity: int) -> list[tuple]:
    """Encode each text in full and return (doc ID, chunk index, start, token IDs) per chunk."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    chunks = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunks.append((doc_id, chunk_index, start, ids[start : start + capacity]))
    return chunks


def validate_and_count_sequences(packed_rows, capacity: int) -> int:
    sequences = group_by_key(
        sorted((row.sequence_id, (row.offset, row.length)) for row in packed_rows)
    )
    for placements in sequences.values():
        offsets, lengths = zip(*placements)
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_packs_each_item_once_using_no_more_bins_than_best_fit(sizes):
    packed = bins.pack_bins(sizes, 30)
    assert Counter(size for items in packed for size in items) == Counter(sizes)
    assert all(0 < sum(items) <= 30 for items in packed)
    assert len(packed) <= len(bins.best_fit_decreasing(sizes, 30))


def test_swaps_reduce_bin_count_below_best_fit():
    assert len(bins.best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert [sorted(items) for items in bins.pack_bins([4, 4, 3, 3, 3, 3], 10)] == [
        [3, 3, 4]
    ] * 2
    sizes = random.Random(1).choices(range(800, 1_700), k=3_000)
    assert len(bins.best_fit_decreasing(sizes, 4_096)) > 1.05 * sum(sizes) / 4_096
    assert len(bins.pack_bins(sizes, 4_096)) < 1.02 * sum(sizes) / 4_096


@pytest.fixture(scope="module")
def encoder_and_library():
    tokenizer_json = read_vocabulary(reports.PACKING_TOKENIZER)
    return TextEncoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(database=None, deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder_and_library, texts):
    encoder, reference = encoder_and_library
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.goes_by_word and encoder.encode(pa.array(texts)).to_pylist() == expected
    )


def test_sample_matches_reference_encoding_and_uses_minimum_sequences(session, sample):
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    expected = [
        (*chunk_position, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *chunk_position, ids in compute_reference_pieces(
            rows, read_vocabulary(reports.PACKING_TOKENIZER), 4_096
        )
    ]
    packed_rows = reports.packed_documents(session, sample).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        validate_and_count_sequences(packed_rows, 4_096)
        < sum(row.length for row in packed_rows) / 4_096 + 1
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_cases_round_trip_through_sharded_packing(session, vocabulary):
    tokenizer_json = read_vocabulary(vocabulary)
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(EDGE_CASE_TEXTS))
    chunks_df = tokenize_and_chunk(
        documents(session, rows), tokenizer_json, end_id=1, capacity=300
    )
    packed_df = pack_chunks(chunks_df, capacity=300, shard_rows=50)
    sequences = {
        row.sequence_id: row.ids for row in build_packed_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert validate_and_count_sequences(packed_rows, 300) == len(sequences)
    assert_same_rows(
        [
            (*row[:3], sequences[row.sequence_id][row.offset :][: row.length])
            for row in packed_rows
        ],
        compute_reference_pieces(rows, tokenizer_json, 300),
    )


def test_chunks_with_invalid_length_get_null_offset(session):
    chunks_df = session.sql(
        "SELECT explode(array(null, 0, 5, 6)) AS length, 'extra' AS offset"
    )
    actual = pack_chunks(chunks_df, capacity=5).select("length", "offset").collect()
    assert_same_rows(actual, [(None, None), (0, None), (5, 0), (6, None)])


def test_empty_input_produces_no_sequences(session):
    assert reports.packing_plan(documents(session, [])).collect() == []
