"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import reports
from shoptrail.llm.substring_dedup import drop_repeated_spans, find_repeated_spans
from shoptrail.llm.suffix_array import build_suffix_array
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)


def brute_force_dedup(rows, length: int) -> list[tuple]:
    """Return (doc ID, repeated spans, remaining bytes) per row by counting all sliding windows."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [
            hash(data[offset : offset + length])
            for offset in range(len(data) - length + 1)
        ]
        for data in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for (doc_id, _), data, doc_hashes in zip(rows, texts, window_hashes):
        mask = bytearray(len(data))
        for offset in (
            offset
            for offset, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            mask[offset : offset + length] = b"x" * length
        remaining_bytes = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"\0+", mask)
        )
        results.append(
            (doc_id, [run.span() for run in re.finditer(b"x+", mask)], remaining_bytes)
        )
    return results


def collect_dedup_results(session, rows, length: int, **options) -> list[tuple]:
    result = find_repeated_spans(documents(session, rows), length, **options).collect()
    return [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_sample_matches_brute_force(session, sample):
    expected = []
    for doc_id, spans, remaining_bytes in brute_force_dedup(
        read_sample_rows(sample, "documents", "doc_id", "text"), 200
    ):
        removed_length = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                removed_length + len(remaining_bytes),
                removed_length,
                len(spans),
                digest,
            )
        )
    assert_same_rows(reports.repeated_passages(session, sample).collect(), expected)


def test_handles_edge_cases_boundary_lengths_and_overlapping_repeats(session):
    passage = generate_text(1, 100)
    rows = EDGE_CASE_DOCUMENTS + [
        (1, f"<{passage[:199]}>"),
        (2, f"[{passage[:199]}]"),
        (3, f"<{passage[-200:]}>"),
        (4, f"[{passage[-200:]}]"),
        (5, "a" * 200),
        (6, "b" * 201),
        (7, "xy" * 40_000),
        (8, generate_text(905, 30_000)[65_400:65_700]),
    ]
    expected = brute_force_dedup(rows, 200)
    assert [spans for _, spans, _ in expected[-8:-2]] == [
        [],
        [],
        *[[(1, 201)]] * 2,
        [],
        [(0, 201)],
    ]
    assert_same_rows(collect_dedup_results(session, rows, 200), expected)


def test_skewed_anchors_are_repartitioned_without_data_loss(session):
    rng = random.Random(5)

    def generate_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(12)))

    rows = [
        (doc_id, f"{generate_noise()}a passage in all{generate_noise()}")
        for doc_id in range(150)
    ]
    assert_same_rows(
        collect_dedup_results(session, rows, 20, shard_bytes=256),
        brute_force_dedup(rows, 20),
    )


def test_empty_input_returns_empty_result(session):
    assert collect_dedup_results(session, [], 200) == []


def test_span_removal_preserves_valid_utf8_and_drops_only_emptied_documents(session):
    passage = generate_text(2, 60)
    docs_df = documents(
        session, enumerate([f"aé{passage}é!", f"bũ{passage}è?", passage, None], 1)
    )
    deduplicated_df = drop_repeated_spans(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(1, "a!"), (2, "b?"), (4, None)],
    )
