"""Tests that block-based exact deduplication matches direct text comparison."""

import duckdb
import pytest

from shoptrail.llm import reports
from shoptrail.llm.definitions import EXACT_COPY_GROUPS
from shoptrail.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def run_reference_query(docs_df) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.select("doc_id", "text").toArrow())
        return conn.sql(EXACT_COPY_GROUPS).fetchall()


def test_sample_matches_reference_query(session, sample):
    expected = run_reference_query(session.read.parquet(f"{sample}/documents.parquet"))
    assert_same_rows(reports.exact_copy_groups(session, sample).collect(), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_cases_match_reference_query(session, rows):
    docs_df = documents(session, rows)
    actual_df = find_exact_duplicates(docs_df, block_bytes=1 << 16).select(COLUMNS)
    assert_same_rows(actual_df.collect(), run_reference_query(docs_df))


def test_block_ids_are_consistent_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = ["a b\nab", "ab", "aba", "ababa", "ababab", "abba", "baab", "AB", "é" * 3]
    docs_df = documents(session, enumerate(["abab"] * 300 + texts * 2))
    actual = find_exact_duplicates(docs_df, block_bytes=2).collect()
    assert_same_rows(
        [[row[name] for name in COLUMNS] for row in actual],
        run_reference_query(docs_df),
    )
    assert len({row.identity for row in actual}) == 9


def test_preserves_session_range_exchange_sample_size(session):
    conf_key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    isolated_session = session.newSession()
    isolated_session.conf.set(conf_key, "77")
    find_exact_duplicates(documents(isolated_session, [(1, "ab")]))
    assert isolated_session.conf.get(conf_key) == "77"


def test_keeps_longest_duplicate_once_and_preserves_columns(session):
    docs_df = documents(
        session, [(1, "ab"), (3, "a b"), (3, "a b"), (4, "a\tb"), (5, "a\u00a0b")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(3, "a b"), (5, "a\u00a0b")],
    )
