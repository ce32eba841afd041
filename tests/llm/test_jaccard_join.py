"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from shoptrail.llm import jaccard_join, reports
from shoptrail.llm.jaccard_join import (
    JoinPartitioning,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    ids_last,
    generate_text,
    read_sample_rows,
)

FINE_LAYOUT = JoinPartitioning(
    fragments=5, block_bytes=20_000, tile_rows=8, first_wave=1, wave_growth=12
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    shingle_sets: list[set], threshold: Fraction
) -> dict[tuple, float]:
    similar_pairs = {}
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and min(len(set_a), len(set_b)) >= 0.5 * max(len(set_a), len(set_b)):
            overlap = len(set_a & set_b)
            if (
                overlap
                and (similarity := Fraction(overlap, len(set_a | set_b))) >= threshold
            ):
                similar_pairs[a, b] = float(similarity)
    return similar_pairs


def brute_force_components(rows, width: int, threshold: Fraction) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = brute_force.components(
        brute_force_similar_pairs(shingle_sets, threshold)
    )
    ids = [doc_id for doc_id, _ in rows]
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            min((ids[member] for member in components.get(i, [i])), key=ids_last),
        )
        for i, doc_id in enumerate(ids)
    ]


def make_near_duplicates(seed: int, count: int, most_edits: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = generate_text(seed, 60).split()
        for _ in range(rng.randint(1, most_edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3 * count)}"
        texts.append(" ".join(words))
    return texts


def collect_components(docs_df, *settings) -> list[tuple]:
    components_df = cluster_near_duplicates(docs_df, *settings)
    return components_df.select("doc_id", "n_shingles", "component_id").collect()


def test_sample_matches_brute_force(session, sample):
    expected = brute_force_components(
        read_sample_rows(sample, "documents", "doc_id", "text"), 3, Fraction(9, 10)
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_same_rows(reports.near_copy_groups(session, sample).collect(), expected)


def test_clusters_edge_cases_chains_and_ties_with_fine_partitioning(session):
    words = generate_text(3, 120).split()
    chain = [" ".join(words[start : start + 47]) for start in (0, 5, 10, 15, 21)]
    short_texts = [
        "ONE",
        "one two",
        "One\ttwo",
        "ÉCLAIR",
        "Éclair",
        "éclair",
        "x x x x",
        "x x x",
    ]
    rows = EDGE_CASE_DOCUMENTS + list(
        enumerate(chain + short_texts + make_near_duplicates(1, 90, most_edits=4))
    )
    expected = brute_force_components(rows, 3, Fraction(4, 5))
    assert [component for doc_id, _, component in expected if doc_id in range(5)] == [
        0,
        0,
        0,
        0,
        4,
    ]
    assert_same_rows(
        collect_components(documents(session, rows), 3, 0.8, FINE_LAYOUT), expected
    )


def test_finds_all_similar_pairs_of_distinct_texts(session):
    texts = list(dict.fromkeys(make_near_duplicates(2, 40, most_edits=3)))
    similar_pairs = brute_force_similar_pairs(
        [shingles(text, 3) for text in texts], Fraction(4, 5)
    )
    docs_df = documents(session, enumerate([*texts, texts[0], None, None]))
    expected = [(*pair, similarity) for pair, similarity in similar_pairs.items()] + [
        (0, len(texts), 1.0)
    ]
    assert_same_rows(
        find_similar_pairs(docs_df, 3, 0.8, FINE_LAYOUT).collect(), expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(session, monkeypatch):
    original_verify = jaccard_join._PrefixFilterJoin._verified
    pair_counts = []

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._PrefixFilterJoin, "_verified", count_and_verify)
    docs_df = documents(
        session, enumerate(make_near_duplicates(3, 2_000, most_edits=1))
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df, width=3)
    assert deduplicated_df.columns == docs_df.columns and [
        row.doc_id for row in deduplicated_df.collect()
    ] == [0]
    assert sum(pair_counts) < 20 * 2_000


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["empty", "wordless"])
def test_corpus_without_words_has_no_near_duplicates(session, rows):
    assert_same_rows(
        collect_components(documents(session, rows)),
        [(doc_id, 0, doc_id) for doc_id, _ in rows],
    )
