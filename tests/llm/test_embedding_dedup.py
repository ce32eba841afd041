"""Tests for HNSW search and embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa

from shoptrail.llm import reports
from shoptrail.llm.embedding_dedup import IndexSettings, find_embedding_duplicates
from shoptrail.llm.hnsw import Graph
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_sample_rows, table


def l2_normalise(vectors) -> np.ndarray:
    vectors = np.array(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(session, rows):
    return table(session, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def brute_force_dedup(ids, vectors, threshold: float = 0.95) -> list[tuple]:
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= threshold
    components = brute_force.components(np.argwhere(adjacency).tolist())
    min_ids = [min(ids[member] for member in components[i]) for i in range(len(ids))]
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, degrees, min_ids)
    ]


def test_wider_beam_improves_nearest_neighbour_recall():
    rng = np.random.default_rng(1)
    vectors = l2_normalise(rng.normal(size=(3_000, 24)))
    queries = l2_normalise(rng.normal(size=(200, 24)))
    graph = Graph.build(vectors, degree=8, beam=40)
    nearest = (queries @ vectors.T).argmax(axis=1)
    narrow_recall, wide_recall = (
        (graph.search(queries, beam)[:, 0] == nearest).mean() for beam in (2, 64)
    )
    assert [len(layer) for layer in graph.layers] == [3_000, 375, 46, 5]
    assert narrow_recall < 0.8 and wide_recall >= 0.95


def test_sample_matches_brute_force(session, sample):
    expected = brute_force_dedup(
        *zip(*read_sample_rows(sample, "embeddings", "vec_id", "embedding"))
    )
    assert_same_rows(reports.embedding_groups(session, sample).collect(), expected)


def test_counts_all_links_in_dense_clusters_duplicates_and_chains(session):
    rng = np.random.default_rng(2)
    random_vectors = rng.normal(size=(600, 16))
    cluster = random_vectors[0] + 0.05 * rng.normal(size=(300, 16))
    chain = [[math.cos(step / 4), math.sin(step / 4), *[0] * 14] for step in range(12)]
    vectors = np.vstack(
        [random_vectors, cluster, chain, [random_vectors[1]] * 100]
    ).tolist()
    actual_df = find_embedding_duplicates(
        make_embeddings_df(session, enumerate(vectors))
    )
    assert_same_rows(
        actual_df.collect(), brute_force_dedup(range(len(vectors)), vectors)
    )


def test_widens_beam_when_recall_is_below_minimum(session):
    rng = np.random.default_rng(3)
    originals = l2_normalise(rng.normal(size=(1_500, 32)))
    vectors = np.vstack(
        [originals, originals + 0.04 * rng.normal(size=originals.shape)]
    )
    embeddings_df = make_embeddings_df(session, enumerate(vectors.tolist()))
    expected_degrees = [
        degree for _, degree, _, _ in brute_force_dedup(range(len(vectors)), vectors)
    ]

    def measure_recall(min_recall: float) -> float:
        settings = IndexSettings(
            min_shards=2, degree=4, first_beam=2, min_recall=min_recall
        )
        actual = sorted(
            find_embedding_duplicates(embeddings_df, settings=settings).collect()
        )
        assert all(
            row.n_links <= degree for row, degree in zip(actual, expected_degrees)
        )
        return sum(row.n_links for row in actual) / sum(expected_degrees)

    assert measure_recall(0.0) < 0.9 and measure_recall(0.97) >= 0.99


def test_isolates_invalid_vectors_and_links_duplicate_rows(session):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
    ]
    valid_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (11, [1.0, 2.0, 0.0]),
    ]
    actual_df = find_embedding_duplicates(
        make_embeddings_df(session, [*enumerate(invalid_vectors), *valid_rows])
    )
    expected_valid = [
        (10, 2, 10, True),
        (10, 2, 10, True),
        (None, 2, 10, False),
        (11, 0, 11, True),
    ]
    assert_same_rows(
        actual_df.collect(),
        [(n, 0, n, True) for n in range(len(invalid_vectors))] + expected_valid,
    )


def test_empty_input_returns_no_rows(session):
    assert find_embedding_duplicates(make_embeddings_df(session, [])).collect() == []
