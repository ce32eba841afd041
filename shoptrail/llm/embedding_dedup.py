"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Distinct vectors are hash-partitioned into shards of bounded size, and each shard's graph is built
once. Every shard is then queried with every shard's vectors, one task per shard pair. Each task
increases its beam width until a recall audit against brute force passes, verifies candidates in
double precision, and emits link counts and a spanning forest, so the pairs of a dense cluster are
never materialised.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from shoptrail.llm.batches import build_list_array, map_groups
from shoptrail.llm.components import find_connected_components, union_trees
from shoptrail.llm.hnsw import Graph
from shoptrail.llm.staging import staging
from shoptrail.workspace import materialise_sized

Pairs = tuple[np.ndarray, np.ndarray]

_MAX_CELLS_PER_BLOCK = 1 << 20
_MAX_TASKS = 1 << 16


@dataclass(frozen=True)
class IndexSettings:
    """Settings for sharding, the HNSW graphs and the recall audit."""

    shard_rows: int = 1 << 15
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 40
    first_beam: int = 16
    audit_queries: int = 256
    min_recall: float = 0.97


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link and cluster rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is the
    row's own id). There are no false positives, but a few true links may be missed.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked, nor are vectors of different dimensions. Duplicate rows link to each other.
    ``component_id`` is null only if every id in the component is null.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    with staging(embeddings_df.sparkSession) as store:
        vectors_df = store(
            embeddings_df.select("vec_id", when(is_valid, vector).alias("vector"))
        )
        valid_df = vectors_df.filter(col("vector").isNotNull())
        nodes_df = store(
            valid_df.groupBy("vector")
            .agg(F.count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        num_shards = max(
            settings.min_shards, nodes_df.count() // settings.shard_rows + 1
        )
        graphs_df = store(_build_graphs(nodes_df, num_shards, settings))
        links_df = store(_query_every_shard(graphs_df, num_shards, threshold, settings))

        components_df = find_connected_components(
            links_df.select("node", "root").toDF("a", "b"), store
        )
        node_stats_df = (
            nodes_df.join(
                links_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(components_df, "node", "left")
            .select(
                "vector",
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
                coalesce("component", "node").alias("component"),
            )
        )
        members_df = store(valid_df.join(node_stats_df, "vector").drop("vector"))
        ids_df = store(
            members_df.groupBy("component").agg(F.min("vec_id").alias("component_id"))
        )
        invalid_df = vectors_df.filter(col("vector").isNull()).select(
            "vec_id", lit(0), "vec_id"
        )
        return materialise_sized(
            members_df.join(ids_df, "component")
            .select("vec_id", "n_links", "component_id")
            .union(invalid_df)
            .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )


def _build_graphs(
    nodes_df: DataFrame, num_shards: int, settings: IndexSettings
) -> DataFrame:
    """Build one HNSW graph per shard.

    Returns each node with its ``shard``, index in that shard (``place``), ``neighbours`` and unit
    vector.
    """

    def build_shard_graph(shard: pa.Table) -> dict:
        shard = shard.sort_by("lot")
        vectors = _to_matrix(shard["vector"])
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        layers = Graph.build(vectors, settings.degree, settings.build_beam).layers
        indices = np.arange(len(shard))
        return {
            name: shard[name] for name in ("dimensions", "shard", "node", "copies")
        } | {
            "place": indices,
            "vector": build_list_array(vectors.ravel(), shard["dimensions"].to_numpy()),
            "neighbours": [
                [layer[i] for layer in layers if i < len(layer)] for i in indices
            ],
        }

    sharded_df = nodes_df.withColumns(
        {"dimensions": size("vector"), "lot": xxhash64("vector")}
    )
    sharded_df = sharded_df.withColumn(
        "shard", pmod("lot", lit(num_shards)).cast("int")
    )
    return map_groups(
        sharded_df.repartitionById(num_shards, "shard").groupBy("dimensions", "shard"),
        build_shard_graph,
        "dimensions int, shard int, node long, copies long, place int, vector array<double>,"
        " neighbours array<array<int>>",
    )


def _query_every_shard(
    graphs_df: DataFrame, num_shards: int, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return the ``links`` count and union-find ``root`` of each linked ``node`` per shard pair."""
    pairs_df = graphs_df.withColumn(
        "other", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    pair_cols = {"low": least("shard", "other"), "high": greatest("shard", "other")}
    # Shard pairs are compute-heavy relative to their size, so spread them evenly across partitions.
    num_tasks = min(num_shards * (num_shards + 1) // 2, _MAX_TASKS)
    task_id = expr(f"int((high * (high + 1L) div 2 + low) % {num_tasks})")
    pairs_df = (
        pairs_df.withColumns(pair_cols)
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
    )
    return map_groups(
        pairs_df.groupBy("task", "dimensions", *pair_cols),
        partial(_match_shard_pair, threshold=threshold, settings=settings),
        "node long, links long, root long",
    )


def _match_shard_pair(
    rows: pa.Table, threshold: float, settings: IndexSettings
) -> dict:
    rows = rows.sort_by([("shard", "ascending"), ("place", "ascending")])
    low, high = (
        rows.filter(pc.equal(rows["shard"], rows[column])) for column in ("low", "high")
    )
    copy_counts = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    if len(low) and len(high):
        left = _Shard(low, threshold, settings)
        right = left if len(low) == len(rows) else _Shard(high, threshold, settings)
        for a, b in _find_similar_pairs(left, right):
            b = b + len(rows) - len(high)
            a, b = a[a < b], b[a < b]
            np.add.at(link_counts, a, copy_counts[b])
            np.add.at(link_counts, b, copy_counts[a])
            union_trees(roots, a, b)
    linked = np.flatnonzero(link_counts)
    nodes = rows["node"].to_numpy()
    return {
        "node": nodes[linked],
        "links": link_counts[linked],
        "root": nodes[roots[linked]],
    }


def _find_similar_pairs(left: "_Shard", right: "_Shard") -> Iterator[Pairs]:
    """Search in both directions and yield the distinct matches as (left, right) index arrays."""
    (a, b), left_needs_scan = forward = right.matches(left.vectors)
    (rev_b, rev_a), right_needs_scan = (
        forward if left is right else left.matches(right.vectors)
    )
    a, b = np.unique([np.append(a, rev_a), np.append(b, rev_b)], axis=1)
    is_complete = ~left_needs_scan[a] & ~right_needs_scan[b]
    yield a[is_complete], b[is_complete]
    yield from right.scan(left.vectors, left_needs_scan)
    for b, a in left.scan(right.vectors, right_needs_scan):
        yield a[~left_needs_scan[a]], b[~left_needs_scan[a]]


class _Shard:
    """A shard's stored HNSW graph, used to find vectors that meet the similarity threshold."""

    def __init__(self, rows: pa.Table, threshold: float, settings: IndexSettings):
        self.vectors = _to_matrix(rows["vector"])
        self._threshold = threshold
        self._settings = settings
        layer_counts = pc.list_value_length(rows["neighbours"]).to_numpy()
        layers = [
            _to_matrix(
                pc.list_element(
                    rows["neighbours"][: (layer_counts > level).sum()], level
                )
            )
            for level in range(layer_counts[0])
        ]
        self._graph = Graph(self.vectors.astype(np.float32), layers)

    def matches(self, queries: np.ndarray) -> tuple[Pairs, np.ndarray]:
        """Return verified (query, node) pairs and a mask of queries that need a brute-force scan.

        A query may have more matches, and so needs a scan, if every node in its beam matched or if
        no beam width passes the recall audit.
        """
        sample = self._audit_queries(queries)
        beam = self._settings.first_beam
        expected = np.zeros(len(sample), np.int64)
        for query_idx, _ in self.scan(sample, np.ones(len(sample), bool)):
            np.add.at(expected, query_idx, 1)
        while True:
            (query_idx, _), needs_scan = self._search(sample, beam)
            found = np.where(
                needs_scan, expected, np.bincount(query_idx, minlength=len(sample))
            )
            # Weight all queries equally so that one near a dense cluster cannot dominate recall.
            recalls = found[expected > 0] / expected[expected > 0]
            if recalls.sum() >= self._settings.min_recall * len(recalls):
                return self._search(queries, beam)
            # Fall back to brute force once a search would compare more vectors than the shard has.
            if (beam := 2 * beam) * self._settings.degree > len(self.vectors):
                return (query_idx[:0], query_idx[:0]), np.ones(len(queries), bool)

    def scan(self, queries: np.ndarray, query_mask: np.ndarray) -> Iterator[Pairs]:
        """Yield all matches for the selected queries by brute force, in blocks of bounded size."""
        for block in _iter_blocks(np.flatnonzero(query_mask), len(self.vectors)):
            query_idx, node_idx = np.nonzero(
                queries[block] @ self.vectors.T >= self._threshold
            )
            yield block[query_idx], node_idx

    def _search(self, queries: np.ndarray, beam: int) -> tuple[Pairs, np.ndarray]:
        nodes = self._graph.search(queries, beam)
        is_match = nodes >= 0
        for block in _iter_blocks(np.arange(len(queries)), beam * queries.shape[1]):
            similarities = np.einsum(
                "qd,qnd->qn", queries[block], self.vectors[nodes[block]]
            )
            is_match[block] &= similarities >= self._threshold
        return (np.nonzero(is_match)[0], nodes[is_match]), is_match[:, -1]

    def _audit_queries(self, queries: np.ndarray) -> np.ndarray:
        """Sample real queries and, since few have a match, add probes near random nodes."""
        rng = np.random.default_rng(0)
        count = self._settings.audit_queries
        targets = rng.choice(self.vectors, min(count, len(self.vectors)), replace=False)
        noise = rng.normal(size=targets.shape)
        noise *= math.sqrt(1 - self._threshold**2) / np.linalg.norm(
            noise, axis=1, keepdims=True
        )
        probes = (targets + noise) / np.linalg.norm(
            targets + noise, axis=1, keepdims=True
        )
        return np.vstack(
            [rng.choice(queries, min(count, len(queries)), replace=False), probes]
        )


def _iter_blocks(items: np.ndarray, cells_per_item: int) -> Iterator[np.ndarray]:
    block_size = max(1, _MAX_CELLS_PER_BLOCK // cells_per_item)
    return (
        items[start : start + block_size] for start in range(0, len(items), block_size)
    )


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
