"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2016).

Searches and insertions are batched so that they can be vectorised with NumPy.
"""

from dataclasses import dataclass

import numpy as np

_INSERT_BATCH_SIZE = 256
_BEAM_CELLS = 1 << 14
# A beam entry packs, from high bits to low, the distance (its sort key), the node id and a flag
# that is set once the node has been expanded. An empty slot sorts last and counts as expanded.
_EMPTY = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class Graph:
    """An HNSW index of unit ``vectors``, with one adjacency table per layer, bottom layer first.

    Tables are padded with -1. A layer with n rows holds the first n nodes, so node 0 is the entry
    point for every layer.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Index unit vectors, which must be in random order so each layer is a random sample."""
        layer_size = len(vectors)
        layers = [np.full((layer_size, 2 * degree), -1, np.int32)]
        while (layer_size := layer_size // degree) > 0:
            layers.append(np.full((layer_size, degree), -1, np.int32))
        graph = cls(vectors.astype(np.float32), layers)
        inserted = 1
        while inserted < len(vectors):
            batch = np.arange(
                inserted, min(2 * inserted, inserted + _INSERT_BATCH_SIZE, len(vectors))
            )
            graph._insert(batch, degree, beam)
            inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found per query, nearest first and padded with -1."""
        results = np.empty((len(queries), beam), np.int32)
        step = max(1, _BEAM_CELLS // beam)
        for start in range(0, len(queries), step):
            batch = queries[start : start + step].astype(np.float32)
            nearest = np.zeros((len(batch), 1), np.int64)
            for layer in self.layers[:0:-1]:
                nearest = self._search_layer(layer, batch, nearest, 1)
            results[start : start + step] = self._search_layer(
                self.layers[0], batch, nearest, beam
            )
        return results

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        nearest = np.zeros((len(batch), 1), np.int64)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            width = beam if len(new_nodes) else 1
            nearest = self._search_layer(
                layer, self.vectors[batch], nearest[:, :1], width
            )
            if not len(new_nodes):
                continue
            # Nodes in this batch are not yet reachable in the graph, so rank them by brute force.
            similarities = self.vectors[new_nodes] @ self.vectors[new_nodes].T
            np.fill_diagonal(similarities, np.inf)
            peers = new_nodes[np.argsort(-similarities, axis=1)[:, 1 : degree + 1]]
            selected = self._select(
                new_nodes, np.hstack([nearest[: len(new_nodes)], peers]), degree
            )
            layer[new_nodes, : selected.shape[1]] = selected
            rows, columns = np.nonzero(selected >= 0)
            self._link_back(layer, selected[rows, columns], new_nodes[rows])

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, new_nodes: np.ndarray
    ) -> None:
        """Add reverse edges from ``nodes`` to ``new_nodes``; prune overflowing neighbour lists."""
        is_new = (layer[nodes] != new_nodes[:, None]).all(axis=1)
        order = np.argsort(nodes[is_new], kind="stable")
        nodes = nodes[is_new][order]
        new_nodes = new_nodes[is_new][order]
        targets, first_indices, rows = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        width = layer.shape[1]
        slots = (
            (layer[nodes] >= 0).sum(axis=1)
            + np.arange(len(nodes))
            - first_indices[rows]
        )
        in_bounds = slots < 2 * width
        candidates = np.hstack([layer[targets], np.full((len(targets), width), -1)])
        candidates[rows[in_bounds], slots[in_bounds]] = new_nodes[in_bounds]
        has_overflow = candidates[:, width] >= 0
        if has_overflow.any():
            to_prune = candidates[has_overflow, : slots[in_bounds].max() + 1]
            candidates[has_overflow, :width] = self._select(
                targets[has_overflow], to_prune, width
            )
        layer[targets] = candidates[:, :width]

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping any closer to a chosen one than to the node."""
        entries = np.sort(
            self._entries(self.vectors[nodes], candidates, candidates >= 0), axis=1
        )
        candidates = _decode_node_ids(entries)
        distances = (entries >> 32).astype(np.int32).view(np.float32)
        vectors = self.vectors[candidates]
        occludes = 1 - vectors @ vectors.transpose(0, 2, 1) < distances[:, None, :]
        is_selected = candidates >= 0
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(
                occludes[:, i, i + 1 :] & is_selected[:, i, None]
            )
        top_indices = np.argsort(~is_selected, axis=1, kind="stable")[:, :limit]
        return np.take_along_axis(
            np.where(is_selected, candidates, -1), top_indices, axis=1
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run beam search, expanding each query's nearest unexpanded node until none remain."""
        active = np.arange(len(queries))
        beams = np.full((len(queries), width), _EMPTY)
        beams[:, :1] = self._entries(queries, entry_points, True)
        # The extra column is a sentinel, indexed by the -1 padding in neighbour lists.
        unvisited = np.ones((len(queries), len(layer) + 1), bool)
        unvisited[:, -1] = unvisited[active, entry_points[:, 0]] = False
        while len(active):
            slots = (beams[active] & 1).argmin(axis=1)
            beams[active, slots] |= 1
            neighbours = layer[_decode_node_ids(beams[active, slots])]
            entries = self._entries(
                queries[active], neighbours, unvisited[active[:, None], neighbours]
            )
            unvisited[active[:, None], neighbours] = False
            merged = np.sort(np.hstack([beams[active], entries]), axis=1)[:, :width]
            beams[active] = merged
            active = active[~(merged & 1).all(axis=1)]
        return _decode_node_ids(beams)

    def _entries(self, queries: np.ndarray, nodes: np.ndarray, mask) -> np.ndarray:
        similarities = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        distances = np.abs(1 - similarities).view(np.int32).astype(np.int64)
        return np.where(mask, distances << 32 | nodes << 1, _EMPTY)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY, -1, entries >> 1 & _NODE_MASK)
