"""Connected components for duplicate graphs, where most components are small and dense."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from shoptrail.llm.batches import map_groups
from shoptrail.operators.graph import connected_components
from shoptrail.workspace import Store

EDGES_PER_TILE = 1 << 20


def find_connected_components(
    links: DataFrame, store: Store, edges_per_tile: int = EDGES_PER_TILE
) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``links`` is a materialised edge list with columns ``a`` and ``b``. Edges are hash-partitioned
    into tiles of bounded size, and each tile is reduced to a forest with union-find. Only the roots
    of trees that share a node across tiles go through the iterative ``connected_components``.
    """
    node_type = links.schema["a"].dataType.simpleString()
    tile_id = pmod(xxhash64("a", "b"), lit(links.count() // edges_per_tile + 1)).alias(
        "tile"
    )
    tiles = links.select("a", "b", tile_id).groupBy("tile")
    forest_df = store(
        map_groups(tiles, _reduce_tile, f"node {node_type}, root {node_type}")
    )
    min_roots_df = store(forest_df.groupBy("node").agg(F.min("root").alias("first")))
    if min_roots_df.count() == forest_df.count():
        return min_roots_df.toDF("node", "component")

    root_edges_df = (
        forest_df.join(min_roots_df, "node").select("first", "root").toDF("a", "b")
    )
    root_components_df = connected_components(root_edges_df).withColumnRenamed(
        "node", "first"
    )
    component = coalesce("component", "first").alias("component")
    return store(
        min_roots_df.join(root_components_df, "first", "left").select("node", component)
    )


def union_trees(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the trees of each (src, dst) pair in place, fully path-compressing ``roots``."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _reduce_tile(links: pa.Table) -> dict:
    endpoints = pa.concat_arrays(
        links["a"].chunks + links["b"].chunks
    ).dictionary_encode()
    roots = np.arange(len(endpoints.dictionary))
    union_trees(roots, *endpoints.indices.to_numpy().reshape(2, -1))
    return {"node": endpoints.dictionary, "root": endpoints.dictionary.take(roots)}
