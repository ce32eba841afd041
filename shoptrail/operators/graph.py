"""Connected components via iterative joins, materialising each iteration to shared storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shoptrail.workspace import materialise_sized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component`` (minimum node id) and component ``size``.

    ``edges`` has the columns ``a`` and ``b``. Each iteration contracts every node into the neighbour
    with the lowest hash, which shrinks the graph by a constant factor even if it is one long chain
    (Bögeholz, Brand and Todor, 2020). The first iteration compares ids instead of hashes, so a
    star centred on a component's smallest node is resolved in one step.
    """
    edges = _normalise_edges(edges)
    contractions = [_compute_contraction_labels(edges, seed=0)]
    while not (
        edges := _normalise_edges(_relabel_edges(edges, contractions[-1]))
    ).isEmpty():
        contractions.append(_compute_contraction_labels(edges, seed=len(contractions)))

    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.select(
            col("node").alias("label"), col("label").alias("final")
        )
        labels = contraction.join(final_labels, "label", "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    labels = materialise_sized(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return labels.join(components, "label").drop("label")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialise_sized(ordered.filter(col("a") != col("b")).distinct())


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        priority = xxhash64(lit(seed), node_col) if seed else lit(0)
        return struct(priority.alias("lot"), col(node_col).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("best"),
    )
    return materialise_sized(
        candidates.groupBy("node").agg(F.min("best")["node"].alias("label"))
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("a", "label_a"), "a")
        .join(labels.toDF("b", "label_b"), "b")
        .select(col("label_a").alias("a"), col("label_b").alias("b"))
    )
