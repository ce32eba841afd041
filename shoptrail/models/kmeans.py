"""K-means for high-dimensional sparse profiles whose centroids must be stored as a DataFrame.

A centroid is the mean of its members, with one row per feature present in any of them. Distances
are computed by joining on the feature, using |x - c|^2 = |x|^2 - 2 dot(x, c) + |c|^2. Regardless
of input size, only a few statistics per centroid and the pairwise distances between initialisation
candidates are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    least,
    lit,
    log,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from shoptrail.workspace import (
    Store,
    cached,
    materialise_sized,
    scratch_tables,
    compute_num_partitions,
)

# Profiles within this squared distance are too similar to seed separate clusters.
_DISTANCE_EPSILON = 1e-12
_FIXED_POINT_SCALE = float(2**60)


def sparse_kmeans(
    weights: DataFrame,
    k: int,
    seed: int,
    init_steps: int,
    max_iter: int,
    tolerance: float,
) -> DataFrame:
    """Run k-means and return each ``key`` with its ``total`` weight and zero-based ``cluster``.

    ``weights`` must be non-empty, with one row per ``key`` and ``dimension`` and a positive
    ``weight``. Iteration stops once no centroid moves more than ``tolerance``. Identical profiles
    share a cluster, so fewer than ``k`` distinct profiles produce fewer than ``k`` clusters.
    """
    with scratch_tables(weights.sparkSession) as store:
        weights = store(weights)
        totals = weights.groupBy("key").agg(F.sum("weight").alias("total"))
        totals = store(totals.withColumn("id", monotonically_increasing_id()))
        share = (col("weight") / col("total")).alias("share")
        shares = weights.join(totals, weights["key"].eqNullSafe(totals["key"]))
        shares = store(shares.select("id", "dimension", share))
        norms = shares.groupBy("id").agg(_dot("share", "share").alias("norm"))
        points = store(totals.join(norms, "id"))
        num_partitions = compute_num_partitions(weights.sparkSession, shares.count())

        def partition_and_sort(column: str) -> DataFrame:
            return shares.repartition(num_partitions, column).sortWithinPartitions(
                column
            )

        with cached(partition_and_sort("id")) as by_id, cached(
            partition_and_sort("dimension")
        ) as by_dimension:
            profiles = _Profiles(points, by_id, by_dimension, num_partitions, store)
            candidates = _candidates(profiles, 2 * k, init_steps, seed)
            initial_ids = _select_initial_centroids(shares, candidates, k, seed)
            assignments = _run_lloyd_iterations(
                profiles, initial_ids, max_iter, tolerance
            )
        return materialise_sized(
            totals.join(assignments, "id").select("key", "total", "cluster")
        )


@dataclass(frozen=True)
class _Profiles:
    """Points and their normalised weights, pre-partitioned for the two joins in each iteration."""

    points: DataFrame
    by_id: DataFrame
    by_dimension: DataFrame
    tasks: int
    store: Store

    def alone(
        self, ids: Sequence[int], first: int = 0
    ) -> tuple[DataFrame, dict[int, int]]:
        """Return members and sizes of singleton clusters for ``ids``, numbered from ``first``."""
        cluster_by_id = {
            point_id: cluster for cluster, point_id in enumerate(ids, first)
        }
        members = self.points.filter(col("id").isin(*ids))
        members = members.select(
            "id", _map_lookup(cluster_by_id, "id").alias("cluster")
        )
        return members, dict.fromkeys(cluster_by_id.values(), 1)

    def nearest(
        self, members: DataFrame, sizes: Mapping[int, int]
    ) -> tuple[DataFrame, dict[int, float]]:
        """Compute centroids from ``members`` and assign each point to the nearest ``cluster``.

        Returns the assignments and the centroid norms. Norms are squared, and a point's ``norm``
        plus its ``excess`` is its squared distance to the centroid.
        """
        means = (
            self.by_id.join(members.hint("merge"), "id")
            .repartition(self.tasks, "dimension")
            .groupBy("dimension", "cluster")
            .agg(
                _deterministic_sum(col("share") / _map_lookup(sizes, "cluster")).alias(
                    "mean"
                )
            )
        )
        with cached(means) as centroids:
            norms = dict(
                centroids.groupBy("cluster").agg(_dot("mean", "mean")).collect()
            )
            excess = _map_lookup(norms, "cluster") - 2 * col("dot")
            nearest_overlapping = (
                self.by_dimension.join(centroids.hint("merge"), "dimension")
                .groupBy("id", "cluster")
                .agg(_dot("share", "mean").alias("dot"))
                .groupBy("id")
                .agg(F.min(struct(excess.alias("excess"), "cluster")).alias("best"))
            )
            # A centroid sharing no feature with a point is never closer than the minimum-norm one.
            norm, cluster = min((norm, cluster) for cluster, norm in norms.items())
            fallback = struct(lit(norm).alias("excess"), lit(cluster).alias("cluster"))
            assignments = self.points.join(
                nearest_overlapping.hint("merge"), "id", "left"
            )
            assignments = assignments.withColumn("best", least("best", fallback))
            return self.store(assignments.select("id", "norm", "best.*")), norms


def _candidates(
    profiles: _Profiles, samples_per_step: int, steps: int, seed: int
) -> dict[int, int]:
    """Sample candidate centroids and map each one's ID to the number of points nearest to it.

    Each step samples from all points, weighted by squared distance to the nearest earlier
    candidate (k-means||, Bahmani et al., 2012).
    """
    candidate_ids: list[int] = []
    closest = profiles.points.selectExpr(
        "id", "key", "struct(4D AS distance, 0 AS cluster) AS own"
    )
    distance = col("own.distance")
    for step, count in enumerate([1, *[samples_per_step] * steps]):
        uniform = (pmod(xxhash64("key", lit(seed), lit(step)), lit(2**52)) + 1) / 2**52
        ranked = closest.filter(distance > _DISTANCE_EPSILON).orderBy(
            -log(uniform) / distance, "key"
        )
        sampled_ids = [row.id for row in ranked.limit(count).collect()]
        if not sampled_ids:
            break
        assignments, _ = profiles.nearest(
            *profiles.alone(sampled_ids, first=len(candidate_ids))
        )
        candidate_ids += sampled_ids
        new_match = struct((col("norm") + col("excess")).alias("distance"), "cluster")
        closest = profiles.store(
            closest.join(assignments, "id").select(
                "id", "key", least("own", new_match).alias("own")
            )
        )
    counts = closest.groupBy("own.cluster").count().collect()
    return {candidate_ids[cluster]: count for cluster, count in sorted(counts)}


def _select_initial_centroids(
    shares: DataFrame, candidates: Mapping[int, int], k: int, seed: int
) -> list[int]:
    """Select up to ``k`` well-separated points from the weighted candidates by greedy k-means++."""
    ids = list(candidates)
    weights = np.array(list(candidates.values()))
    index = _map_lookup({point_id: index for index, point_id in enumerate(ids)}, "id")
    entries = shares.filter(col("id").isin(ids)).select("dimension", index, "share")
    pairs = entries.toDF("dimension", "a", "x").join(
        entries.toDF("dimension", "b", "y"), "dimension"
    )
    gram_matrix = np.zeros((len(ids), len(ids)))
    for a, b, dot in (
        pairs.filter("a <= b").groupBy("a", "b").agg(_dot("x", "y")).collect()
    ):
        gram_matrix[a, b] = gram_matrix[b, a] = dot
    distances = (
        gram_matrix.diagonal()[:, None] - 2 * gram_matrix + gram_matrix.diagonal()
    )
    costs = np.where(distances > _DISTANCE_EPSILON, distances, 0) * weights

    rng = np.random.default_rng(seed)
    selected = [rng.choice(len(ids), p=weights / weights.sum())]
    while len(selected) < k and (cost := costs[selected].min(axis=0)).any():
        trials = rng.choice(len(ids), size=k, p=cost / cost.sum())
        selected.append(trials[np.minimum(cost, costs[trials]).sum(axis=1).argmin()])
    return [ids[index] for index in selected]


def _run_lloyd_iterations(
    profiles: _Profiles, initial_ids: Sequence[int], max_iter: int, tolerance: float
) -> DataFrame:
    """Run Lloyd's algorithm from the given initial points and return the final assignments."""
    members, sizes = profiles.alone(initial_ids)
    assignments, _ = profiles.nearest(members, sizes)
    for _ in range(max_iter):
        cluster_stats = (
            assignments.groupBy("cluster").agg(F.count("*"), avg("excess")).collect()
        )
        non_empty_sizes = {cluster: size for cluster, size, _ in cluster_stats}
        # An empty cluster retains its previous members so that its centroid stays unchanged.
        retained = members.filter(
            col("cluster").isin(sizes.keys() - non_empty_sizes.keys())
        )
        members = assignments.select("id", "cluster")
        if len(non_empty_sizes) < len(sizes):
            members = members.union(profiles.store(retained))
        sizes |= non_empty_sizes
        assignments, norms = profiles.nearest(members, sizes)
        # Squared centroid shift = mean excess for the old centroid + squared norm of the new one.
        if all(
            excess + norms[cluster] <= tolerance**2
            for cluster, _, excess in cluster_stats
        ):
            break
    return assignments


def _map_lookup(mapping: Mapping[int, float], key_col: str) -> Column:
    keys = np.array(list(mapping), np.int64)
    values = list(mapping.values())
    return map_from_arrays(lit(keys), lit(values))[col(key_col)]


def _dot(left: str, right: str) -> Column:
    return _deterministic_sum(col(left) * col(right))


def _deterministic_sum(parts: Column) -> Column:
    """Sum in fixed point so the result is independent of row order. The total must be at most 1."""
    return F.sum((parts * _FIXED_POINT_SCALE).cast("long")) / _FIXED_POINT_SCALE
