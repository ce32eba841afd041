"""Thin Spark ML wrappers with fallbacks for inputs too small to train on."""

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    exp,
    from_json,
    lit,
    pmod,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from shoptrail.models.kmeans import sparse_kmeans
from shoptrail.workspace import materialise

# Spark ML keeps centroids as dense vectors in one process, and ten times as many during
# initialisation. This limit on the total values across all centroids caps that at 40 MB.
_DENSE_CENTRE_VALUES = 500_000
_INIT_STEPS = 5
_MAX_PASSES = 60
_TOLERANCE = 1e-3
_INDEXING_BUCKETS = 32
_SIGNIFICANT_DIGITS = 5


def fit_logistic_regression(
    train_df: DataFrame, label: Column, features: Mapping[str, Column]
) -> Column:
    """Fit a logistic regression on a boolean label and return the probability as a Column.

    Newton's method converges in a few passes over the data. Coefficients are rounded so that
    scores do not depend on task completion order. If there is only one class or no feature varies,
    every row gets the Laplace-smoothed positive rate.
    """
    columns = [feature.cast("double").alias(name) for name, feature in features.items()]
    train_df = materialise(
        train_df.select(label.cast("double").alias("label"), *columns)
    )
    num_rows, num_positives, *stddevs = train_df.agg(
        count("*"), count_if(col("label") == 1), *map(stddev_pop, features)
    ).first()
    scales = {
        name: _round_significant(stddev)
        for name, stddev in zip(features, stddevs)
        if (stddev or 0) > 1e-9
    }
    if not scales or num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))

    scaled = array_to_vector(
        array(*[col(name) / scale for name, scale in scales.items()])
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=10 / num_rows, tol=1e-3
    )
    model = estimator.fit(train_df.select("label", scaled.alias("features")))
    log_odds = lit(_round_significant(model.intercept)) + sum(
        features[name] * (_round_significant(coefficient) / scales[name])
        for name, coefficient in zip(scales, model.coefficients)
    )
    return 1 / (1 + exp(-log_odds))


def cluster_profiles(
    weights: DataFrame, key: str, clusters: int, seed: int = 0
) -> DataFrame:
    """Cluster keys by k-means on their profiles and return each key's ``total`` and ``cluster``.

    ``weights`` has one row per key and ``feature``, with a positive ``weight``. A key's profile is
    its L1-normalised weight vector. No features are dropped: if the centroids are too large for
    Spark ML, ``sparse_kmeans`` runs the same algorithm on DataFrames, with its own random
    initialisation.
    """
    weights = materialise(weights)
    # Index features within each hash bucket. The few unused dimensions are zero in every vector.
    bucket = pmod(F.hash("feature"), lit(_INDEXING_BUCKETS))
    offset = row_number().over(Window.partitionBy(bucket).orderBy("feature")) - 1
    features = weights.select("feature").distinct()
    features = materialise(
        features.withColumn("dimension", offset * _INDEXING_BUCKETS + bucket)
    )
    num_dimensions = (features.agg(F.max("dimension")).first()[0] or 0) + 1
    indexed_weights = weights.join(features, "feature")
    if clusters * num_dimensions > _DENSE_CENTRE_VALUES:
        entries = indexed_weights.select(col(key).alias("key"), "dimension", "weight")
        assignments = sparse_kmeans(
            entries, clusters, seed, _INIT_STEPS, _MAX_PASSES, _TOLERANCE
        )
        return assignments.toDF(key, "total", "cluster")

    profiles = indexed_weights.groupBy(key).agg(
        F.sum("weight").alias("total"),
        sort_array(collect_list(struct("dimension", "weight"))).alias("entries"),
    )
    shares = transform("entries.weight", lambda weight: weight / col("total"))
    shares = _sparse_vector(num_dimensions, col("entries.dimension"), shares)
    # Initial centroids are sampled by position, so the row order must be deterministic.
    points = materialise(
        profiles.sortWithinPartitions(key).select(
            key, "total", shares.alias("features")
        )
    )
    # Spark's k-means fails if it finds fewer than k distinct initial centroids.
    clusters = points.select("features").distinct().limit(clusters).count()
    if clusters < 2:
        return points.select(key, "total", lit(0).alias("cluster"))
    estimator = KMeans(
        k=clusters,
        seed=seed,
        initSteps=_INIT_STEPS,
        maxIter=_MAX_PASSES,
        tol=_TOLERANCE,
    )
    return (
        estimator.fit(points)
        .transform(points)
        .drop("features")
        .toDF(key, "total", "cluster")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via a JSON round trip, as Spark has no built-in for this."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct([value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def _round_significant(value: float) -> float:
    return float(f"{value:.{_SIGNIFICANT_DIGITS}g}")
