"""Clustering of users and search keywords by click behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    nullif,
)

from shoptrail.functions.actions import NO_ID, is_click
from shoptrail.functions.aggregates import weighted_argmax
from shoptrail.models.fitting import cluster_profiles
from shoptrail.plans.search import match_searches_to_clicks
from shoptrail.workspace import materialise


def interest_segments(
    actions: DataFrame, num_segments: int = 6, min_clicks: int = 20
) -> DataFrame:
    """Cluster active users into segments by their distribution of clicks across categories."""
    weights = (
        actions.filter(is_click() & col("user_id").isNotNull())
        .groupBy("user_id", col("click_category_id").alias("feature"))
        .agg(count("*").alias("weight"))
    )
    totals = weights.groupBy("user_id").agg(F.sum("weight").alias("clicks"))
    weights = weights.join(totals.filter(col("clicks") >= min_clicks), "user_id").drop(
        "clicks"
    )
    return cluster_profiles(weights, "user_id", num_segments).toDF(
        "user_id", "click_count", "segment"
    )


def keyword_topics(actions: DataFrame, topics: int = 40) -> DataFrame:
    """Cluster keywords into topics by the categories and products clicked right after a search.

    Returns every keyword with a click-through, along with its ``topic``, the topic's ``label`` (its
    keyword with the most click-throughs), and the keyword's ``answers`` and ``top_category``.
    ``answers`` counts click-throughs by distinct session and clicked product, so repeated searches
    do not inflate it.
    """
    click_throughs = materialise(
        match_searches_to_clicks(actions, "click_category_id", "click_product_id")
        .filter(col("answer").isNotNull())
        .groupBy(
            "keyword",
            col("answer.click_category_id").alias("category"),
            col("answer.click_product_id").alias("product"),
        )
        .agg(count_distinct("session_id").alias("answers"))
    )
    features = array(
        concat(lit("category "), "category"),
        concat(lit("product "), nullif(col("product"), lit(NO_ID))),
    )
    weights = (
        click_throughs.withColumn("feature", explode(array_compact(features)))
        .groupBy("keyword", "feature")
        .agg(F.sum("answers").alias("weight"))
    )
    keywords = materialise(
        click_throughs.groupBy("keyword", "category")
        .agg(F.sum("answers").alias("answers"))
        .groupBy("keyword")
        .agg(
            F.sum("answers").alias("answers"),
            weighted_argmax("category", "answers").alias("top_category"),
        )
        .join(cluster_profiles(weights, "keyword", topics), "keyword")
        .withColumnRenamed("cluster", "topic")
    )
    labels = keywords.groupBy("topic").agg(
        weighted_argmax("keyword", "answers").alias("label")
    )
    return keywords.join(broadcast(labels), "topic").select(
        "keyword", "topic", "label", "answers", "top_category"
    )
