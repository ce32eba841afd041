"""Product recommendations based on popularity and user category affinity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    mode,
    shiftright,
    struct,
    xxhash64,
)

from shoptrail.functions.actions import has_id, id_or_null
from shoptrail.functions.times import day_number
from shoptrail.operators.ranges import explode_range
from shoptrail.operators.ranking import top_per_group, scalar_aggregate
from shoptrail.operators.sequences import with_window_measures, running_sum
from shoptrail.sources.actions import parse_action_times
from shoptrail.workspace import materialise

# Maximum weight of a user's category affinity versus global popularity, and the number of clicked
# products at which it reaches half that weight.
_AFFINITY_WEIGHT = 0.5
_AFFINITY_HALF_SATURATION = 15

_ALL_CATEGORIES = "all"
# The top four bits of a hash spread equally popular products over 16 slices.
_HASH_SLICE_SHIFT = 60


def recommend_products(actions: DataFrame, cutoff: str, top_k: int = 10) -> DataFrame:
    """Recommend the ``top_k`` unclicked products that each user is most likely to click.

    The score is a mixture of global popularity and popularity within categories the user has
    clicked. Each category is ranked once. If a user has clicked ``n`` of its products, only the top
    ``n + top_k`` are needed as candidates, so cost scales with clicks rather than with users times
    products. Trains on clicks before the ``cutoff`` day.
    """
    interactions = materialise(
        parse_action_times(actions.filter(has_id("click_product_id")), "user_id")
        .filter(col("day") < day_number(cutoff))
        .groupBy("user_id", col("click_product_id").alias("product_id"))
        .agg(F.max(id_or_null("click_category_id")).cast("string").alias("shelf"))
    )
    candidate_ranks = explode_range(
        _compute_user_category_weights(interactions),
        "place",
        lit(1),
        col("seen") + top_k,
    )
    score = col("by_crowd") * col("shop_share") + col("by_taste") * col("shelf_share")
    scored = (
        candidate_ranks.join(
            _rank_products_by_popularity(interactions), ["shelf", "place"]
        )
        .groupBy("user_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(interactions, ["user_id", "product_id"], "left_anti")
    )
    recommendations = top_per_group(
        scored, ["user_id"], [desc("score"), "product_id"], top_k
    )
    return recommendations.select("user_id", "rank", "product_id", "score")


def _rank_products_by_popularity(interactions: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) by distinct users, in its category and globally."""
    products = materialise(
        interactions.groupBy("product_id")
        .agg(
            count("*").alias("users"), mode("shelf", deterministic=True).alias("shelf")
        )
        .withColumn("shelf", explode(array("shelf", lit(_ALL_CATEGORIES))))
        .withColumns({"fewest": -col("users"), "lot": xxhash64("product_id")})
    )
    slice_key = struct("fewest", shiftright("lot", _HASH_SLICE_SHIFT))
    ranked = with_window_measures(
        products, ["shelf"], ["fewest", "lot"], slice_key, place=running_sum(lit(1))
    )
    category_totals = products.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
    return ranked.join(category_totals, "shelf").select(
        "shelf",
        "place",
        "product_id",
        (col("users") / col("shelf_users")).alias("shelf_share"),
        (col("users") / scalar_aggregate(interactions, count("*"))).alias("shop_share"),
    )


def _compute_user_category_weights(interactions: DataFrame) -> DataFrame:
    """Compute mixture weights and the clicked product count (``seen``) per user and category."""
    per_category = interactions.groupBy("user_id", "shelf").agg(
        count("*").alias("seen")
    )
    per_user = per_category.groupBy("user_id").agg(F.sum("seen").alias("total"))
    affinity = (
        _AFFINITY_WEIGHT * col("total") / (col("total") + _AFFINITY_HALF_SATURATION)
    )
    all_categories = per_user.withColumns(
        {"shelf": lit(_ALL_CATEGORIES), "seen": col("total"), "by_taste": lit(0.0)}
    )
    return (
        per_category.join(per_user, "user_id")
        .withColumn("by_taste", affinity * col("seen") / col("total"))
        .unionByName(all_categories)
        .withColumn("by_crowd", 1 - affinity)
    )
