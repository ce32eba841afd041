"""Ad audience metrics: reach, frequency, overlap and demographics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
)

from shoptrail.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
)
from shoptrail.functions.text import normalised, or_unknown
from shoptrail.operators.overlap import (
    TILE_SIZE,
    at_least,
    jaccard,
    find_overlapping_pairs,
)
from shoptrail.operators.ranking import scalar_aggregate
from shoptrail.workspace import materialise


def compute_reach_and_frequency(clicks: DataFrame) -> DataFrame:
    """Compute each ad's distinct user count and click frequency distribution."""
    frequency = col("frequency")
    return (
        clicks.groupBy("adid", "userid")
        .agg(count("*").alias("frequency"))
        .groupBy("adid")
        .agg(
            F.sum(frequency).alias("click_count"),
            count("*").alias("users"),
            count_if(frequency == 1).alias("users_once"),
            count_if(frequency.between(2, 4)).alias("users_2_to_4"),
            count_if(frequency.between(5, 9)).alias("users_5_to_9"),
            count_if(frequency >= 10).alias("users_10_plus"),
            (F.max(frequency) / F.sum(frequency)).alias("top_user_share"),
        )
    )


def estimate_reach(clicks: DataFrame) -> DataFrame:
    """Estimate each ad's distinct users, per area and overall, shuffling only sketches."""
    by_area = clicks.groupBy("adid", "area").agg(
        count("*").alias("click_count"), distinct_sketch("userid").alias("users")
    )
    rollup_levels = create_map(lit("area"), "area", lit("all"), lit(None))
    return (
        by_area.select(
            "adid",
            "click_count",
            "users",
            explode(rollup_levels).alias("level", "area"),
        )
        .groupBy("level", "adid", "area")
        .agg(
            F.sum("click_count").alias("click_count"),
            estimate_distinct_count(merge_sketches("users")).alias("approx_users"),
        )
    )


def compute_audience_overlap(
    clicks: DataFrame, min_shared: int = 5, tile: int = TILE_SIZE
) -> DataFrame:
    """Find ad pairs with at least ``min_shared`` users in common, with their Jaccard similarity.

    Ads with fewer than ``min_shared`` users cannot qualify and are pruned before pairing. Users who
    clicked more than ``tile`` ads generate candidate pairs only among ads with enough such users
    to qualify. Their contribution to the remaining pairs is added by lookup.
    """
    memberships = clicks.select("userid", "adid").toDF("group", "item").distinct()
    pairs = find_overlapping_pairs(
        memberships, at_least(min_shared), small_group=tile, tile=tile
    )
    return pairs.select(
        "item_a", "item_b", "groups_a", "groups_b", "shared", jaccard()
    ).toDF("ad_a", "ad_b", "users_a", "users_b", "shared_users", "jaccard")


def compute_audience_by_profession(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Compare each profession's share of an ad's known users to its share of all known clickers."""
    professions = users.select(
        col("user_id").cast("string").alias("userid"),
        or_unknown(normalised("professional")).alias("profession"),
    )
    audience = materialise(
        clicks.groupBy("userid", "adid")
        .agg(count("*").alias("clicks"))
        .join(professions, "userid")
    )
    clicker_counts = audience.groupBy("profession").agg(
        count_distinct("userid").alias("clickers")
    )
    baseline_share = col("clickers") / scalar_aggregate(
        clicker_counts, F.sum("clickers")
    )
    return (
        audience.groupBy("adid", "profession")
        .agg(F.sum("clicks").alias("click_count"), count("*").alias("users"))
        .withColumn(
            "share", col("users") / F.sum("users").over(Window.partitionBy("adid"))
        )
        .join(clicker_counts, "profession")
        .withColumn("affinity", col("share") / baseline_share)
        .select("adid", "profession", "click_count", "users", "share", "affinity")
    )
