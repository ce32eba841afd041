"""Click fraud scoring, trained on a labelled subset of users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    log,
    log1p,
    right,
    xxhash64,
)

from shoptrail.models.fitting import fit_logistic_regression
from shoptrail.plans.ad_rings import click_slot_key
from shoptrail.workspace import materialise, materialise_sized

# Users whose ID ends in one of these digits are held out for model evaluation.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def fraud_scores(clicks: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a ``fraud_score`` from 0 to 1 for every user with ad clicks, labelled or not.

    The features cover known fraud patterns: many clicks on one ad in a day, clicks from many
    different cities, and clicks in the same second and location as another user's.
    """
    is_holdout = right(col("userid"), lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    users = materialise(_build_click_features(clicks))
    features = {
        "clicks": log("click_count"),
        "peak": log("peak"),
        "ads": log("ads"),
        "cities": log("cities"),
        "in_step": log1p("in_step"),
        "in_step_share": col("in_step") / col("click_count"),
    }
    train_labels = labels.filter(col("is_fraud").isin(0, 1) & ~is_holdout)
    score = fit_logistic_regression(
        users.join(train_labels, "userid"), col("is_fraud") == 1, features
    )
    return users.select(
        "userid",
        "click_count",
        is_holdout.alias("held_out"),
        score.alias("fraud_score"),
    )


def _build_click_features(clicks: DataFrame) -> DataFrame:
    slot = xxhash64(click_slot_key()).alias("slot")
    slot_clicks = materialise(
        clicks.groupBy("userid", "adid", "city", "day", slot).agg(
            count("*").alias("clicks")
        )
    )
    shared_slots = materialise_sized(
        slot_clicks.groupBy("slot").count().filter(col("count") > 1)
    )
    location_features = (
        slot_clicks.join(shared_slots, "slot", "left")
        .groupBy("userid")
        .agg(count_distinct("city").alias("cities"), count("count").alias("in_step"))
    )
    return (
        slot_clicks.groupBy("userid", "adid", "day")
        .agg(F.sum("clicks").alias("clicks"))
        .groupBy("userid")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.max("clicks").alias("peak"),
            count_distinct("adid").alias("ads"),
        )
        .join(location_features, "userid")
    )
