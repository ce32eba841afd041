"""Incrementally loaded daily category tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when, xxhash64

from shoptrail.functions.actions import is_click
from shoptrail.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
)
from shoptrail.functions.times import format_epoch_day
from shoptrail.plans.categories import count_category_events, sum_category_counts
from shoptrail.plans.users import WEEK_DAYS
from shoptrail.sinks.folders import (
    day_partition_value,
    collect_distinct_days,
    exists,
    overwrite_day_partitions,
    overwrite_partitions,
)
from shoptrail.sources.actions import read_actions, parse_action_times
from shoptrail.workspace import new_folder


def merge_daily_metrics(actions: DataFrame, load_name: str, output: str) -> DataFrame:
    """Merge one load of actions into the daily category counts, and return the whole table."""
    counts = count_category_events(actions.filter(col("date").isNotNull()), ["date"])
    counts = counts.withColumn("day", day_partition_value("date"))
    merged = _merge_load(
        counts, load_name, output, lambda df: sum_category_counts(df, ["day", "date"])
    )
    return merged.drop("day")


def daily_category_metrics_load(
    spark: SparkSession, source: str, load_name: str, output: str
) -> DataFrame:
    """Merge the source's actions, as one named load, into the stored daily category counts."""
    return merge_daily_metrics(read_actions(spark, source), load_name, output)


def build_daily_visitor_sketches(actions: DataFrame) -> DataFrame:
    """Compute the click count and a distinct ``visitors`` sketch per category and day."""
    return (
        parse_action_times(actions.filter(is_click()), "user_id")
        .groupBy(col("click_category_id").alias("category_id"), "day")
        .agg(
            count("*").alias("click_count"),
            distinct_sketch("user_id").alias("visitors"),
        )
    )


def estimate_rolling_visitors(
    sketches: DataFrame, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Estimate distinct visitors per category, both daily and over the trailing ``window_days``."""
    is_same_day = col("days_on") == 0
    return (
        sketches.withColumn("users", estimate_distinct_count("visitors"))
        .withColumn("days_on", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(
            "category_id",
            format_epoch_day(col("day") + col("days_on")).alias("activity_date"),
        )
        .agg(
            F.max(when(is_same_day, col("click_count"))).alias("click_count"),
            F.max(when(is_same_day, col("users"))).alias("approx_users_1d"),
            estimate_distinct_count(merge_sketches("visitors")).alias(
                f"approx_users_{window_days}d"
            ),
        )
        .filter(col("click_count").isNotNull())
    )


def approx_category_weekly_visitors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    load_name: str | None = None,
) -> DataFrame:
    """Store a visitor sketch per category and day, and estimate seven-day visitors from them.

    The source actions are merged into the stored sketches as one load, so late-arriving rows count
    towards their event date. A load replaces any earlier load with the same name, which defaults to
    a content hash. Estimates use only the sketches, so daily runs never rescan historical actions.
    """
    actions = read_actions(spark, source)
    sketches = build_daily_visitor_sketches(actions).withColumn(
        "day_number", col("day")
    )

    def merge_partial_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy("category_id", "day", "day_number").agg(
            F.sum("click_count").alias("click_count"),
            merge_sketches("visitors").alias("visitors"),
        )

    stored_sketches = _merge_load(
        sketches.withColumn("day", format_epoch_day("day")),
        load_name or _compute_content_hash(actions),
        output or new_folder(spark, "visitors"),
        merge_partial_aggregates,
    )
    return estimate_rolling_visitors(
        stored_sketches.withColumn("day", col("day_number"))
    )


def _merge_load(
    df: DataFrame,
    load_name: str,
    output: str,
    merge_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write a load to its partition in ``output/loads``, then refresh and return ``output/daily``.

    Each ``day`` partition in this load or its previous version is recomputed from all loads. Other
    partitions are untouched. This makes the operation idempotent, even when retried after a
    partial failure.
    """
    if not load_name:
        raise ValueError(
            "a load needs a name, by which a second delivery of it is recognised"
        )
    spark, path = df.sparkSession, f"{output}/loads"
    df = df.withColumn("load", lit(load_name))

    def get_load_days(loads: DataFrame) -> set[str]:
        return collect_distinct_days(loads.filter(col("load") == load_name), col("day"))

    days = (
        get_load_days(spark.read.schema(df.schema).parquet(path))
        if exists(spark, path)
        else set()
    )
    loads = overwrite_partitions(df, path, "load")
    days |= get_load_days(loads)
    return overwrite_day_partitions(
        merge_func(loads.filter(col("day").isin(days))), f"{output}/daily", "day", days
    )


def _compute_content_hash(actions: DataFrame) -> str:
    """Derive a load name from a content hash that ignores row order but counts duplicates."""
    return f"content-{actions.agg(F.sum(xxhash64('*').cast('decimal(20)'))).first()[0]}"
