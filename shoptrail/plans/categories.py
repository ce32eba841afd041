"""Click, order and payment metrics and rankings by product category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    posexplode,
    try_divide,
    when,
)

from shoptrail.functions.actions import is_click, is_order, is_pay
from shoptrail.functions.text import list_items, normalised, or_unknown
from shoptrail.functions.times import format_epoch_day, week_start
from shoptrail.operators.ranking import top_overall, top_per_group, compute_rank_counts
from shoptrail.plans.conditions import parse_conditions, join_conditions_by_date
from shoptrail.sources.actions import parse_action_times

METRICS = ("click", "order", "pay")
COUNT_COLUMNS = tuple(f"{metric}_count" for metric in METRICS)

_VALID_AGE_RANGE = (1, 119)
_NO_AGE_BAND = -1


def category_rank_order() -> list[Column]:
    """Return the category sort order: clicks, orders and payments descending, then the ID string."""
    return [*map(desc, COUNT_COLUMNS), asc("category_id")]


def explode_category_events(actions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode actions into one row per clicked, ordered or paid category.

    Returns the ``keep`` columns, ``metric``, ``category_id`` and ``item_no``. IDs remain strings
    because lists may contain items such as ' 7' or 'n/a'. Supports streaming input.
    """
    metric = when(is_click(), "click").when(is_order(), "order").when(is_pay(), "pay")
    categories = (
        when(col("metric") == "click", array(col("click_category_id").cast("string")))
        .when(col("metric") == "order", list_items("order_category_ids"))
        .when(col("metric") == "pay", list_items("pay_category_ids"))
    )
    return (
        actions.withColumn("metric", metric)
        .select(*keep, "metric", posexplode(categories).alias("place", "category_id"))
        .select(*keep, "metric", "category_id", (col("place") + 1).alias("item_no"))
    )


def count_category_events(
    actions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count clicks, orders and payments per category and ``group_cols``. Supports streaming input."""
    count_aggs = [
        count_if(col("metric") == m).alias(name)
        for m, name in zip(METRICS, COUNT_COLUMNS)
    ]
    return (
        explode_category_events(actions, group_cols)
        .groupBy(*group_cols, "category_id")
        .agg(*count_aggs)
    )


def sum_category_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum partial ``count_category_events`` results per category and ``group_cols``."""
    return counts.groupBy(*group_cols, "category_id").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def rank_hot_categories(actions: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` categories with their ``rank`` and counts."""
    ranked = top_overall(count_category_events(actions), category_rank_order(), size)
    return ranked.select("rank", "category_id", *COUNT_COLUMNS)


def rank_top_sessions(
    actions: DataFrame, categories: int = 10, sessions: int = 10
) -> DataFrame:
    """Return the top sessions by click count for each of the top categories."""
    top_categories = (
        count_category_events(actions).orderBy(*category_rank_order()).limit(categories)
    )
    session_clicks = (
        actions.filter(is_click() & col("session_id").isNotNull())
        .select(
            col("click_category_id").cast("string").alias("category_id"), "session_id"
        )
        .join(broadcast(top_categories), "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(count("*").alias("click_count"))
    )
    ranked = top_per_group(
        session_clicks, ["category_id"], [desc("click_count"), "session_id"], sessions
    )
    return ranked.select("category_id", "rank", "session_id", "click_count")


def rank_hot_categories_per_condition(
    actions: DataFrame, conditions: DataFrame, size: int = 10
) -> DataFrame:
    """Rank the top categories in each condition's date range, using pre-aggregated daily counts."""
    daily_counts = join_conditions_by_date(
        count_category_events(actions, ["date"]), parse_conditions(conditions)
    )
    counts = sum_category_counts(daily_counts, ["condition_id"])
    ranked = top_per_group(counts, ["condition_id"], category_rank_order(), size)
    return ranked.select("condition_id", "rank", "category_id", *COUNT_COLUMNS)


def rank_hot_categories_per_demographic(
    actions: DataFrame, users: DataFrame, size: int = 3
) -> DataFrame:
    """Rank the categories most clicked by known users, per gender and ten-year age band."""
    age = col("age")
    demographics = users.select(
        "user_id",
        or_unknown(normalised("gender")).alias("gender"),
        when(age.between(*_VALID_AGE_RANGE), age - age % 10)
        .otherwise(_NO_AGE_BAND)
        .alias("age_band"),
    )
    counts = (
        actions.filter(is_click())
        .groupBy("user_id", col("click_category_id").alias("category_id"))
        .agg(count("*").alias("clicks"))
        .join(demographics, "user_id")
        .groupBy("gender", "age_band", "category_id")
        .agg(F.sum("clicks").alias("click_count"), count("*").alias("users"))
    )
    order_by = [desc("click_count"), "category_id"]
    return top_per_group(counts, ["gender", "age_band"], order_by, size).select(
        "gender", "age_band", "rank", "category_id", "click_count", "users"
    )


def compute_weekly_rank_changes(actions: DataFrame) -> DataFrame:
    """Compare each category's weekly click count and rank with the previous calendar week."""
    weekly_counts = (
        parse_action_times(actions.filter(is_click()))
        .groupBy(
            week_start("day").alias("week"),
            col("click_category_id").alias("category_id"),
        )
        .agg(count("*").alias("click_count"))
    )
    ranked = weekly_counts.join(
        compute_rank_counts(weekly_counts, "week", "click_count"),
        ["week", "click_count"],
    ).withColumn("rank", (col("above") + 1).cast("int"))
    previous_week_window = (
        Window.partitionBy("category_id").orderBy("week").rangeBetween(-7, -7)
    )
    return ranked.select(
        format_epoch_day("week").alias("week_start"),
        "category_id",
        "click_count",
        "rank",
        F.max("click_count").over(previous_week_window).alias("previous_count"),
        F.max("rank").over(previous_week_window).alias("previous_rank"),
    ).withColumn("rank_gain", col("previous_rank") - col("rank"))


def compute_session_conversion(actions: DataFrame) -> DataFrame:
    """Compute session-level click-to-order and order-to-payment conversion per category."""
    clicked, ordered, paid = (col(name) > 0 for name in COUNT_COLUMNS)
    return (
        count_category_events(
            actions.filter(col("session_id").isNotNull()), ["session_id"]
        )
        .filter(clicked)
        .groupBy("category_id")
        .agg(
            count("*").alias("click_sessions"),
            count_if(ordered).alias("order_sessions"),
            count_if(ordered & paid).alias("pay_sessions"),
        )
        .withColumn("order_rate", col("order_sessions") / col("click_sessions"))
        .withColumn("pay_rate", try_divide("pay_sessions", "order_sessions"))
    )
