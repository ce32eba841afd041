"""Last-click and linear attribution of orders to ads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.functions.actions import is_order
from shoptrail.functions.aggregates import sum_if
from shoptrail.functions.text import exact_id
from shoptrail.functions.times import DAY_MS, HOUR_MS, SECOND_MS
from shoptrail.operators.sequences import asof_join, interval_sum
from shoptrail.sources.actions import parse_action_times
from shoptrail.workspace import materialise


def get_account_clicks(clicks: DataFrame) -> DataFrame:
    """Parse ``userid`` into a numeric ``user_id``, dropping clicks with guest tokens."""
    return clicks.withColumn("user_id", exact_id("userid")).filter(
        col("user_id").isNotNull()
    )


def get_account_orders(actions: DataFrame) -> DataFrame:
    """Return ``user_id``, ``action_time`` and ``order_ms`` for orders placed by accounts."""
    return parse_action_times(actions.filter(is_order()), "user_id").select(
        "user_id", "action_time", (col("second") * SECOND_MS).alias("order_ms")
    )


def attribute_orders(
    actions: DataFrame, clicks: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Attribute each order to the user's last ad click within ``lookback_ms``, if any."""
    orders = get_account_orders(actions).withColumnRenamed("order_ms", "ms").distinct()
    ad_clicks = (
        get_account_clicks(clicks)
        .groupBy("user_id", "ms")
        .agg(F.min("adid").alias("adid"))
    )
    return asof_join(
        orders, ad_clicks, "user_id", "ms", HOUR_MS, within=lookback_ms
    ).select("user_id", "action_time", "match.adid", col("match.ms").alias("click_ms"))


def compute_linear_attribution(
    actions: DataFrame, clicks: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Compute credit per ad, splitting each order evenly across the clicks in its lookback window.

    The first pass counts eligible clicks per order, and the second sums order credit per click.
    Credits are decimals, so the running sum returns to exactly zero between orders.
    """
    event_ms = col("ms")
    touchpoints = materialise(
        get_account_clicks(clicks).groupBy("user_id", "ms", "adid").count()
    )
    click_intervals = touchpoints.withColumns(
        {"first": event_ms, "last": event_ms + lookback_ms, "value": col("count")}
    )
    orders = (
        get_account_orders(actions)
        .select("user_id", col("order_ms").alias("ms"))
        .distinct()
    )
    credit_per_click = (1 / col("total")).cast("decimal(24, 20)")
    credit_intervals = (
        interval_sum(orders, click_intervals, "user_id", "ms", HOUR_MS)
        .filter(col("total") > 0)
        .withColumns(
            {
                "first": event_ms - lookback_ms,
                "last": event_ms,
                "value": credit_per_click,
            }
        )
    )
    return (
        interval_sum(
            touchpoints, materialise(credit_intervals), "user_id", "ms", HOUR_MS
        )
        .groupBy("adid")
        .agg(
            F.sum("count").alias("click_count"),
            sum_if(col("total") > 0, "count").alias("assisting_clicks"),
            F.sum(col("total").cast("double") * col("count")).alias("order_credit"),
        )
    )
