"""Page views in session order, used as the input to all page and path analyses.

A view is an action with a session id, a page id and a valid timestamp. Views are ordered within a
session by time, then page. Views that match on all three are deduplicated into one row, with their
count in ``copies``. This limits each session-hour to 3,600 rows per page, even for crawlers or
misbehaving clients, and a task only needs to hold one session-hour at a time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, stack, when

from shoptrail.functions.actions import is_order
from shoptrail.functions.times import HOUR_S, SECOND_MS, period_index, time_text
from shoptrail.operators.ranges import explode_range
from shoptrail.operators.sequences import (
    WindowMeasure,
    with_window_measures,
    lead_value,
    lag_value,
    running_sum,
    slice_exceeds,
)
from shoptrail.sources.actions import parse_action_times
from shoptrail.workspace import ROWS_PER_TASK

# Session-hours with more views than this are treated as skewed and exploded across multiple tasks.
_SKEWED_HOUR_THRESHOLD = ROWS_PER_TASK // 10


def aggregate_page_views(actions: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``copies`` and extra aggregates per ``session_id``, ``second`` and ``page_id``."""
    return (
        parse_action_times(actions, "session_id", "page_id")
        .groupBy("session_id", "second", "page_id")
        .agg(count("*").alias("copies"), *aggregates)
    )


def scan_sessions(
    views: DataFrame, *, ends_only: bool = False, **measures: WindowMeasure
) -> DataFrame:
    """Add per-session window measures to the output of ``aggregate_page_views``.

    If ``ends_only`` is set, return only the last row of each session-hour.
    """
    order_by = ["second", "page_id"]
    hour_bucket = period_index("second", HOUR_S)
    return with_window_measures(
        views, ["session_id"], order_by, hour_bucket, ends_only=ends_only, **measures
    )


def explode_transitions(
    views: DataFrame,
    output_col: str,
    self_transition: Column | str,
    next_transition: Column | str,
) -> DataFrame:
    """Explode each row into its outgoing transitions, as ``output_col`` with a ``weight``.

    ``self_transition`` is the value for transitions between duplicate views, with weight
    ``copies - 1``. ``next_transition`` is the value for the transition to the next row, with
    weight 1. Null values (such as at the end of a session) and zero weights are dropped.
    """
    one = lit(1).cast("bigint")
    transitions = stack(
        lit(2), self_transition, col("copies") - one, next_transition, one
    )
    exploded = views.select("*", transitions.alias(output_col, "weight"))
    return exploded.filter(col(output_col).isNotNull() & (col("weight") > 0))


def number_session_views(actions: DataFrame) -> DataFrame:
    """Return one row per view with its ``step_no``, previous and next page, and dwell time."""
    # Spark would otherwise infer this filter only for the skewed hours, causing a separate scan.
    has_hour = period_index("second", HOUR_S).isNotNull()
    views = scan_sessions(
        aggregate_page_views(actions).filter(has_hour),
        last_step=running_sum("copies"),
        page_before=lag_value("page_id"),
        page_after=lead_value("page_id"),
        left_at=lead_value("second"),
        crowded=slice_exceeds("copies", _SKEWED_HOUR_THRESHOLD),
    )
    first_step = col("last_step") - col("copies") + 1
    is_first = col("step_no") == first_step
    is_last = col("step_no") == col("last_step")
    dwell_ms = (col("left_at") - col("second")) * SECOND_MS
    return explode_range(
        views, "step_no", first_step, "last_step", spread=col("crowded")
    ).select(
        "session_id",
        "step_no",
        "page_id",
        "second",
        when(is_first, col("page_before"))
        .otherwise(col("page_id"))
        .alias("previous_page"),
        when(is_last, col("page_after")).otherwise(col("page_id")).alias("next_page"),
        when(is_last, dwell_ms).otherwise(0).alias("dwell_ms"),
    )


def build_session_steps(actions: DataFrame) -> DataFrame:
    """Return ``number_session_views`` with ``second`` formatted as the original ``action_time``."""
    views = number_session_views(actions).withColumn("second", time_text("second"))
    return views.withColumnRenamed("second", "action_time")


def get_views_before_first_order(actions: DataFrame) -> DataFrame:
    """Return each session's views strictly before its first order, or all views if it has none.

    ``next_page`` is the page of the next returned view. It is null for the last one, where
    ``then_orders`` indicates whether the session goes on to place an order.
    """
    views = aggregate_page_views(actions, (~bool_or(is_order())).alias("browsing"))
    # Sort orders first within a second so that other views in the same second are excluded.
    windowed_views = with_window_measures(
        views,
        ["session_id"],
        ["second", "browsing", "page_id"],
        period_index("second", HOUR_S),
        orders=running_sum((~col("browsing")).cast("int")),
        page_after=lead_value("page_id"),
        browses_on=lead_value("browsing"),
    )
    return windowed_views.filter(col("orders") == 0).select(
        "session_id",
        "second",
        "page_id",
        "copies",
        when(col("browses_on"), col("page_after")).alias("next_page"),
        col("browses_on").eqNullSafe(False).alias("then_orders"),
    )
