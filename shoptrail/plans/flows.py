"""Conversion rates along a target page flow, such as home page to checkout.

Single-hop rates sort each session by the raw ``action_time`` string, so rows with malformed
timestamps are still included and can interrupt a hop.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    stack,
    struct,
    when,
)

from shoptrail.functions.times import extract_date_hour
from shoptrail.operators.sequences import (
    WindowMeasure,
    with_window_measures,
    lead_value,
    lag_value,
)
from shoptrail.parameters import CHECKOUT_FLOW, PageFlow, flow_hops
from shoptrail.plans.conditions import (
    get_condition_hops,
    parse_conditions,
    join_conditions_by_date,
)
from shoptrail.plans.views import explode_transitions
from shoptrail.workspace import materialise


def compute_hop_conversion(
    actions: DataFrame, flow: PageFlow = CHECKOUT_FLOW
) -> DataFrame:
    """Compute the share of source page views that lead to the target page for each hop in the flow.

    Hops with no observed transitions are omitted.
    """
    page_pairs = flow_hops(flow)
    is_source_page = col("page_id").isin([from_page for from_page, _ in page_pairs])
    with_next_page = _scan_by_time_string(
        _deduplicate_with_counts(actions),
        ["session_id"],
        next_page=lead_value("page_id"),
    )
    hops = (
        explode_transitions(
            with_next_page.filter(is_source_page), "to_page", "page_id", "next_page"
        )
        .groupBy(col("page_id").alias("from_page"), "to_page")
        .agg(F.sum("weight").alias("hops"))
        .withColumn("page_flow", concat_ws("-", "from_page", "to_page"))
    )
    # At most one row per page in the flow, so this side is safe to broadcast.
    views = (
        actions.filter(is_source_page)
        .groupBy(col("page_id").alias("from_page"))
        .agg(count("*").alias("views"))
    )
    return (
        hops.filter(
            col("page_flow").isin(
                [f"{from_page}-{to_page}" for from_page, to_page in page_pairs]
            )
        )
        .join(broadcast(views), "from_page")
        .select("page_flow", "from_page", "to_page", "hops", "views", conversion_rate())
    )


def compute_hop_conversion_per_condition(
    actions: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute single-hop conversion for each condition, using its own flow and date range.

    Sessions are sorted once rather than once per condition. Adjacent rows with the same date stay
    adjacent in every range containing that date, so their hops are pre-aggregated by date. Only the
    few rows at a session's date boundaries are re-sorted for each condition.
    """
    conditions = parse_conditions(conditions)
    same_date_hops, boundary_rows = _compute_hops_and_date_boundaries(actions)
    cross_date_hops = _scan_by_time_string(
        join_conditions_by_date(boundary_rows, conditions),
        ["condition_id", "session_id"],
        ["date"],
        to_page=lead_value("page_id"),
    ).filter("ends_date")
    hops = (
        join_conditions_by_date(same_date_hops, conditions)
        .unionByName(
            cross_date_hops.withColumn("weight", lit(1)), allowMissingColumns=True
        )
        .groupBy("condition_id", col("page_id").alias("from_page"), "to_page")
        .agg(F.sum("weight").alias("hops"))
    )
    daily_views = actions.groupBy("date", "page_id").agg(count("*").alias("views"))
    views = (
        join_conditions_by_date(daily_views, conditions)
        .groupBy("condition_id", col("page_id").alias("from_page"))
        .agg(F.sum("views").alias("views"))
    )
    return (
        hops.join(
            get_condition_hops(conditions), ["condition_id", "from_page", "to_page"]
        )
        .join(views, ["condition_id", "from_page"])
        .select(
            "condition_id", "from_page", "to_page", "hops", "views", conversion_rate()
        )
    )


def conversion_rate() -> Column:
    """Return the ratio of ``hops`` to ``views``."""
    return (col("hops") / col("views")).alias("conversion_rate")


def _deduplicate_with_counts(actions: DataFrame, *extra_keys: str) -> DataFrame:
    required_keys = ["session_id", "action_time", "page_id"]
    for key in required_keys:
        actions = actions.filter(col(key).isNotNull())
    return actions.groupBy(*required_keys, *extra_keys).agg(count("*").alias("copies"))


def _scan_by_time_string(
    df: DataFrame,
    partition_keys: Sequence[str],
    tie_breakers: Sequence[str] = (),
    **measures: WindowMeasure,
) -> DataFrame:
    order_by = ["action_time", "page_id", *tie_breakers]
    return with_window_measures(
        df, partition_keys, order_by, extract_date_hour("action_time"), **measures
    )


def _compute_hops_and_date_boundaries(
    actions: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return daily counts of same-date hops, and the rows on either side of a date boundary."""
    date_struct = struct("date")
    windowed = _scan_by_time_string(
        _deduplicate_with_counts(actions, "date"),
        ["session_id"],
        ["date"],
        next_page=lead_value("page_id"),
        next_date=lead_value(date_struct),
        previous_date=lag_value(date_struct),
    )
    is_date_end = coalesce(col("next_date") != date_struct, lit(False))
    is_boundary = is_date_end | (col("previous_date") != date_struct)
    # Preserve the keys of boundary rows and aggregate the rest, in one pass over the window.
    aggregated = materialise(
        windowed.groupBy(
            "date",
            "page_id",
            when(~is_date_end, col("next_page")).alias("next_page"),
            when(is_boundary, col("session_id")).alias("session_id"),
            when(is_boundary, col("action_time")).alias("action_time"),
            is_date_end.alias("ends_date"),
        ).agg(count("*").alias("moves"), F.sum(col("copies") - 1).alias("stays"))
    )
    transitions = stack(lit(2), "page_id", "stays", "next_page", "moves").alias(
        "to_page", "weight"
    )
    hops = aggregated.select("date", "page_id", transitions).filter(
        col("to_page").isNotNull() & (col("weight") > 0)
    )
    boundary_rows = aggregated.filter(col("session_id").isNotNull())
    return hops, boundary_rows.select(
        "session_id", "action_time", "page_id", "date", "ends_date"
    )
