"""Session conversion funnels and order-to-payment latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    right,
    sort_array,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.actions import is_click, is_order, is_pay, is_search
from shoptrail.functions.text import or_unknown
from shoptrail.functions.times import DAY_S, HOUR_S, format_epoch_day, period_index
from shoptrail.operators.ranking import percentiles
from shoptrail.operators.sequences import asof_join
from shoptrail.parameters import CHECKOUT_FLOW
from shoptrail.sources.actions import parse_action_times

FUNNEL_STAGES = {
    "searched": is_search,
    "clicked": is_click,
    "ordered": is_order,
    "paid": is_pay,
}

# Paths encode each page in the flow as a Unicode private-use character and any other page as a dot.
_BASE_CODE_POINT = 0xE000
_OFF_FLOW_CHAR = "."


def compute_strict_funnel(
    actions: DataFrame, flow: Sequence[int] = CHECKOUT_FLOW
) -> DataFrame:
    """For each depth N, count the sessions that visit the flow's first N pages consecutively.

    Each hour of a session is encoded as a path string, then compacted to the parts that affect
    matching: its two ends and the longest flow prefix it contains. Only these compacted paths are
    collected into one task per session.
    """
    if not flow:
        raise ValueError("a funnel needs at least one page")
    page_to_char = {
        page: chr(_BASE_CODE_POINT + index)
        for index, page in enumerate(dict.fromkeys(flow))
    }
    encoded_flow = "".join(page_to_char[page] for page in flow)
    depths = range(1, len(flow) + 1)

    def compute_depth(path: Column) -> Column:
        return sum(path.contains(encoded_flow[:depth]).cast("int") for depth in depths)

    def compact_path(path: Column) -> Column:
        flow_length = lit(len(flow))
        matched_prefix = left(lit(encoded_flow), compute_depth(path))
        compacted = concat_ws(
            _OFF_FLOW_CHAR,
            left(path, flow_length),
            matched_prefix,
            right(path, flow_length),
        )
        return when(length(path) > 3 * len(flow), compacted).otherwise(path)

    encoded_page = coalesce(
        *[when(col("page_id") == page, char) for page, char in page_to_char.items()],
        lit(_OFF_FLOW_CHAR),
    )
    depth_counts = (
        parse_action_times(actions, "session_id", "page_id")
        .groupBy("session_id", period_index("second", HOUR_S).alias("hour"))
        .agg(_concat_encoded_path(["second", "page_id"], encoded_page))
        .groupBy("session_id")
        .agg(_concat_encoded_path(["hour"], compact_path(col("trail"))))
        .select(compute_depth(col("trail")).alias("depth"))
        .agg(
            array(*[count_if(col("depth") >= depth) for depth in depths]).alias(
                "reached"
            )
        )
    )
    step_index = col("place")
    return depth_counts.select(
        "reached", posexplode("reached").alias("place", "sessions")
    ).select(
        (step_index + 1).alias("depth"),
        lit(list(flow)).cast("array<bigint>")[step_index].alias("page_id"),
        "sessions",
        try_divide("sessions", get("reached", step_index - 1)).alias("step_rate"),
    )


def compute_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions that search, click, order and pay in sequence, per session start date.

    Each hour of a session is reduced to a five-entry state transition table that maps the number
    of stages completed before the hour to the number completed after it. Applying the tables in
    order gives the session's result, so no task holds more than one hour's distinct timestamps.
    """
    stages = list(FUNNEL_STAGES)

    def compute_next_state(completed_stages: int) -> Column:
        """Advance the stage count, matching each stage's earliest event at or after the last match."""
        progress = aggregate(
            array(*stages[completed_stages:]),
            struct(lit(completed_stages).alias("done"), col("start").alias("at")),
            _advance_funnel_stage,
        )
        return progress["done"]

    hourly_events = (
        parse_action_times(actions, "session_id")
        .groupBy("session_id", period_index("second", HOUR_S))
        .agg(
            F.min("second").alias("start"),
            *[
                collect_set(when(is_stage(), col("second"))).alias(stage)
                for stage, is_stage in FUNNEL_STAGES.items()
            ],
        )
    )
    transition_table = array(
        *map(compute_next_state, range(len(stages))), lit(len(stages))
    )
    hourly_transitions = sort_array(
        collect_list(struct("start", transition_table.alias("table")))
    )
    return (
        hourly_events.groupBy("session_id")
        .agg(
            period_index(F.min("start"), DAY_S).alias("day"),
            aggregate(
                hourly_transitions, lit(0), lambda state, hour: hour["table"][state]
            ).alias("done"),
        )
        .groupBy(format_epoch_day("day").alias("start_date"))
        .agg(
            count("*").alias("sessions"),
            *[
                count_if(col("done") > index).alias(stage)
                for index, stage in enumerate(stages)
            ],
        )
    )


def compute_payment_latency_percentiles(
    actions: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute exact percentiles of seconds from a session's latest order to a payment, per area."""
    payments = (
        parse_action_times(actions.filter(is_pay()), "session_id")
        .groupBy("session_id", "second", "city_id")
        .agg(count("*").alias("pays"))
    )
    orders = parse_action_times(actions.filter(is_order()), "session_id").select(
        "session_id", "second"
    )
    latencies = (
        asof_join(payments, orders.distinct(), "session_id", "second", HOUR_S)
        .filter(col("match").isNotNull())
        .groupBy("city_id", (col("second") - col("match.second")).alias("wait"))
        .agg(F.sum("pays").alias("pays"))
        .join(cities, "city_id", "left")
        .withColumn("area", or_unknown("area"))
    )
    percentile_levels = {"p50_s": 50, "p90_s": 90, "p99_s": 99, "max_s": 100}
    by_area = percentiles(latencies, "area", "wait", "pays", percentile_levels)
    return by_area.withColumnRenamed("in_group", "pays")


def _concat_encoded_path(order_by: Sequence[str], segment: Column) -> Column:
    """Aggregate path segments into one ordered string, collapsing consecutive duplicate characters."""
    sorted_segments = sort_array(collect_set(struct(*order_by, segment.alias("text"))))
    return regexp_replace(
        array_join(sorted_segments["text"], ""), r"(.)(?=\1)", ""
    ).alias("trail")


def _advance_funnel_stage(progress: Column, seconds: Column) -> Column:
    matched_at = array_min(F.filter(seconds, lambda second: second >= progress["at"]))
    return struct(
        (progress["done"] + matched_at.isNotNull().cast("int")).alias("done"),
        matched_at.alias("at"),
    )
