"""Page metrics: dwell time, transitions, entries, exits, bounces and order probability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    try_divide,
)

from shoptrail.functions.aggregates import sum_if
from shoptrail.functions.times import SECOND_MS
from shoptrail.operators.ranking import percentiles
from shoptrail.operators.sequences import lead_value
from shoptrail.operators.walks import compute_absorption_probabilities
from shoptrail.plans.views import (
    scan_sessions,
    explode_transitions,
    aggregate_page_views,
    get_views_before_first_order,
)
from shoptrail.sources.actions import parse_action_times
from shoptrail.workspace import materialise


def compute_dwell_times(actions: DataFrame) -> DataFrame:
    """Compute the time to the session's next view, as ``page_id``, ``dwell_ms`` and ``weight``."""
    views = scan_sessions(aggregate_page_views(actions), left_at=lead_value("second"))
    dwell_ms = (col("left_at") - col("second")) * SECOND_MS
    return explode_transitions(views, "dwell_ms", lit(0).cast("bigint"), dwell_ms)


def compute_average_dwell(actions: DataFrame) -> DataFrame:
    """Compute mean dwell time per page in whole milliseconds, excluding each session's last view."""
    return (
        compute_dwell_times(actions)
        .groupBy("page_id")
        .agg(
            F.sum("weight").alias("dwell_count"),
            expr("sum(dwell_ms * weight) div sum(weight)").alias("avg_dwell_ms"),
        )
    )


def compute_dwell_quantiles(actions: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 dwell time per page, which idle sessions skew less than the mean.

    Dwell times are whole seconds, so an exact histogram is about as compact as a sketch.
    """
    percentile_levels = {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99}
    quantiles = percentiles(
        compute_dwell_times(actions), "page_id", "dwell_ms", "weight", percentile_levels
    )
    return quantiles.withColumnRenamed("in_group", "dwell_count")


def compute_transition_shares(actions: DataFrame) -> DataFrame:
    """Compute each transition's hop count, session count and share of its source page's hops."""
    views = scan_sessions(
        aggregate_page_views(actions), next_page=lead_value("page_id")
    )
    return (
        explode_transitions(views, "to_page", "page_id", "next_page")
        .groupBy(col("page_id").alias("from_page"), "to_page")
        .agg(
            F.sum("weight").alias("hops"),
            count_distinct("session_id").alias("sessions"),
        )
        .withColumn(
            "share", col("hops") / F.sum("hops").over(Window.partitionBy("from_page"))
        )
    )


def compute_entry_exit_bounce(actions: DataFrame) -> DataFrame:
    """Count entries, exits and bounces (single-page sessions) per page, without sorting sessions."""
    visits = (
        parse_action_times(actions, "session_id", "page_id")
        .groupBy("session_id", "page_id")
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
    )
    sessions = visits.groupBy("session_id").agg(
        F.min(struct("first", "page_id"))["page_id"].alias("entry"),
        F.max(struct("last", "page_id"))["page_id"].alias("exit"),
        (count("*") == 1).alias("bounced"),
    )
    is_entry = col("end") == 0
    entry_exit_counts = (
        sessions.select(
            "bounced", posexplode(array("entry", "exit")).alias("end", "page_id")
        )
        .groupBy("page_id")
        .agg(
            count_if(is_entry).alias("entries"),
            count_if(~is_entry).alias("exits"),
            count_if(is_entry & col("bounced")).alias("bounces"),
        )
    )
    return (
        parse_action_times(actions, "session_id", "page_id")
        .groupBy("page_id")
        .agg(count("*").alias("views"))
        .join(entry_exit_counts, "page_id", "left")
        .fillna(0, ["entries", "exits", "bounces"])
        .withColumn("exit_rate", col("exits") / col("views"))
        .withColumn("bounce_rate", try_divide("bounces", "entries"))
    )


def compute_order_probability(actions: DataFrame) -> DataFrame:
    """Compute each page's probability of leading to an order, using an absorbing Markov chain."""
    self_transitions = col("copies") - 1
    transitions = materialise(
        get_views_before_first_order(actions)
        .groupBy(col("page_id").alias("node"), "next_page", "then_orders")
        .agg(count("*").alias("weight"), F.sum(self_transitions).alias("stays"))
    )
    is_drop_off = col("next_page").isNull() & ~col("then_orders")
    nodes = transitions.groupBy("node").agg(
        F.sum(col("weight") + col("stays")).alias("moves"),
        sum_if(col("then_orders"), "weight").alias("success"),
        sum_if(is_drop_off, "weight").alias("failure"),
    )
    edges = transitions.filter(col("next_page").isNotNull()).select(
        col("node").alias("source"), col("next_page").alias("target"), "weight"
    )
    return nodes.join(compute_absorption_probabilities(nodes, edges), "node").select(
        col("node").alias("page_id"), "moves", col("chance").alias("order_probability")
    )
