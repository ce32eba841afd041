"""Session-level summaries, length distributions and stratified sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from shoptrail.functions.actions import is_click, is_order, is_pay, is_search
from shoptrail.functions.times import HOUR_S, extract_date_hour, period_index, time_text
from shoptrail.operators.sequences import with_window_measures, running_sum
from shoptrail.sources.actions import parse_action_times
from shoptrail.workspace import materialise, materialise_sized

BAND_LOWER_BOUNDS = {
    "duration_s": (0, 10, 30, 60, 180, 600, 1800),
    "actions": (1, 2, 4, 7, 10, 30, 60),
}

# The top byte of the session hash distributes each hour's sessions across 256 buckets.
_HASH_BUCKET_SHIFT = 56


def compute_session_spans(actions: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``start``, ``end``, ``duration_s``, ``actions`` and extra aggregates per session.

    ``start`` and ``end`` are in epoch seconds.
    """
    return (
        parse_action_times(actions, "session_id")
        .groupBy("session_id")
        .agg(
            F.min("second").alias("start"),
            F.max("second").alias("end"),
            count("*").alias("actions"),
            *aggregates,
        )
        .withColumn("duration_s", col("end") - col("start"))
    )


def summarise_sessions(actions: DataFrame) -> DataFrame:
    """Return each session's time range, distinct user and page counts, and counts by action type."""
    action_flags = {
        "searches": is_search(),
        "clicks": is_click(),
        "orders": is_order(),
        "pays": is_pay(),
    }
    sessions = compute_session_spans(
        actions,
        count_distinct("user_id").alias("users"),
        count_distinct("page_id").alias("pages"),
        *[count_if(flag).alias(name) for name, flag in action_flags.items()],
    )
    return sessions.select(
        "session_id",
        time_text("start").alias("start_time"),
        time_text("end").alias("end_time"),
        "duration_s",
        "actions",
        "users",
        "pages",
        *action_flags,
    )


def compute_length_distribution(actions: DataFrame) -> DataFrame:
    """Compute histograms of session duration and action count, including empty bands."""

    def aggregate_band(measure: str, lower: int, upper: int | None) -> Column:
        in_band = col(measure) >= lower
        if upper is not None:
            in_band &= col(measure) < upper
        return struct(
            lit(measure).alias("measure"),
            lit(lower).cast("bigint").alias("band_start"),
            count_if(in_band).alias("sessions"),
            try_divide(count_if(in_band), count("*")).alias("share"),
        )

    bands = [
        aggregate_band(measure, lower, upper)
        for measure, lower_bounds in BAND_LOWER_BOUNDS.items()
        for lower, upper in zip(lower_bounds, (*lower_bounds[1:], None))
    ]
    return (
        compute_session_spans(actions)
        .agg(array(*bands).alias("bands"))
        .select(inline("bands"))
    )


def sample_by_hour(actions: DataFrame, seed: int, one_in: int = 20) -> DataFrame:
    """Randomly sample exactly one in ``one_in`` sessions (rounded up), stratified by start hour.

    Sessions are ranked by a hash of the seed and session id, so the sample is deterministic for a
    given seed regardless of input order or partitioning.
    """
    sessions = materialise(
        compute_session_spans(actions).select(
            period_index("start", HOUR_S).alias("hour"),
            xxhash64(lit(seed), "session_id").alias("lot"),
            "session_id",
            "actions",
        )
    )
    hourly_counts = materialise_sized(
        sessions.groupBy("hour").agg(count("*").alias("hour_sessions"))
    )
    hash_bucket = shiftright("lot", _HASH_BUCKET_SHIFT)
    return (
        with_window_measures(
            sessions, ["hour"], ["lot"], hash_bucket, pick_no=running_sum(lit(1))
        )
        .join(hourly_counts, "hour")
        .filter(col("pick_no") <= ceil(col("hour_sessions") / one_in))
        .select(
            extract_date_hour(time_text(col("hour") * HOUR_S)).alias("start_hour"),
            "pick_no",
            "hour_sessions",
            "session_id",
            "actions",
        )
    )
