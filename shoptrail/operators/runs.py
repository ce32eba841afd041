"""Sessionisation: group each key's events into runs separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from shoptrail.functions.times import period_index


def aggregate_to_spans(
    events: DataFrame,
    key: str,
    time_col: str,
    pause: int,
    detail_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into spans (``start``, ``end``, ``events``) by key and detail columns.

    Events in the same time bucket of length ``pause`` are always less than ``pause`` apart, so they
    can be aggregated before the shuffle.
    """
    return (
        events.groupBy(
            key, *detail_cols, period_index(time_col, pause).alias("_period")
        )
        .agg(
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            count("*").alias("events"),
        )
        .drop("_period")
    )


def assign_runs(spans: DataFrame, key: str, pause: int) -> DataFrame:
    """Add ``run_no`` (1-based), ``run_start`` and ``run_end`` to each span.

    A span begins a new run if it starts at least ``pause`` after all earlier spans of its key ended.
    The window has one row per key and period, so its size is bounded by the time range regardless
    of event volume.
    """
    spans = spans.withColumn("_period", period_index("start", pause))
    periods = spans.groupBy(key, "_period").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    period_window = Window.partitionBy(key).orderBy("_period")
    previous_end = F.max("end").over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_window = Window.partitionBy(key, "run_no")
    runs = (
        periods.withColumn(
            "opens", coalesce(col("start") - previous_end >= pause, lit(True))
        )
        .withColumn("run_no", count_if("opens").over(period_window))
        .select(
            key,
            "_period",
            "run_no",
            F.min("start").over(run_window).alias("run_start"),
            F.max("end").over(run_window).alias("run_end"),
        )
    )
    return spans.join(runs, [key, "_period"]).drop("_period")
