"""Helpers for stateful streaming aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    timestamp_millis,
    unix_millis,
)

from shoptrail.functions.text import as_column
from shoptrail.functions.times import HOUR_MS, period_start

_MAX_CLOCK_SKEW_MS = HOUR_MS


def with_expiring_period(
    stream_df: DataFrame, time_ms: Column | str, period_ms: int, lateness_ms: int | None
) -> DataFrame:
    """Add a ``period`` column holding each row's tumbling window start, for use as a grouping key.

    If ``lateness_ms`` is set, a watermark evicts a period's state and drops its late rows once the
    period has been over for that long. Rows more than an hour in the future are also dropped, as
    one skewed clock would otherwise expire all state. If it is None, no rows are dropped.
    """
    time_ms = as_column(time_ms)
    stream_df = stream_df.withColumn(
        "period", timestamp_millis(period_start(time_ms, period_ms))
    )
    if lateness_ms is None:
        return stream_df
    has_arrival_time = "arrival_ms" in stream_df.columns
    now_ms = col("arrival_ms") if has_arrival_time else unix_millis(current_timestamp())
    delay = f"{period_ms + lateness_ms + _MAX_CLOCK_SKEW_MS} milliseconds"
    return stream_df.filter(time_ms <= now_ms + _MAX_CLOCK_SKEW_MS).withWatermark(
        "period", delay
    )


def count_key_occurrences(stream_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return each key in a batch with its running count (``rows``) and an ``is_new`` flag.

    A key is new if all its rows have the same batch timestamp. Unlike ``dropDuplicates``, this
    benefits from partial aggregation, which combines duplicates before the shuffle.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*key_cols)
        .agg(
            count("*").alias("rows"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
