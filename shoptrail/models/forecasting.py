"""Short-term forecasting of hourly ad clicks by area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    size,
    struct,
    try_element_at,
)

from shoptrail.functions.times import HOUR_MS, day_number, period_index
from shoptrail.workspace import materialise

_HOURS_PER_DAY = 24


def hourly_click_forecast(
    clicks: DataFrame,
    cutoff: str,
    horizon_days: int = 2,
    lookback_days: int = 7,
    min_clicks: int = 50,
) -> DataFrame:
    """Return forecast and actual hourly clicks per area, starting on the ``cutoff`` day.

    Only areas with at least ``min_clicks`` in the last ``lookback_days`` days are included. The
    forecast is the area's share of daily clicks times the clicks across all areas for that hour of
    day. Both are medians over all earlier days, so the forecast is robust to bot spikes but still
    reflects sustained high traffic.
    """
    cutoff_hour = day_number(cutoff) * _HOURS_PER_DAY
    hour = col("hour")
    hourly_clicks = materialise(
        clicks.withColumn("hour", period_index("ms", HOUR_MS) - cutoff_hour)
        .filter(hour < horizon_days * _HOURS_PER_DAY)
        .groupBy("area", "hour")
        .agg(count("*").alias("actual_clicks"))
    )
    hour_of_day = pmod(hour, lit(_HOURS_PER_DAY))
    history = hourly_clicks.filter(hour < 0)
    history = history.withColumns(
        {"day": period_index("hour", _HOURS_PER_DAY), "hour_of_day": hour_of_day}
    )
    recent_clicks = (
        history.filter(hour >= -lookback_days * _HOURS_PER_DAY)
        .groupBy("area")
        .agg(_sum_clicks("recent"))
    )
    area_shares, hourly_baseline = _compute_daily_baseline(history)
    forecast_hours = sequence(
        lit(0).cast("bigint"), lit(horizon_days * _HOURS_PER_DAY - 1)
    )
    return (
        area_shares.join(recent_clicks.filter(col("recent") >= min_clicks), "area")
        .withColumn("hour", explode(forecast_hours))
        .withColumn("hour_of_day", hour_of_day)
        .join(broadcast(hourly_baseline), "hour_of_day")
        .join(hourly_clicks, ["area", "hour"], "left")
        .fillna(0, ["actual_clicks"])
        .select(
            "area",
            ((hour + cutoff_hour) * HOUR_MS).alias("hour_start_ms"),
            "actual_clicks",
            (col("share") * col("in_hour")).alias("forecast_clicks"),
        )
    )


def _compute_daily_baseline(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the median daily ``share`` per area and median clicks per hour of day (``in_hour``).

    Each day is weighted by its number of hours with clicks, so sparse days caused by clock skew
    have little effect.
    """

    def weighted_median(value: Column) -> Column:
        return percentile(value, 0.5, size("by_hour"))

    clicks_by_hour = map_from_entries(
        collect_list(struct("hour_of_day", "actual_clicks"))
    )
    daily_clicks = (
        history.groupBy("day", "hour_of_day")
        .agg(_sum_clicks("actual_clicks"))
        .groupBy("day")
        .agg(_sum_clicks("in_day"), clicks_by_hour.alias("by_hour"))
    )
    area_shares = (
        history.groupBy("day", "area")
        .agg(_sum_clicks("in_area"))
        .join(daily_clicks, "day")
        .groupBy("area")
        .agg(weighted_median(col("in_area") / col("in_day")).alias("share"))
    )
    clicks_in_hour = coalesce(try_element_at("by_hour", "hour_of_day"), lit(0))
    hourly_grid = daily_clicks.withColumn(
        "hour_of_day", explode(lit(list(range(_HOURS_PER_DAY))))
    )
    return area_shares, hourly_grid.groupBy("hour_of_day").agg(
        weighted_median(clicks_in_hour).alias("in_hour")
    )


def _sum_clicks(alias: str) -> Column:
    return F.sum("actual_clicks").alias(alias)
