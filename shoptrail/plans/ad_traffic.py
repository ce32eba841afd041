"""Ad click totals, rankings and trends. The counts support both batch and streaming input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
)

from shoptrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    format_epoch_day,
    period_index,
    period_start,
    time_text,
)
from shoptrail.operators.ranking import top_per_group

TOP_ADS = 3
# Prefix of the key that consumers use to look up a day's top ads.
TOP_ADS_KEY_PREFIX = "top3_ads_per_day:"

AREA_DAY_KEY = ["click_date", "area"]
TREND_WINDOW_S = 60


def count_daily_clicks(clicks: DataFrame, *keys: str) -> DataFrame:
    """Count clicks per ``click_date`` and ``keys`` as ``total``. Late clicks use their event date."""
    totals = clicks.groupBy("day", *keys).agg(count("*").alias("total"))
    return totals.select(format_epoch_day("day").alias("click_date"), *keys, "total")


def compute_traffic_totals(clicks: DataFrame) -> DataFrame:
    """Count clicks per day, area, city and ad."""
    return count_daily_clicks(clicks, "area", "city", "adid")


def compute_user_totals(clicks: DataFrame) -> DataFrame:
    """Count clicks per day, ad and user."""
    return count_daily_clicks(clicks, "adid", "userid")


def rank_top_ads(area_totals: DataFrame, top_n: int = TOP_ADS) -> DataFrame:
    """Return the ``top_n`` ads by ``total`` for each day and area, with their ``rank``."""
    return top_per_group(area_totals, AREA_DAY_KEY, [desc("total"), "adid"], top_n)


def rank_top_ads_across_cities(
    city_totals: DataFrame, top_n: int = TOP_ADS
) -> DataFrame:
    """Roll city totals up to areas and rank the top ads, with each ad's count of ``cities``."""
    area_totals = city_totals.groupBy(*AREA_DAY_KEY, "adid").agg(
        F.sum("total").alias("total"), count_distinct("city").alias("cities")
    )
    return rank_top_ads(area_totals, top_n).select(
        *AREA_DAY_KEY, "rank", "adid", "total", "cities"
    )


def build_top_ads_documents(ranked_ads: DataFrame) -> DataFrame:
    """Convert ``rank_top_ads`` output to a rank-ordered JSON map of ad to count per day and area."""
    entries = sort_array(collect_list(struct("rank", "adid", "total")))
    return ranked_ads.groupBy(*AREA_DAY_KEY).agg(
        concat(lit(TOP_ADS_KEY_PREFIX), "click_date").alias("store_key"),
        to_json(map_from_arrays(entries["adid"], entries["total"])).alias("top_ads"),
    )


def compute_click_trend(
    clicks: DataFrame,
    window_s: int = TREND_WINDOW_S,
    slide_s: int = 20,
    bucket_s: int = 10,
) -> DataFrame:
    """Count clicks per sliding arrival-time window and event-time ``bucket``.

    A late click therefore appears as an old bucket in a recent window.
    """
    window = F.window(
        timestamp_millis("arrival_ms"), f"{window_s} seconds", f"{slide_s} seconds"
    )
    return (
        clicks.groupBy(window, period_index("ms", bucket_s * SECOND_MS).alias("bucket"))
        .agg(count("*").alias("click_count"))
        .select(
            unix_millis("window.start").alias("window_start_ms"),
            time_text(col("bucket") * bucket_s).alias("bucket"),
            "click_count",
        )
    )


def detect_hourly_spikes(
    clicks: DataFrame, min_clicks: int = 20, factor: int = 5
) -> DataFrame:
    """Find hours when an ad's clicks reach ``factor`` times its hourly mean over the prior 24 hours.

    ``top_user_clicks`` shows whether a single user caused the spike.
    """
    trailing_24h_window = (
        Window.partitionBy("adid").orderBy("hour_start_ms").rangeBetween(-DAY_MS, -1)
    )
    click_count = col("click_count")
    return (
        clicks.groupBy(
            "adid", period_start("ms", HOUR_MS).alias("hour_start_ms"), "userid"
        )
        .agg(count("*").alias("clicks"))
        .groupBy("adid", "hour_start_ms")
        .agg(
            F.sum("clicks").alias("click_count"),
            count("*").alias("users"),
            F.max("clicks").alias("top_user_clicks"),
        )
        .withColumn(
            "previous_24h",
            coalesce(F.sum(click_count).over(trailing_24h_window), lit(0)),
        )
        .filter(
            (click_count >= min_clicks)
            & (24 * click_count >= factor * col("previous_24h"))
        )
        .select(
            "adid",
            "hour_start_ms",
            click_count,
            "previous_24h",
            "users",
            "top_user_clicks",
        )
    )
