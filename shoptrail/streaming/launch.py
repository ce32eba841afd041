"""Entry points that connect each streaming job to its input streams and initial state.

Every function takes a SparkSession and a table source, runs its job and returns the stored result.
By default it processes all available data in the source's tables and writes to a new folder.
``python -m shoptrail stream NAME`` runs the named function with a five-second trigger instead.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shoptrail.parameters import DEFAULT_PARAMETERS, JobParameters
from shoptrail.sources.actions import filter_by_date_range
from shoptrail.sources.streams import FILES_PER_BATCH, stream_table
from shoptrail.sources.tables import read_table
from shoptrail.streaming import ad_events, ad_totals, blacklists, page_conversion, shop
from shoptrail.streaming.job import (
    EVERY_FIVE_SECONDS,
    AVAILABLE_NOW,
    ClickJob,
    Publisher,
    StreamJob,
    make_console_publisher,
)


@dataclass(frozen=True)
class Launch:
    """Settings for running a streaming job.

    ``output`` is the job's folder; the job resumes from any checkpoint there. A ``live`` job runs a
    batch every five seconds until it is stopped. ``click_log`` overrides the source's log with
    another stream, such as a Kafka topic. ``lateness_ms`` bounds the state of stateful jobs, and
    ``publish`` receives each batch's changes. Settings a job does not support raise ``ValueError``.
    """

    output: str | None = None
    live: bool = False
    click_log: DataFrame | None = field(default=None, repr=False)
    files_per_batch: int | None = FILES_PER_BATCH
    lateness_ms: int | None = None
    publish: Publisher | None = None

    def run(self, job: StreamJob, *streams: DataFrame) -> DataFrame:
        """Run a job that was built with these settings, and return its result."""
        for setting in ("lateness_ms", "publish"):
            if getattr(self, setting) is not None and not hasattr(job, setting):
                raise ValueError(f"{type(job).__name__} takes no {setting}")
        if self.click_log is not None and not isinstance(job, ClickJob):
            raise ValueError(f"{type(job).__name__} reads no click log")
        return job.run(
            *streams, trigger=EVERY_FIVE_SECONDS if self.live else AVAILABLE_NOW
        )

    def log(self, spark: SparkSession, source: str) -> DataFrame:
        """Return the stream of raw ad click log lines."""
        if self.click_log is not None:
            return self.click_log
        return stream_table(spark, source, "ad_click_log", self.files_per_batch)

    def actions(self, spark: SparkSession, source: str) -> DataFrame:
        """Return the stream of user visit actions."""
        return stream_table(spark, source, "user_visit_action", self.files_per_batch)


CATCH_UP = Launch()


def stream_ad_blacklist(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Blacklist users who click one ad 100 times in a day, and stop counting their clicks."""
    job = blacklists.Blacklist(
        spark, launch.output, lateness_ms=launch.lateness_ms, publish=launch.publish
    )
    job.block(read_table(spark, source, "ad_blacklist"))
    return launch.run(job, launch.log(spark, source))


def stream_ad_blacklist_stored_counters(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Maintain the blacklist from per-user counters seeded with their stored values."""
    job = blacklists.StoredCounterBlacklist(
        spark, launch.output, lateness_ms=launch.lateness_ms, publish=launch.publish
    )
    job.blacklist.add(read_table(spark, source, "ad_blacklist"))
    job.counters.seed(read_table(spark, source, "stored_user_counts"))
    return launch.run(job, launch.log(spark, source))


def stream_unblocked_clicks(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Filter out blacklisted users' clicks while updating the blacklist from the same stream."""
    job = blacklists.UnblockedClicks(spark, launch.output)
    job.block(read_table(spark, source, "ad_blacklist"))
    return launch.run(job, launch.log(spark, source))


def stream_blacklist_with_expiry(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Track each user's blacklist intervals, where a block expires after 24 hours."""
    job = blacklists.ExpiringBlacklist(spark, launch.output)
    return launch.run(job, launch.log(spark, source))


def stream_ad_traffic_totals(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Add each batch of clicks to the stored totals per day, area, city and ad."""
    job = ad_totals.TrafficTotals(spark, launch.output, launch.publish)
    job.counters.seed(read_table(spark, source, "stored_traffic_counts"))
    return launch.run(job, launch.log(spark, source))


def stream_area_top_ads(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Publish a JSON document of the three most clicked ads for each day and area."""
    job = ad_totals.AreaTopAds(spark, launch.output, launch.lateness_ms, launch.publish)
    return launch.run(job, launch.log(spark, source))


def stream_ad_click_trend(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Count the last minute's clicks in ten-second buckets; a live job prints them by default."""
    publish = launch.publish or (make_console_publisher() if launch.live else None)
    job = ad_totals.ClickTrend(spark, launch.output, publish)
    return launch.run(job, launch.log(spark, source))


def stream_ad_hourly_close(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Close hourly click totals after a ten-minute grace period; store late clicks separately."""
    job = ad_totals.HourlyClose(spark, launch.output)
    return launch.run(job, launch.log(spark, source))


def stream_ad_trend_by_click_time(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Count clicks and distinct users per ad in sliding one-hour event-time windows."""
    job = ad_totals.AdTrend(spark, launch.output, lateness_ms=launch.lateness_ms)
    return launch.run(job, launch.log(spark, source))


def stream_ad_click_dedup(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Deduplicate ad clicks, since the topic can contain resent and redelivered records."""
    job = ad_events.DistinctClicks(spark, launch.output, launch.lateness_ms)
    return launch.run(job, launch.log(spark, source))


def stream_ad_click_bursts(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Detect bursts of rapid ad clicks by one user."""
    job = ad_events.ClickBursts(spark, launch.output)
    return launch.run(job, launch.log(spark, source))


def stream_ad_assisted_orders(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Join each order to its user's ad clicks in the preceding hour."""
    job = ad_events.AssistedOrders(spark, launch.output)
    return launch.run(job, launch.log(spark, source), launch.actions(spark, source))


def stream_hourly_hot_categories(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Rank the three most popular categories for each hour."""
    job = shop.HourlyHotCategories(spark, launch.output, lateness_ms=launch.lateness_ms)
    return launch.run(job, launch.actions(spark, source))


def stream_user_profile_upsert(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Upsert one current profile row per user."""
    job = shop.UserProfiles(
        spark, read_table(spark, source, "city_info"), launch.output
    )
    return launch.run(job, launch.actions(spark, source))


def stream_unpaid_order_alerts(
    spark: SparkSession, source: str, launch: Launch = CATCH_UP
) -> DataFrame:
    """Track ordered products that were not paid for within 30 minutes."""
    job = shop.UnpaidOrders(spark, launch.output, lateness_ms=launch.lateness_ms)
    return launch.run(job, launch.actions(spark, source))


def stream_daily_page_conversion(
    spark: SparkSession,
    source: str,
    launch: Launch = CATCH_UP,
    parameters: JobParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Maintain the daily page-to-page conversion rates of the target page flow."""
    job = page_conversion.DailyPageConversion(spark, launch.output, parameters.flow)
    return launch.run(
        job, filter_by_date_range(launch.actions(spark, source), parameters.dates)
    )
