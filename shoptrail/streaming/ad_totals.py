"""Streaming totals, rankings and trends of ad clicks, without blacklist filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    from_json,
    lit,
    unix_millis,
)

from shoptrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    period_start,
)
from shoptrail.plans.ad_traffic import (
    AREA_DAY_KEY,
    TREND_WINDOW_S,
    compute_click_trend,
    count_daily_clicks,
    rank_top_ads,
    build_top_ads_documents,
    compute_traffic_totals,
)
from shoptrail.sinks.tables import AppendTable, KeyedTable, newest
from shoptrail.sources.clicks import CLICK_FIELDS
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.streaming.job import OnePassClickJob, Publisher, TwoPassClickJob
from shoptrail.streaming.state import with_expiring_period, count_key_occurrences
from shoptrail.workspace import cached


class TrafficTotals(OnePassClickJob):
    """Count clicks per day, area, city and ad, adding each batch to the stored counters.

    ``publish`` receives the counters updated by each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        publish: Publisher | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.publish = publish
        schema = SCHEMAS["stored_traffic_counts"]
        self.counters = KeyedTable(spark, self.path("counters"), schema, total=F.sum)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counters.write(compute_traffic_totals(batch), batch_id)
        if self.publish:
            self.publish(
                self.counters.touched_by(batch_id, *AREA_DAY_KEY, "city", "adid"),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.counters.read()


class AreaTopAds(TwoPassClickJob):
    """Maintain a JSON document of the three most clicked ads per day and area.

    Spark keeps the running counts in state and emits those updated by each batch. Counts never
    decrease, so only the updated ads and those in the stored document need to be ranked.
    ``publish`` receives the documents written by each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        lateness_ms: int | None = None,
        publish: Publisher | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.publish = publish
        self.lateness_ms = lateness_ms
        schema = "click_date string, area string, store_key string, top_ads string"
        self.documents = KeyedTable(
            spark, self.path("documents"), schema, top_ads=newest
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        clicks = with_expiring_period(stream, "ms", DAY_MS, self.lateness_ms)
        return count_daily_clicks(clicks, "period", "area", "adid").drop("period")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updated_counts:
            document = from_json("top_ads", "map<string, bigint>")
            entries = explode(document).alias("adid", "total")
            stored = self.documents.lookup(
                updated_counts.select(*AREA_DAY_KEY), before=batch_id
            )
            candidates = (
                updated_counts.unionByName(stored.select(*AREA_DAY_KEY, entries))
                .groupBy(*AREA_DAY_KEY, "adid")
                .agg(F.max("total").alias("total"))
            )
            self.documents.write(
                build_top_ads_documents(rank_top_ads(candidates)), batch_id
            )
        if self.publish:
            self.publish(self.documents.rows_of(batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.documents.read()


class ClickTrend(OnePassClickJob):
    """Count clicks in ten-second buckets over a one-minute window that slides every twenty seconds.

    Counts are additive, so the query is stateless. After each batch, ``publish`` receives all
    buckets, in ascending order, of the windows that the batch updated or closed. A window is marked
    ``finished`` once a click arrives after its end, so one window closes every twenty seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        publish: Publisher | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.publish = publish
        schema = "window_start_ms bigint, bucket string, click_count bigint"
        self.buckets = KeyedTable(
            spark, self.path("buckets"), schema, click_count=F.sum
        )
        self._clock = KeyedTable(
            spark, self.path("clock"), "newest bigint", newest=F.max
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.select("arrival_ms", "ms")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        counts = compute_click_trend(batch).sortWithinPartitions(
            "window_start_ms", "bucket"
        )
        self.buckets.write(counts, batch_id)
        if self.publish:
            self.publish(
                self._news(batch_id).orderBy("window_start_ms", "bucket"), batch_id
            )

    def result(self) -> DataFrame:
        return self.buckets.read().orderBy("window_start_ms", "bucket")

    def _news(self, batch_id: int) -> DataFrame:
        start = col("window_start_ms")
        window_ms = TREND_WINDOW_S * SECOND_MS
        self._clock.write(
            self.buckets.rows_of(batch_id).agg(F.max(start)).toDF("newest"), batch_id
        )
        previous_cutoff, current_cutoff = (
            (self._clock.read(before_batch_id).agg(F.max("newest")).first()[0] or 0)
            - window_ms
            for before_batch_id in (batch_id, None)
        )
        is_newly_closed = (start > previous_cutoff) & (start <= current_cutoff)
        updated = self.buckets.touched_by(batch_id, "window_start_ms").filter(
            ~is_newly_closed
        )
        windows = updated.unionByName(self.buckets.read().filter(is_newly_closed))
        return windows.withColumn("finished", start <= current_cutoff)


class HourlyClose(OnePassClickJob):
    """Count clicks per hour and ad, split by whether they arrived before the grace period ended.

    Lateness depends only on a click's event time and arrival time, never on a watermark, so replays
    are deterministic. Individual late clicks are also stored in ``late`` for reconciliation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        grace_ms: int = 10 * MINUTE_MS,
    ) -> None:
        super().__init__(spark, folder)
        self.grace_ms = grace_ms
        self.totals = KeyedTable(
            spark,
            self.path("totals"),
            "hour_start_ms bigint, adid string, on_time_clicks bigint, late_clicks bigint",
            on_time_clicks=F.sum,
            late_clicks=F.sum,
        )
        schema = (
            f"arrival_ms bigint, log_shard bigint, log_offset bigint, {CLICK_FIELDS}"
        )
        self.late = AppendTable(spark, self.path("late"), schema)

    def changes(self, stream: DataFrame) -> DataFrame:
        cutoff_ms = col("hour_start_ms") + HOUR_MS + self.grace_ms
        clicks = stream.withColumn("hour_start_ms", period_start("ms", HOUR_MS))
        return clicks.withColumn("is_late", col("arrival_ms") >= cutoff_ms)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour_start_ms", "adid").agg(
            count_if(~col("is_late")).alias("on_time_clicks"),
            count_if("is_late").alias("late_clicks"),
        )
        self.totals.write(counts, batch_id)
        self.late.write(batch.filter("is_late"), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class AdTrend(TwoPassClickJob):
    """Count clicks and exact distinct users per ad in sliding event-time windows.

    State is keyed by window, ad and user, which spreads a popular ad across tasks. The key with a
    null user holds the running click count, and each new non-null key increments the user count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        window_ms: int = HOUR_MS,
        slide_ms: int = 20 * MINUTE_MS,
        lateness_ms: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        if window_ms % slide_ms:
            raise ValueError("a window must last a whole number of slides")
        self.window_ms = window_ms
        self.slide_ms = slide_ms
        self.lateness_ms = lateness_ms
        schema = "window_start_ms bigint, adid string, click_count bigint, users bigint"
        self.windows = KeyedTable(
            spark, self.path("windows"), schema, click_count=F.max, users=F.sum
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        last_start = period_start("ms", self.slide_ms)
        starts = array(
            *[last_start - offset for offset in range(0, self.window_ms, self.slide_ms)]
        )
        windowed = stream.withColumn("window_start_ms", explode(starts))
        keyed = windowed.withColumn("userid", explode(array("userid", lit(None))))
        watermark_delay_ms = (
            None if self.lateness_ms is None else self.lateness_ms + self.window_ms
        )
        keyed = with_expiring_period(
            keyed, "window_start_ms", self.slide_ms, watermark_delay_ms
        )
        return count_key_occurrences(keyed, "period", "adid", "userid")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        windows = batch.groupBy(
            unix_millis("period").alias("window_start_ms"), "adid"
        ).agg(
            F.max("rows").alias("click_count"),
            count_if(col("is_new") & col("userid").isNotNull()).alias("users"),
        )
        self.windows.write(windows, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()
