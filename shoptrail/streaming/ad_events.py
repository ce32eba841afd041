"""Streaming ad click jobs: deduplication, burst detection and order attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, sequence

from shoptrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    format_epoch_day,
    period_index,
)
from shoptrail.operators.runs import assign_runs, aggregate_to_spans
from shoptrail.plans.attribution import get_account_clicks, get_account_orders
from shoptrail.sinks.tables import AppendTable, RetractableCountTable
from shoptrail.sources.clicks import CLICK_FIELDS, TEXT_FIELDS
from shoptrail.streaming.job import OnePassClickJob, TwoPassClickJob
from shoptrail.streaming.state import with_expiring_period, count_key_occurrences
from shoptrail.workspace import cached


class DistinctClicks(TwoPassClickJob):
    """Deduplicate clicks, since the topic can contain resent and redelivered records."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        lateness_ms: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.lateness_ms = lateness_ms
        schema = f"{CLICK_FIELDS}, click_date string"
        self.clicks = AppendTable(spark, self.path("clicks"), schema)

    def changes(self, stream: DataFrame) -> DataFrame:
        clicks = with_expiring_period(stream, "ms", HOUR_MS, self.lateness_ms)
        return count_key_occurrences(
            clicks, "period", "day", "ms", *TEXT_FIELDS
        ).filter("is_new")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.clicks.write(
            batch.withColumn("click_date", format_epoch_day("day")), batch_id
        )

    def result(self) -> DataFrame:
        return self.clicks.read()


class ClickBursts(OnePassClickJob):
    """Detect bursts: runs of at least ``min_clicks`` rapid clicks by one user.

    A late click can merge two runs, so short runs are stored too, with one row per run and ad.
    Each batch recomputes and replaces only the runs that its clicks could affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        pause_ms: int = 30 * SECOND_MS,
        min_clicks: int = 20,
    ) -> None:
        super().__init__(spark, folder)
        self.pause_ms = pause_ms
        self.min_clicks = min_clicks
        self.runs = RetractableCountTable(
            spark,
            self.path("runs"),
            "day bigint, userid string, start bigint, end bigint, adid string, events bigint",
            "events",
        )
        self.bursts = RetractableCountTable(
            spark,
            self.path("bursts"),
            "userid string, start_ms bigint, end_ms bigint, click_count bigint, ads bigint",
            "click_count",
            "ads",
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.select("userid", "adid", "ms")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_to_spans(batch, "userid", "ms", self.pause_ms, ["adid"])
        ) as spans:
            old_runs = self._runs_near(spans, batch_id)
            merged_runs = (
                assign_runs(spans.unionByName(old_runs), "userid", self.pause_ms)
                .groupBy("userid", "adid", "run_start", "run_end")
                .agg(F.sum("events").alias("events"))
                .withColumnsRenamed({"run_start": "start", "run_end": "end"})
            )
            with cached(merged_runs) as new_runs:
                self.runs.exchange(
                    self._filed(old_runs), self._filed(new_runs), batch_id
                )
                self.bursts.exchange(
                    self._bursts(old_runs), self._bursts(new_runs), batch_id
                )

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _filed(self, runs: DataFrame) -> DataFrame:
        """Explode each run by every day on which a span that merges with it could start."""
        first_day = period_index(col("start") - 2 * self.pause_ms, DAY_MS)
        last_day = period_index(col("end") + self.pause_ms, DAY_MS)
        return runs.withColumn("day", explode(sequence(first_day, last_day)))

    def _runs_near(self, spans: DataFrame, batch_id: int) -> DataFrame:
        time_bounds = spans.groupBy(
            period_index("start", DAY_MS).alias("day"), "userid"
        ).agg(
            (F.min("start") - self.pause_ms).alias("reach_from"),
            (F.max("end") + self.pause_ms).alias("reach_to"),
        )
        return (
            self.runs.lookup(time_bounds.select("day", "userid"), before=batch_id)
            .join(time_bounds, ["day", "userid"])
            .filter((col("end") > col("reach_from")) & (col("start") < col("reach_to")))
            .select(*spans.columns)
            .distinct()
        )

    def _bursts(self, runs: DataFrame) -> DataFrame:
        return (
            runs.groupBy(
                "userid", col("start").alias("start_ms"), col("end").alias("end_ms")
            )
            .agg(F.sum("events").alias("click_count"), count("*").alias("ads"))
            .filter(col("click_count") >= self.min_clicks)
        )


class AssistedOrders(TwoPassClickJob):
    """Join each order to its user's ad clicks in the preceding attribution window.

    Either side of the join may arrive first, so clicks and orders are deduplicated and stored. Each
    batch joins its new orders to all clicks, and its new clicks to previously stored orders. The
    join key is the user and a time period, which spreads a skewed user's rows across tasks and
    limits reads of stored rows to the batch's own and adjacent periods.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, within_ms: int = HOUR_MS
    ) -> None:
        super().__init__(spark, folder)
        self.within_ms = within_ms
        # adid is set only for clicks, and action_time only for orders.
        self.events = AppendTable(
            spark,
            self.path("events"),
            "period bigint, user_id bigint, ms bigint, adid string, action_time string",
        )
        schema = "user_id bigint, action_time string, adid string, click_ms bigint, lag_ms bigint"
        self.matches = AppendTable(spark, self.path("matches"), schema)

    def changes(self, stream: DataFrame, actions: DataFrame) -> DataFrame:
        clicks = get_account_clicks(stream).select("user_id", "ms", "adid")
        orders = get_account_orders(actions).withColumnRenamed("order_ms", "ms")
        events = clicks.unionByName(orders, allowMissingColumns=True)
        return events.select(period_index("ms", self.within_ms).alias("period"), "*")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as events:
            lookup_periods = explode(sequence(col("period") - 1, col("period") + 1))
            lookup_keys = events.select(lookup_periods.alias("period"), "user_id")
            with cached(self.events.lookup(lookup_keys, before=batch_id)) as existing:
                self.events.write(
                    events.subtract(existing.select(*events.columns)), batch_id
                )
                new = self.events.rows_of(batch_id)
                matches = self._matches(orders=new, clicks=new.unionByName(existing))
                self.matches.write(
                    matches.union(self._matches(existing, clicks=new)), batch_id
                )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _matches(self, orders: DataFrame, clicks: DataFrame) -> DataFrame:
        clicks = clicks.filter(col("adid").isNotNull()).withColumnRenamed(
            "ms", "click_ms"
        )
        lag_ms = col("ms") - col("click_ms")
        return (
            orders.filter(col("adid").isNull())
            .drop("adid")
            .withColumn("period", explode(array("period", col("period") - 1)))
            .join(clicks.drop("action_time"), ["period", "user_id"])
            .filter(lag_ms.between(0, self.within_ms))
            .select(
                "user_id", "action_time", "adid", "click_ms", lag_ms.alias("lag_ms")
            )
        )
