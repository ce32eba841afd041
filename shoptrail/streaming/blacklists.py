"""Streaming blacklists of users who reach the daily click limit for an ad."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import DAY_MS, SECOND_MS, period_start
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.runs import assign_runs, aggregate_to_spans
from shoptrail.plans.ad_abuse import DAILY_LIMIT, drop_blocked, find_offenders
from shoptrail.plans.ad_traffic import count_daily_clicks, compute_user_totals
from shoptrail.sinks.tables import (
    AppendTable,
    KeyedTable,
    RetractableCountTable,
    SetTable,
)
from shoptrail.sources.clicks import CLICK_FIELDS
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.streaming.backlog import STEP_ROWS, Backlog
from shoptrail.streaming.job import (
    EVERY_FIVE_SECONDS,
    AVAILABLE_NOW,
    OnePassClickJob,
    Publisher,
    Trigger,
    TwoPassClickJob,
)
from shoptrail.streaming.state import with_expiring_period
from shoptrail.workspace import cached

COUNTER_KEY = ["click_date", "adid", "userid"]

# Number of salt buckets used to spread one user's clicks across tasks in the blacklist join.
_NUM_BUCKETS = 64


class _CountingBlacklist(TwoPassClickJob):
    """Maintain ``counters`` per day, ad and user, and a ``blacklist`` of users who reach the limit.

    Each batch is pre-aggregated before the shuffle and Spark keeps the running totals in state, so
    stored counters are never read back. The blacklist is reloaded for each batch to pick up entries
    from any writer, and updates for its users are dropped, which freezes their counters.
    ``publish`` receives the updated counters, with a ``blacklisted`` flag on those that reached the
    limit. See ``with_expiring_period`` for ``lateness_ms``.
    """

    list_schema: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        limit: int = DAILY_LIMIT,
        lateness_ms: int | None = None,
        publish: Publisher | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.limit = limit
        self.lateness_ms = lateness_ms
        self.publish = publish
        self.blacklist = SetTable(spark, self.path("blacklist"), self.list_schema)
        schema = SCHEMAS["stored_user_counts"]
        self.counters = KeyedTable(spark, self.path("counters"), schema, total=F.max)

    def changes(self, stream: DataFrame) -> DataFrame:
        clicks = with_expiring_period(stream, "ms", DAY_MS, self.lateness_ms)
        return count_daily_clicks(clicks, "period", "adid", "userid").drop("period")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counters.write(drop_blocked(batch, self.blacklist.read()), batch_id)
        updated = self.counters.rows_of(batch_id)
        self.blacklist.add(
            find_offenders(updated, self.limit).withColumn("preexisting", lit(False))
        )
        if self.publish:
            self.publish(
                updated.withColumn("blacklisted", col("total") >= self.limit), batch_id
            )


class Blacklist(_CountingBlacklist):
    """Maintain a blacklist from counters that start at zero. Entries never expire."""

    list_schema = "userid string, preexisting boolean"

    def block(self, users: DataFrame) -> None:
        """Add externally blocked users to the blacklist."""
        self.blacklist.add(users.withColumn("preexisting", lit(True)))

    def result(self) -> DataFrame:
        return self.blacklist.read()


class StoredCounterBlacklist(_CountingBlacklist):
    """Maintain a blacklist from counters that were seeded before the job's first start.

    Only a new click can blacklist a user; a stored total at or above the limit is not enough.
    """

    list_schema = SCHEMAS["ad_blacklist"]

    def start(
        self, *streams: DataFrame, trigger: Trigger = EVERY_FIVE_SECONDS
    ) -> list[StreamingQuery]:
        self._seeded().seed(self.counters.read())
        return super().start(*streams, trigger=trigger)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        seeded = self._seeded().read().withColumnRenamed("total", "seeded")
        total = col("total") + coalesce("seeded", lit(0))
        super().store(
            batch.join(seeded, COUNTER_KEY, "left").withColumn("total", total), batch_id
        )

    def result(self) -> DataFrame:
        """Return each known user's blacklist status and counts.

        Counts are null for blacklisted users because they depend on batch boundaries.
        """
        counts = self.counters.read().groupBy("userid")
        counts = counts.agg(count("*").alias("counters"), F.sum("total").alias("total"))
        blocked_users = self.blacklist.read().withColumn("blacklisted", lit(True))
        allowed_users = drop_blocked(counts, blocked_users).withColumn(
            "blacklisted", lit(False)
        )
        return blocked_users.unionByName(allowed_users, allowMissingColumns=True)

    def _seeded(self) -> AppendTable:
        return AppendTable(
            self.spark, self.path("seeded"), SCHEMAS["stored_user_counts"]
        )


class UnblockedClicks(OnePassClickJob):
    """Filter out blacklisted users' clicks while updating the blacklist from the same stream.

    A block takes effect in the arrival-time period after the one in which the user reached the
    limit, so clicks must be processed in arrival order. Backlog files may be read out of order, so
    ``run`` first buffers them all, batch by batch, and then processes them in steps of about
    ``step_rows`` clicks. Subsequent batches are processed as they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        limit: int = DAILY_LIMIT,
        period_ms: int = 5 * SECOND_MS,
        step_rows: int = STEP_ROWS,
    ) -> None:
        super().__init__(spark, folder)
        self.limit = limit
        self.period_ms = period_ms
        self.blacklist = SetTable(
            spark, self.path("blacklist"), "userid string, from_ms bigint"
        )
        schema = SCHEMAS["stored_user_counts"]
        self.counters = KeyedTable(spark, self.path("counters"), schema, total=F.sum)
        schema = f"log_shard bigint, log_offset bigint, {CLICK_FIELDS}"
        self.passed = AppendTable(spark, self.path("clicks"), schema)
        self._backlog = Backlog(
            spark, self.path("backlog"), f"{schema}, day bigint", step_rows
        )
        self._is_taking_in = False

    def block(self, users: DataFrame) -> None:
        """Blacklist users with no start time, so that all their clicks are blocked."""
        self.blacklist.add(users.withColumn("from_ms", lit(None)))

    def run(self, *streams: DataFrame, trigger: Trigger = AVAILABLE_NOW) -> DataFrame:
        self._is_taking_in = True
        try:
            super().run(*streams)
        finally:
            self._is_taking_in = False
        self._work_off()
        if trigger == AVAILABLE_NOW:
            return self.result()
        return super().run(*streams, trigger=trigger)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._backlog.take_in(batch, batch_id)
        if not self._is_taking_in:
            self._work_off()

    def result(self) -> DataFrame:
        return self.passed.read()

    def _work_off(self) -> None:
        for step_id, step_df in self._backlog.steps(first=self.passed.next_batch_id()):
            with cached(step_df) as clicks:
                self.counters.write(
                    drop_blocked(compute_user_totals(clicks), self.blacklist.read()),
                    step_id,
                )
                self.blacklist.add(self._new_blocks(clicks, step_id))
                self.passed.write(self._unblocked(clicks), step_id)

    def _unblocked(self, clicks: DataFrame) -> DataFrame:
        """Drop blocked clicks with a salted anti join.

        Only blacklist entries for the users in ``clicks`` are replicated across the salt buckets.
        """
        users = clicks.select("userid").distinct()
        blocks = self.blacklist.read().join(users, "userid", "left_semi")
        salts = explode(sequence(lit(0), lit(_NUM_BUCKETS - 1))).alias("lane")
        blocks = blocks.select(col("userid").alias("blocked"), "from_ms", salts)
        is_active = col("from_ms").isNull() | (col("from_ms") <= col("arrival_ms"))
        salt_matches = pmod(F.hash("log_offset"), lit(_NUM_BUCKETS)) == col("lane")
        join_condition = (col("userid") == col("blocked")) & salt_matches & is_active
        return clicks.join(blocks, join_condition, "left_anti")

    def _new_blocks(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Return the users who reached the limit in this batch and their block start times.

        Each period's running total is the updated total minus the clicks in later periods.
        """
        at_limit = self.counters.touched_by(batch_id, *COUNTER_KEY).filter(
            col("total") >= self.limit
        )
        next_period = period_start("arrival_ms", self.period_ms) + self.period_ms
        clicks = clicks.withColumn("from_ms", next_period)
        period_counts = count_daily_clicks(clicks, "adid", "userid", "from_ms")
        desc_window = Window.partitionBy(*COUNTER_KEY).orderBy(desc("from_ms"))
        running_total = col("reached") - F.sum("total").over(desc_window) + col("total")
        return (
            period_counts.join(
                at_limit.withColumnRenamed("total", "reached"), COUNTER_KEY
            )
            .withColumn("so_far", running_total)
            .filter(col("so_far") >= self.limit)
            .groupBy("userid")
            .agg(F.min("from_ms").alias("from_ms"))
        )


class ExpiringBlacklist(OnePassClickJob):
    """Track each user's blacklist intervals, where a block expires after ``block_ms``.

    An offence occurs at the click that reaches the daily limit in event-time order, so a late click
    can move it earlier. Only a counter's earliest clicks can affect it, so only those are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        limit: int = DAILY_LIMIT,
        block_ms: int = DAY_MS,
    ) -> None:
        super().__init__(spark, folder)
        self.limit = limit
        self.block_ms = block_ms
        key_ddl = "click_date string, userid string, adid string"
        self.clicks = AppendTable(
            spark, self.path("clicks"), f"{key_ddl}, ms bigint, total bigint"
        )
        self.offences = KeyedTable(
            spark, self.path("offences"), f"{key_ddl}, ms bigint", ms=F.min
        )
        self.periods = RetractableCountTable(
            spark,
            self.path("periods"),
            "userid string, blocked_from_ms bigint, blocked_until_ms bigint, offences bigint",
            "offences",
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.select("day", "adid", "userid", "ms")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(count_daily_clicks(batch, "adid", "userid", "ms")) as counts:
            stored = self.offences.lookup(counts.select(*COUNTER_KEY), before=batch_id)
            counts = counts.join(
                stored.withColumnRenamed("ms", "offence_ms"), COUNTER_KEY, "left"
            )
            candidates = counts.filter("offence_ms IS NULL OR ms < offence_ms")
            self.clicks.write(
                top_per_group(candidates, COUNTER_KEY, ["ms"], self.limit), batch_id
            )

        event_time_window = Window.partitionBy(*COUNTER_KEY).orderBy("ms")
        offences = (
            self.clicks.touched_by(batch_id, *COUNTER_KEY)
            .withColumn("so_far", F.sum("total").over(event_time_window))
            .filter(col("so_far") >= self.limit)
            .groupBy(*COUNTER_KEY)
            .agg(F.min("ms").alias("ms"))
        )
        self.offences.write(offences, batch_id)

        users = self.offences.rows_of(batch_id).select("userid")
        periods = self._merged_blocks(self.offences.lookup(users))
        self.periods.exchange(
            self.periods.lookup(users, before=batch_id), periods, batch_id
        )

    def result(self) -> DataFrame:
        return self.periods.read()

    def _merged_blocks(self, offences: DataFrame) -> DataFrame:
        gap_ms = self.block_ms + 1
        return (
            assign_runs(
                aggregate_to_spans(offences, "userid", "ms", gap_ms), "userid", gap_ms
            )
            .groupBy(
                "userid",
                col("run_start").alias("blocked_from_ms"),
                (col("run_end") + self.block_ms).alias("blocked_until_ms"),
            )
            .agg(F.sum("events").alias("offences"))
        )
