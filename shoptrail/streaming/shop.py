"""Streaming jobs that maintain tables from the action stream and tolerate out-of-order events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    map_from_arrays,
    struct,
    unix_seconds,
    when,
)

from shoptrail.functions.actions import id_or_null
from shoptrail.functions.text import list_ids
from shoptrail.functions.times import (
    HOUR_MS,
    MINUTE_S,
    SECOND_MS,
    extract_date_hour,
    time_text,
)
from shoptrail.operators.ranking import top_per_group
from shoptrail.plans.categories import (
    COUNT_COLUMNS,
    count_category_events,
    category_rank_order,
)
from shoptrail.sinks.tables import KeyedTable, newest
from shoptrail.sources.actions import parse_action_times
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.state import with_expiring_period
from shoptrail.workspace import cached


class HourlyHotCategories(StreamJob):
    """Maintain the top categories for each hour.

    Spark keeps the running counts in state and emits those updated by each batch. Counts never
    decrease, so an hour can be re-ranked from just the updated categories and its stored ranking.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        size: int = 3,
        lateness_ms: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.size = size
        self.lateness_ms = lateness_ms
        self.rankings = KeyedTable(
            spark,
            self.path("rankings"),
            """
            action_hour string, rank int, category_id string,
            click_count bigint, order_count bigint, pay_count bigint
            """,
            **dict.fromkeys(["category_id", *COUNT_COLUMNS], newest),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        actions_df = with_expiring_period(
            parse_action_times(stream_df),
            col("second") * SECOND_MS,
            HOUR_MS,
            self.lateness_ms,
        )
        hour = extract_date_hour(time_text(unix_seconds("period"))).alias("action_hour")
        return count_category_events(actions_df, ["period"]).select(
            hour, "category_id", *COUNT_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as changed_df:
            existing_df = self.rankings.lookup(
                changed_df.select("action_hour"), before=batch_id
            )
            candidates_df = (
                changed_df.unionByName(existing_df.drop("rank"))
                .groupBy("action_hour", "category_id")
                .agg(*[F.max(name).alias(name) for name in COUNT_COLUMNS])
            )
            ranked_df = top_per_group(
                candidates_df, ["action_hour"], category_rank_order(), self.size
            )
            self.rankings.write(ranked_df, batch_id)

    def result(self) -> DataFrame:
        return self.rankings.read()


class UserProfiles(StreamJob):
    """Maintain one current profile per user, selecting values by event time to handle late data."""

    def __init__(
        self, spark: SparkSession, cities: DataFrame, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.cities = cities
        column_types = {
            "first_time": "string",
            "last_time": "string",
            "actions": "bigint",
            "last_city_id": "bigint",
            "last_area": "string",
            "last_product_id": "bigint",
        }
        schema = ", ".join(["user_id bigint", *map(" ".join, column_types.items())])
        merge_rules = dict.fromkeys(column_types, newest)
        self.profiles = KeyedTable(spark, self.path("profiles"), schema, **merge_rules)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        def get_latest_id(id_col: Column) -> Column:
            return F.max(
                when(id_col.isNotNull(), struct("second", id_col.alias("id")))
            )["id"]

        return (
            parse_action_times(stream_df, "user_id")
            .groupBy("user_id")
            .agg(
                time_text(F.min("second")).alias("first_time"),
                time_text(F.max("second")).alias("last_time"),
                count("*").alias("actions"),
                get_latest_id(col("city_id")).alias("last_city_id"),
                get_latest_id(id_or_null("click_product_id")).alias("last_product_id"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        areas_df = self.cities.select("city_id", "area").toDF(
            "last_city_id", "last_area"
        )
        self.profiles.write(batch_df.join(areas_df, "last_city_id", "left"), batch_id)

    def result(self) -> DataFrame:
        return self.profiles.read()


class UnpaidOrders(StreamJob):
    """Track ordered products not paid for in the same session within the payment term.

    An order is listed immediately and removed once a matching payment event arrives, however late.
    Events are bucketed into periods as long as the payment term, so only two payments need to be
    checked: the last in the order's period and the first in the next. No others are kept in state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        term_s: int = 30 * MINUTE_S,
        lateness_ms: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.term_s = term_s
        self.lateness_ms = lateness_ms
        schema = "session_id string, order_time string, product_id bigint, paid boolean"
        self.alerts = KeyedTable(spark, self.path("alerts"), schema, paid=bool_or)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        has_products = (
            col("order_product_ids").isNotNull() | col("pay_product_ids").isNotNull()
        )
        # Emit each payment twice: for its own period, and as the previous period's next payment.
        ordered_ids = list_ids("order_product_ids")
        paid_ids = list_ids("pay_product_ids")
        products_by_role = map_from_arrays(
            lit(["order", "payment", "next_payment"]),
            array(ordered_ids, paid_ids, paid_ids),
        )
        events_df = (
            parse_action_times(stream_df.filter(has_products), "session_id")
            .select(
                "session_id",
                "second",
                explode(products_by_role).alias("role", "products"),
            )
            .withColumn("product_id", explode("products"))
        )

        def get_event_time(role: str) -> Column:
            return when(col("role") == role, col("second"))

        term_ms = self.term_s * SECOND_MS
        bucket_time_ms = (
            coalesce(get_event_time("next_payment") - self.term_s, "second") * SECOND_MS
        )
        allowed_lateness_ms = (
            None if self.lateness_ms is None else self.lateness_ms + term_ms
        )
        return (
            with_expiring_period(
                events_df, bucket_time_ms, term_ms, allowed_lateness_ms
            )
            .groupBy("session_id", "product_id", "period")
            .agg(
                collect_set(get_event_time("order")).alias("orders"),
                F.max(get_event_time("payment")).alias("last_payment"),
                F.min(get_event_time("next_payment")).alias("next_payment"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        ordered_at = col("ordered")
        is_paid = (col("last_payment") >= ordered_at) | (
            col("next_payment") <= ordered_at + self.term_s
        )
        orders_df = batch_df.withColumn("ordered", explode("orders")).withColumns(
            {"order_time": time_text(ordered_at), "paid": is_paid.eqNullSafe(True)}
        )
        self.alerts.write(orders_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().filter(~col("paid")).drop("paid")
