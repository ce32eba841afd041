"""User analytics: sessionisation, active users, retention, buyer scores and identity stitching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    when,
)

from shoptrail.functions.actions import is_order
from shoptrail.functions.aggregates import sum_if
from shoptrail.functions.text import list_ids
from shoptrail.functions.times import (
    HOUR_S,
    MINUTE_S,
    format_epoch_day,
    time_text,
    week_start,
)
from shoptrail.operators.graph import connected_components
from shoptrail.operators.ranking import scalar_aggregate, compute_rank_counts
from shoptrail.operators.runs import assign_runs, aggregate_to_spans
from shoptrail.operators.sequences import asof_join
from shoptrail.sources.actions import parse_action_times
from shoptrail.workspace import materialise, materialise_sized

WEEK_DAYS = 7
_NUM_SCORE_BUCKETS = 5


def visits(actions: DataFrame, max_gap_s: int = 30 * MINUTE_S) -> DataFrame:
    """Split each user's actions into visits at inactivity gaps longer than ``max_gap_s``."""
    timeout_s = max_gap_s + 1
    spans = aggregate_to_spans(
        parse_action_times(actions, "user_id"),
        "user_id",
        "second",
        timeout_s,
        ["session_id"],
    )
    return (
        assign_runs(materialise(spans), "user_id", timeout_s)
        .groupBy("user_id", col("run_no").alias("visit_no"))
        .agg(
            time_text(F.min("start")).alias("start_time"),
            time_text(F.max("end")).alias("end_time"),
            F.sum("events").alias("actions"),
            count_distinct("session_id").alias("sessions"),
        )
    )


def count_active_users(actions: DataFrame) -> DataFrame:
    """Compute exact daily counts of active users, new users and rolling 7-day active users.

    Each active day is carried forward until the user's next active day, for at most a week. This
    counts each user once per trailing 7-day window without replicating every row seven times.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = least(lead("day").over(user_window) - col("day"), lit(WEEK_DAYS))
    is_active_day = col("days_on") == 0
    return (
        parse_action_times(actions, "user_id")
        .select("user_id", "day")
        .distinct()
        .withColumns(
            {"days": days_covered, "is_new": lag("day").over(user_window).isNull()}
        )
        .groupBy("day", "days")
        .agg(count("*").alias("users"), count_if("is_new").alias("new"))
        .withColumn("days_on", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(format_epoch_day(col("day") + col("days_on")).alias("activity_date"))
        .agg(
            sum_if(is_active_day, "users").alias("active_users"),
            sum_if(is_active_day, "new").alias("new_users"),
            F.sum("users").alias("users_7d"),
        )
        .filter(col("active_users") > 0)
    )


def compute_retention_cohorts(actions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    # Every member is active in week 0, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort"))
    return (
        parse_action_times(actions, "user_id")
        .select("user_id", week_start("day").alias("week"))
        .distinct()
        .withColumn("cohort", cohort)
        .groupBy("cohort", "week")
        .agg(count("*").alias("active_users"))
        .select(
            format_epoch_day("cohort").alias("cohort_week"),
            ((col("week") - col("cohort")) / WEEK_DAYS).cast("int").alias("week_no"),
            cohort_size.alias("cohort_users"),
            "active_users",
            (col("active_users") / cohort_size).alias("retention"),
        )
    )


def score_buyers(actions: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and volume from 1 to 5 by percentile rank."""
    buyers = materialise(
        parse_action_times(actions, "user_id", "pay_product_ids")
        .withColumn("products", size(list_ids("pay_product_ids")))
        .filter(col("products") > 0)
        .groupBy("user_id")
        .agg(
            F.max("day").alias("recency"),
            count("*").alias("frequency"),
            F.sum("products").alias("volume"),
        )
    )
    measures = ["recency", "frequency", "volume"]
    measure_values = buyers.unpivot("user_id", measures, "measure", "value")
    score = expr(f"cast(1 + {_NUM_SCORE_BUCKETS} * below div in_group as int)")
    score_lookup = compute_rank_counts(measure_values, "measure", "value").withColumn(
        "score", score
    )
    scored_buyers = (
        measure_values.join(score_lookup, ["measure", "value"])
        .groupBy("user_id")
        .agg(
            *[
                F.max(when(col("measure") == measure, col(column))).alias(
                    f"{measure}_{column}"
                )
                for measure in measures
                for column in ("value", "score")
            ]
        )
    )
    last_payment_day = scalar_aggregate(buyers, F.max("recency"))
    return scored_buyers.select(
        "user_id",
        (last_payment_day - col("recency_value")).cast("int").alias("recency_days"),
        col("frequency_value").alias("payments"),
        col("volume_value").alias("paid_products"),
        *[f"{measure}_score" for measure in measures],
    )


def attribute_guest_activity(actions: DataFrame) -> DataFrame:
    """Count the anonymous sessions, actions and orders attributed to each user before sign-in.

    An anonymous action is attributed to the first user seen in its session at or after that time.
    """
    events = parse_action_times(actions, "session_id")
    anonymous = (
        events.filter(col("user_id").isNull())
        .groupBy("session_id", "second")
        .agg(count("*").alias("actions"), count_if(is_order()).alias("orders"))
    )
    signed_in = events.select("session_id", "second", "user_id").dropna().distinct()
    return (
        asof_join(anonymous, signed_in, "session_id", "second", HOUR_S, forward=True)
        .filter(col("match").isNotNull())
        .groupBy(col("match.user_id").alias("user_id"))
        .agg(
            count_distinct("session_id").alias("sessions"),
            F.sum("actions").alias("guest_actions"),
            F.sum("orders").alias("guest_orders"),
        )
    )


def find_linked_user_groups(actions: DataFrame) -> DataFrame:
    """Assign each user to a connected component of users linked by shared sessions."""
    session_users = materialise(
        actions.filter(col("user_id").isNotNull())
        .select("session_id", "user_id")
        .distinct()
    )
    # Linking each user to the session's minimum user id gives the same components as all pairs.
    shared_sessions = materialise_sized(
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("a"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = session_users.join(shared_sessions, "session_id").select(
        "a", col("user_id").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    return (
        session_users.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .select(
            "user_id",
            coalesce("component", "user_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
