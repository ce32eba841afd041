"""Click fraud detection: blacklisting by daily click limit and detecting abuse that evades it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    stack,
    struct,
    when,
)

from shoptrail.functions.aggregates import sum_if
from shoptrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    format_epoch_day,
    period_index,
)
from shoptrail.operators.sequences import with_window_measures, lag_value, running_sum
from shoptrail.plans.ad_traffic import compute_user_totals
from shoptrail.workspace import materialise_sized

# A user with this many clicks on one ad within one UTC day is blacklisted.
DAILY_LIMIT = 100
CANDIDATE_LIMITS = (5, 10, 20, 50, 100, 200)


def find_offenders(totals: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Return the distinct users whose daily click total on any ad is at or above the limit."""
    return totals.filter(col("total") >= limit).select("userid").distinct()


def drop_blocked(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Filter out rows from blacklisted users. Also supports streaming DataFrames.

    The blacklist grows with traffic, so there is no broadcast hint: Spark broadcasts it while its
    files are under ``spark.sql.autoBroadcastJoinThreshold`` and uses a shuffle join otherwise.
    """
    return df.join(blacklist, "userid", "left_anti")


def blacklist_evidence(
    clicks: DataFrame, blacklist: DataFrame, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Rebuild the blacklist in one batch, with each user's offences, for audits and appeals."""
    first_offence = F.min(struct("click_date", "adid"))
    offences = (
        compute_user_totals(clicks)
        .filter(col("total") >= limit)
        .groupBy("userid")
        .agg(
            count("*").alias("offences"),
            first_offence["click_date"].alias("first_date"),
            first_offence["adid"].alias("first_adid"),
            F.max("total").alias("peak_clicks"),
        )
    )
    existing_blacklist = blacklist.select("userid", lit(True).alias("preexisting"))
    return existing_blacklist.join(offences, "userid", "full").fillna(
        {"preexisting": False, "offences": 0}
    )


def net_traffic(
    clicks: DataFrame, blacklist: DataFrame, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Compute daily billable clicks per ad, voiding all clicks by blacklisted users and offenders."""
    totals = compute_user_totals(clicks)
    blocked_users = (
        find_offenders(totals, limit).unionByName(blacklist.select("userid")).distinct()
    )
    is_blocked = col("blocked").isNotNull()
    return (
        totals.join(blocked_users.withColumn("blocked", lit(True)), "userid", "left")
        .groupBy("click_date", "adid")
        .agg(
            F.sum("total").alias("gross_clicks"),
            sum_if(is_blocked, "total").alias("void_clicks"),
            sum_if(~is_blocked, "total").alias("net_clicks"),
            count_if(~is_blocked).alias("net_users"),
        )
    )


def compute_user_click_peaks(clicks: DataFrame) -> DataFrame:
    """Return each user's total ``clicks`` and ``peak`` daily click count on a single ad."""
    totals_by_user = compute_user_totals(clicks).groupBy("userid")
    return totals_by_user.agg(
        F.sum("total").alias("clicks"), F.max("total").alias("peak")
    )


def evaluate_click_limits(
    clicks: DataFrame, labels: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Count the users and clicks each candidate limit would block and compare with fraud labels."""
    is_fraud = col("is_fraud") == 1
    is_legitimate = col("is_fraud") == 0

    def build_metrics(limit: int) -> Column:
        is_blocked = coalesce(col("peak") >= limit, lit(False))
        return struct(
            lit(limit).alias("threshold"),
            count_if(is_blocked).alias("listed_users"),
            sum_if(is_blocked, "clicks").alias("listed_clicks"),
            count_if(is_blocked & is_fraud).alias("confirmed_fraud"),
            count_if(is_blocked & is_legitimate).alias("confirmed_honest"),
            count_if(~is_blocked & is_fraud).alias("missed_fraud"),
        )

    users = compute_user_click_peaks(clicks).join(labels, "userid", "full")
    return users.agg(array(*map(build_metrics, limits)).alias("outcomes")).select(
        inline("outcomes")
    )


def find_rolling_limit_breaches(
    clicks: DataFrame, limit: int = DAILY_LIMIT, window_ms: int = DAY_MS
) -> DataFrame:
    """Find users whose clicks across all ads reach the limit within any rolling window.

    Each click contributes +1 at its timestamp and -1 one window later, so the rolling count is a
    running sum and no task has to buffer a full window of clicks.
    """
    candidate_users = materialise_sized(
        compute_user_click_peaks(clicks).filter(col("clicks") >= limit)
    )
    deltas = (
        clicks.join(candidate_users, "userid", "left_semi")
        .select(
            "userid",
            stack(lit(2), "ms", lit(1), col("ms") + window_ms, lit(-1)).alias(
                "ms", "by"
            ),
        )
        .groupBy("userid", "ms")
        .agg(F.sum("by").alias("change"))
    )
    return (
        with_window_measures(
            deltas,
            ["userid"],
            ["ms"],
            period_index("ms", HOUR_MS),
            load=running_sum("change"),
        )
        .filter(col("load") >= limit)
        .groupBy("userid")
        .agg(F.max("load").alias("peak_load"), F.min("ms").alias("first_breach_ms"))
        .join(candidate_users, "userid")
        .withColumn("caught_by_daily_rule", col("peak") >= limit)
        .drop("clicks", "peak")
    )


def find_impossible_travel_users(
    clicks: DataFrame, within_ms: int = 10 * MINUTE_MS, min_jumps: int = 3
) -> DataFrame:
    """Find users whose clicks change area faster than a person could travel."""
    area_clicks = clicks.groupBy("userid", "ms", "area").agg(count("*").alias("clicks"))
    with_previous = with_window_measures(
        area_clicks,
        ["userid"],
        ["ms", "area"],
        period_index("ms", HOUR_MS),
        ms_before=lag_value("ms"),
        area_before=lag_value("area"),
    )
    elapsed_ms = col("ms") - col("ms_before")
    jump_ms = when(
        (col("area") != col("area_before")) & (elapsed_ms <= within_ms), elapsed_ms
    )
    return (
        with_previous.groupBy("userid")
        .agg(
            count(jump_ms).alias("jumps"),
            F.min(jump_ms).alias("fastest_jump_ms"),
            count_distinct("area").alias("areas"),
            F.sum("clicks").alias("click_count"),
        )
        .filter(col("jumps") >= min_jumps)
    )


def find_heavy_clickers(clicks: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all users with at least ``min_share`` of a day's clicks, and none below half of that.

    One frequent-items sketch per day avoids shuffling all users. It is sized to keep the count
    error below an eighth of ``min_share``, and the cutoff is three quarters of ``min_share``.
    """
    heavy_hitters = call_function(
        "approx_top_k", col("userid"), lit(int(2 / min_share)), lit(int(24 / min_share))
    )
    return (
        clicks.groupBy("day")
        .agg(count("*").alias("day_clicks"), heavy_hitters.alias("heaviest"))
        .select(
            format_epoch_day("day").alias("click_date"),
            inline("heaviest").alias("userid", "approx_clicks"),
            "day_clicks",
        )
        .filter(col("approx_clicks") >= 0.75 * min_share * col("day_clicks"))
    )
