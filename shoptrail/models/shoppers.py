"""Order propensity, return propensity and next-page prediction.

Each model trains only on actions before a ``cutoff`` day. Predictions are returned alongside the
actual outcomes from that day on, so they can be evaluated directly from the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    struct,
    when,
)

from shoptrail.functions.actions import is_click, is_order, is_search
from shoptrail.functions.aggregates import weighted_argmax, sum_if
from shoptrail.functions.times import DAY_S, HOUR_S, SECOND_MS, day_number, period_index
from shoptrail.models.fitting import fit_logistic_regression
from shoptrail.operators.ranking import scalar_aggregate
from shoptrail.parameters import CHECKOUT_FLOW
from shoptrail.plans.users import WEEK_DAYS
from shoptrail.plans.views import number_session_views
from shoptrail.sources.actions import parse_action_times
from shoptrail.workspace import materialise, materialise_sized

# Smoothing prior for users with little history: one order per this many actions.
_ACTIONS_PER_ORDER = 15
# Minimum support for a prediction from the last two pages to override one from the last page.
_MIN_EXAMPLES = 5
_COUNTS = ("actions", "searches", "clicks", "orders")


def order_propensity(actions: DataFrame, cutoff: str, window_s: int = 120) -> DataFrame:
    """Predict the probability of an order after a session's first ``window_s`` seconds.

    Scores sessions from the cutoff on. Features come from that initial observation window and from
    the user's activity in earlier hours.
    """
    cutoff_s = day_number(cutoff) * DAY_S
    events = parse_action_times(actions, "session_id").select(
        "session_id",
        "second",
        "user_id",
        lit(1).alias("actions"),
        when(is_search(), 1).otherwise(0).alias("searches"),
        when(is_click(), 1).otherwise(0).alias("clicks"),
        when(is_order(), 1).otherwise(0).alias("orders"),
        array_position(lit(list(CHECKOUT_FLOW)), col("page_id")).alias("depth"),
    )
    sessions = materialise(
        _with_user_history(
            _build_early_session_features(events, window_s, cutoff_s), events
        )
    )
    features = {
        **{name: log1p(name) for name in _COUNTS},
        "active_for": col("active_until") - col("start"),
        "depth": coalesce("depth", lit(0)),
        "guest": col("user_id").isNull().cast("int"),
        "past_actions": log1p("past_actions"),
        "order_rate": log1p("past_orders")
        - log(col("past_actions") + _ACTIONS_PER_ORDER),
    }

    def has_order_after_window(last_order_col: str) -> Column:
        return coalesce(col(last_order_col) >= col("start") + window_s, lit(False))

    train_df = sessions.filter(col("start") + window_s <= cutoff_s)
    probability = fit_logistic_regression(
        train_df, has_order_after_window("last_known_order"), features
    )
    return sessions.filter(col("start") >= cutoff_s).select(
        "session_id",
        has_order_after_window("last_order").alias("ordered"),
        probability.alias("probability"),
    )


def return_propensity(actions: DataFrame, users: DataFrame, cutoff: str) -> DataFrame:
    """Predict the probability that each user seen before the cutoff returns in the following week.

    The model is trained on a snapshot from one week earlier, for which the outcomes are known.
    """
    cutoff_day = day_number(cutoff)
    daily_activity = (
        parse_action_times(actions, "user_id")
        .groupBy("user_id", "day")
        .agg(count("*").alias("actions"))
    )
    days_ago = col("as_of") - col("day")
    lag_days = when(days_ago > 0, days_ago)
    snapshots = materialise(
        daily_activity.withColumn(
            "as_of", explode(lit([cutoff_day - WEEK_DAYS, cutoff_day]))
        )
        .groupBy("user_id", "as_of")
        .agg(
            F.min(lag_days).cast("int").alias("days_absent"),
            F.max(lag_days).alias("days_known"),
            count(lag_days).alias("days_active"),
            *[
                count_if(lag_days <= n * WEEK_DAYS).alias(f"active_{n}w")
                for n in (1, 2, 4)
            ],
            sum_if(days_ago > 0, "actions").alias("actions"),
            bool_or(days_ago.between(1 - WEEK_DAYS, 0)).alias("returned"),
        )
        .filter(col("days_active") > 0)
        .join(users.select("user_id", lit(1).alias("registered")), "user_id", "left")
    )
    count_cols = (
        "days_absent",
        "days_known",
        "days_active",
        "active_1w",
        "active_2w",
        "active_4w",
    )
    features = {
        **{name: log1p(name) for name in (*count_cols, "actions")},
        "visits_missed": col("days_absent") * col("days_active") / col("days_known"),
        "registered": coalesce("registered", lit(0)),
    }
    train_df = snapshots.filter(col("as_of") < cutoff_day)
    probability = fit_logistic_regression(train_df, col("returned"), features)
    return snapshots.filter(col("as_of") == cutoff_day).select(
        "user_id", "days_absent", "returned", probability.alias("probability")
    )


def next_pages(actions: DataFrame, cutoff: str) -> DataFrame:
    """Predict the next page for views from the cutoff on, using a second-order Markov model.

    With too few examples, backs off to a first-order model, then to the most frequent next page
    across the site.
    """
    cutoff_s = day_number(cutoff) * DAY_S
    is_test = col("second") >= cutoff_s
    is_train = col("second") + col("dwell_ms") / SECOND_MS < cutoff_s
    # Only the views to predict keep one row each. Training views aggregate to transition counts.
    view_keys = [
        when(is_test, col(name)).alias(name) for name in ("session_id", "step_no")
    ]
    transitions = materialise_sized(
        number_session_views(actions)
        .filter(col("next_page").isNotNull() & (is_test | is_train))
        .groupBy(*view_keys, "previous_page", "page_id", "next_page")
        .agg(count("*").alias("examples"))
    )
    train_df = transitions.filter(col("session_id").isNull())

    def predict_next_page(alias: str, *context: str) -> DataFrame:
        counts = train_df.groupBy(*context, "next_page").agg(
            F.sum("examples").alias("examples")
        )
        top_page = weighted_argmax("next_page", "examples")
        return counts.groupBy(*context).agg(
            top_page.alias(alias), F.max("examples").alias("examples")
        )

    second_order = predict_next_page("after_two", "previous_page", "page_id")
    second_order = second_order.filter(col("examples") >= _MIN_EXAMPLES)
    global_fallback = scalar_aggregate(predict_next_page("anywhere"), F.min("anywhere"))
    predicted = coalesce("after_two", "after_one", global_fallback, "page_id")
    return (
        transitions.filter(col("session_id").isNotNull())
        .join(second_order, ["previous_page", "page_id"], "left")
        .join(predict_next_page("after_one", "page_id"), "page_id", "left")
        .select(
            "session_id",
            "step_no",
            "page_id",
            "next_page",
            predicted.alias("predicted_page"),
        )
    )


def _build_early_session_features(
    events: DataFrame, window_s: int, cutoff_s: int
) -> DataFrame:
    """Aggregate each session's initial window, with its last order time pre-cutoff and overall."""
    ordered_at = when(col("orders") > 0, col("second"))
    sessions = events.groupBy("session_id").agg(
        F.min("second").alias("start"),
        F.max(ordered_at).alias("last_order"),
        F.max(when(ordered_at < cutoff_s, ordered_at)).alias("last_known_order"),
    )
    agg_exprs = [
        F.max("depth").alias("depth"),
        *[F.sum(name).alias(name) for name in _COUNTS],
    ]
    per_second = events.groupBy("session_id", "second", "user_id").agg(*agg_exprs)
    # A window spans at most two periods of its length. Joining on period avoids long-session skew.
    first_period = period_index("start", window_s)
    signed_in = when(col("user_id").isNotNull(), struct("second", "user_id"))
    return (
        sessions.withColumn("period", explode(array(first_period, first_period + 1)))
        .join(
            per_second.withColumn("period", period_index("second", window_s)),
            ["session_id", "period"],
        )
        .filter(col("second") < col("start") + window_s)
        .groupBy(*sessions.columns)
        .agg(
            F.max(signed_in)["user_id"].alias("user_id"),
            period_index(coalesce(F.max(signed_in)["second"], "start"), HOUR_S).alias(
                "hour"
            ),
            F.max("second").alias("active_until"),
            *agg_exprs,
        )
    )


def _with_user_history(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Add the ``past_actions`` and ``past_orders`` of each session's user in earlier hours."""
    user_window = Window.partitionBy("user_id").orderBy("hour")
    preceding_hours = user_window.rowsBetween(Window.unboundedPreceding, -1)
    history = (
        events.filter(col("user_id").isNotNull())
        .groupBy("user_id", period_index("second", HOUR_S).alias("hour"))
        .agg(F.sum("actions").alias("actions"), F.sum("orders").alias("orders"))
        .select(
            "user_id",
            "hour",
            F.sum("actions").over(preceding_hours).alias("past_actions"),
            F.sum("orders").over(preceding_hours).alias("past_orders"),
        )
    )
    joined = sessions.join(history, ["user_id", "hour"], "left")
    return joined.fillna(0, ["past_actions", "past_orders"])
