"""Session anomaly scores for detecting crawlers and broken clients."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
)

from shoptrail.functions.actions import is_click, is_order, is_pay, is_search
from shoptrail.operators.sequences import lead_value
from shoptrail.plans.views import scan_sessions, aggregate_page_views
from shoptrail.workspace import materialise, materialise_sized

_ACTION_TYPES = {
    "searches": is_search,
    "clicks": is_click,
    "orders": is_order,
    "pays": is_pay,
}
# Per-view metrics that are averaged by session to compute each signal.
_SIGNALS = {"pace": ["log_dwell"], "path": ["surprise"], "mix": list(_ACTION_TYPES)}
# Deviations are normalised by this quantile of the deviations across all sessions.
_BASELINE_QUANTILE = 0.9
_MIN_SCALE = 0.05


def session_anomalies(actions: DataFrame) -> DataFrame:
    """Score each session's pace, path and action mix for anomalies; about 1 or less is normal.

    Each signal is the deviation of the session mean from the global mean, scaled by the square
    root of the view count because small samples are noisier. Sessions are weighted equally, so a
    high-volume crawler cannot dominate the baseline. ``anomaly_score`` is the highest signal score
    and ``main_signal`` is the name of that signal.
    """
    sessions = materialise(_compute_session_means(actions))
    metrics = [name for names in _SIGNALS.values() for name in names]
    baseline = sessions.agg(*[avg(name).alias(name) for name in metrics]).first()
    deviations = {
        name: coalesce(F.abs(col(name) - lit(baseline[name])) * sqrt("views"), lit(0.0))
        for name in metrics
    }
    scales = sessions.agg(
        *[
            percentile_approx(deviations[name], _BASELINE_QUANTILE).alias(name)
            for name in metrics
        ]
    ).first()
    signals = {
        signal: greatest(
            lit(0.0),
            *[deviations[name] / max(scales[name] or 0, _MIN_SCALE) for name in names],
        )
        for signal, names in _SIGNALS.items()
    }
    top_signal = greatest(
        *[
            struct(signals[name].alias("score"), lit(name).alias("name"))
            for name in signals
        ]
    )
    return sessions.select(
        "session_id",
        "views",
        *[score.alias(f"{name}_score") for name, score in signals.items()],
        top_signal["score"].alias("anomaly_score"),
        top_signal["name"].alias("main_signal"),
    )


def _compute_session_means(actions: DataFrame) -> DataFrame:
    views = aggregate_page_views(
        actions,
        *[
            count_if(predicate()).alias(name)
            for name, predicate in _ACTION_TYPES.items()
        ],
    )
    transitions = materialise(
        scan_sessions(
            views, next_page=lead_value("page_id"), left_at=lead_value("second")
        )
        .groupBy("session_id", "page_id", "next_page")
        .agg(
            F.sum("copies").alias("views"),
            count("next_page").alias("hops"),
            F.sum(log1p(col("left_at") - col("second"))).alias("log_dwell"),
            *[F.sum(name).alias(name) for name in _ACTION_TYPES],
        )
    )
    transition_prob = col("count") / F.sum("count").over(Window.partitionBy("page_id"))
    surprisals = materialise_sized(
        transitions.filter(col("next_page").isNotNull())
        .groupBy("page_id", "next_page")
        .count()
        .select("page_id", "next_page", (-log(transition_prob)).alias("surprise"))
    )
    total_log_dwell = coalesce(F.sum("log_dwell"), lit(0))
    return (
        transitions.join(surprisals, ["page_id", "next_page"], "left")
        .groupBy("session_id")
        .agg(
            F.sum("views").alias("views"),
            try_divide(total_log_dwell, F.sum("views") - 1).alias("log_dwell"),
            try_divide(F.sum(col("surprise") * col("hops")), F.sum("hops")).alias(
                "surprise"
            ),
            *[(F.sum(name) / F.sum("views")).alias(name) for name in _ACTION_TYPES],
        )
    )
