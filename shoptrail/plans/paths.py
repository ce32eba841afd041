"""Navigation path analysis and frequent page sequence mining."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    least,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from shoptrail.functions.times import HOUR_S, period_index
from shoptrail.operators.patterns import mine_frequent_subsequences, compute_min_support
from shoptrail.operators.ranking import top_overall, top_per_group, scalar_aggregate
from shoptrail.operators.sequences import with_window_measures, running_sum
from shoptrail.plans.views import aggregate_page_views, get_views_before_first_order
from shoptrail.sources.actions import parse_action_times
from shoptrail.workspace import materialise, materialise_sized

_PATH_SEPARATOR = ">"
_MAX_SEQUENCE_LENGTH = 3


def rank_paths_to_first_order(
    actions: DataFrame, length: int = 3, top_n: int = 50
) -> DataFrame:
    """Rank the most common paths of the last ``length`` views before a session's first order."""
    last_views = top_per_group(
        get_views_before_first_order(actions),
        ["session_id"],
        [desc("second"), desc("page_id")],
        length,
    )
    pages = array_repeat("page_id", least("copies", lit(length)).cast("int"))
    views_by_rank = sort_array(collect_list(struct("rank", pages.alias("pages"))))
    reversed_pages = flatten(views_by_rank["pages"])
    path_counts = materialise(
        last_views.groupBy("session_id")
        .agg(
            array_join(
                reverse(F.slice(reversed_pages, 1, length)), _PATH_SEPARATOR
            ).alias("path"),
            bool_or("then_orders").alias("orders"),
        )
        .filter("orders")
        .groupBy("path")
        .agg(count("*").alias("sessions"))
    )
    share = col("sessions") / scalar_aggregate(path_counts, F.sum("sessions"))
    ranked = top_overall(path_counts, [desc("sessions"), "path"], top_n)
    return ranked.select("rank", "path", "sessions", share.alias("share"))


def mine_frequent_sequences(
    actions: DataFrame,
    min_sessions: int = 5,
    min_share: Fraction = Fraction(2, 100),
    longest_kept_whole: int = 200,
) -> DataFrame:
    """Mine frequent subsequences of two or three pages across sessions, allowing gaps.

    Sessions with more than ``longest_kept_whole`` actions are first compressed to a shorter page
    list, which does not change the result.
    """
    session_lengths = (
        actions.filter(col("session_id").isNotNull()).groupBy("session_id").count()
    )
    long_session_ids = materialise_sized(
        session_lengths.filter(col("count") > longest_kept_whole).drop("count")
    )
    pages = sort_array(collect_list(struct("second", "page_id")))["page_id"]
    short_sessions = materialise(
        parse_action_times(
            actions.join(long_session_ids, "session_id", "left_anti"),
            "session_id",
            "page_id",
        )
        .groupBy("session_id")
        .agg(pages.alias("items"))
    )
    # Pages with fewer rows than this cannot reach minimum support, so compression can prune them.
    min_rows = compute_min_support(short_sessions.count(), min_sessions, min_share)
    frequent_pages = actions.groupBy("page_id").count().filter(col("count") >= min_rows)
    long_session_views = aggregate_page_views(
        actions.join(long_session_ids, "session_id", "left_semi")
    )
    compressed_sessions = materialise(
        _compress_page_sequences(
            long_session_views, materialise_sized(frequent_pages.drop("count"))
        )
    )

    sessions = short_sessions.unionByName(compressed_sessions)
    session_count = sessions.count()
    min_support = compute_min_support(session_count, min_sessions, min_share)
    return mine_frequent_subsequences(
        sessions, session_count, min_support, _MAX_SEQUENCE_LENGTH
    ).select(
        array_join("pattern", _PATH_SEPARATOR).alias("pages"),
        size("pattern").alias("sequence_length"),
        col("holders").alias("sessions"),
        try_divide("holders", lit(session_count)).alias("support"),
    )


def _compress_page_sequences(views: DataFrame, frequent_pages: DataFrame) -> DataFrame:
    """Compress each session's page list, preserving subsequences of up to three frequent pages.

    Any such subsequence can be matched using the first view of its first page, the earliest
    subsequent view of its second page, and the last view of its third. The session is therefore
    split into stages at each page's first view, and only the first and last view of each page are
    kept per stage. The output length is bounded by the number of frequent pages rather than
    growing with the number of views.
    """
    views = (
        views.join(
            frequent_pages.withColumn("common", col("page_id")), "page_id", "left"
        )
        .drop("page_id")
        .withColumnRenamed("common", "page_id")
    )
    # A marker row sorts just after each page's first view; their running sum is the stage number.
    first_views = views.groupBy("session_id", "page_id").agg(
        F.min("second").alias("second")
    )
    with_markers = views.withColumn("opens_stage", lit(0)).unionByName(
        first_views.withColumn("opens_stage", lit(1)), allowMissingColumns=True
    )
    with_stages = with_window_measures(
        with_markers,
        ["session_id"],
        ["second", "page_id", "opens_stage"],
        period_index("second", HOUR_S),
        stage=running_sum("opens_stage"),
    )
    repeats = least("copies", lit(_MAX_SEQUENCE_LENGTH)).cast("int")
    view = struct("second", "page_id", repeats.alias("repeats"))
    sorted_views = sort_array(collect_set("view"))
    pages = flatten(
        transform(sorted_views, lambda v: array_repeat(v.page_id, v.repeats))
    )
    return (
        with_stages.filter(col("opens_stage") == 0)
        .groupBy("session_id", "stage", "page_id")
        .agg(explode(array(F.min(view), F.max(view))).alias("view"))
        .groupBy("session_id")
        .agg(array_compact(pages).alias("items"))
    )
