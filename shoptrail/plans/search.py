"""Search analytics: top keywords, click-through rates and query refinements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    desc,
    explode,
    try_divide,
    when,
)

from shoptrail.functions.actions import is_click, is_search
from shoptrail.functions.aggregates import sum_if
from shoptrail.functions.text import normalised
from shoptrail.functions.times import HOUR_S, period_index
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.sequences import with_window_measures, asof_join, lead_value
from shoptrail.sources.actions import parse_action_times

SEARCH_CLICK_WINDOW_S = 120


def extract_searches(actions: DataFrame) -> DataFrame:
    """Return the search actions with a trimmed, lowercased ``keyword`` column."""
    return actions.filter(is_search()).withColumn(
        "keyword", normalised("search_keyword")
    )


def rank_top_keywords(actions: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top keywords by distinct sessions, so that a crawler counts only once."""
    counts = (
        extract_searches(
            actions.filter(col("date").isNotNull() & col("session_id").isNotNull())
        )
        .groupBy("date", "keyword")
        .agg(
            count_distinct("session_id").alias("sessions"), count("*").alias("searches")
        )
    )
    ranked = top_per_group(counts, ["date"], [desc("sessions"), "keyword"], top_n)
    return ranked.select("date", "rank", "keyword", "sessions", "searches")


def match_searches_to_clicks(
    actions: DataFrame, *click_columns: str, within_s: int = SEARCH_CLICK_WINDOW_S
) -> DataFrame:
    """Count ``searches`` per session, second and ``keyword``, and as-of join the next click.

    ``answer`` is a struct with the ``second`` and ``click_columns`` of the session's next click,
    or null if no click occurs 1 to ``within_s`` seconds after the search.
    """
    searches = (
        parse_action_times(extract_searches(actions), "session_id")
        .groupBy("session_id", "second", "keyword")
        .agg(count("*").alias("searches"))
    )
    clicks = parse_action_times(actions.filter(is_click()), "session_id")
    clicks = clicks.select("session_id", "second", *click_columns).distinct()
    join_options = {"forward": True, "same_time": False, "within": within_s}
    matched = asof_join(
        searches, clicks, "session_id", "second", HOUR_S, **join_options
    )
    return matched.withColumnRenamed("match", "answer")


def compute_click_through_rate(
    actions: DataFrame, within_s: int = SEARCH_CLICK_WINDOW_S
) -> DataFrame:
    """Compute the click-through rate and average time to click for each keyword."""
    time_to_click = col("answer.second") - col("second")
    clicked_searches = sum_if(time_to_click.isNotNull(), "searches")
    return (
        match_searches_to_clicks(actions, within_s=within_s)
        .groupBy("keyword")
        .agg(
            F.sum("searches").alias("searches"),
            clicked_searches.alias("answered"),
            (clicked_searches / F.sum("searches")).alias("click_through"),
            try_divide(F.sum(time_to_click * col("searches")), clicked_searches).alias(
                "avg_wait_s"
            ),
        )
    )


def find_query_refinements(
    actions: DataFrame, within_s: int = SEARCH_CLICK_WINDOW_S
) -> DataFrame:
    """Count the follow-up queries to searches with no click, for use as search suggestions.

    A refinement is a search followed by a different one 1 to ``within_s`` seconds later, with no
    click or other search in between. Within the same second, searches sort before clicks.
    """
    # Real keywords are never empty, so the empty string is a safe sentinel for clicks.
    keywords = array_compact(array(normalised("search_keyword"), when(is_click(), "")))
    events = (
        parse_action_times(actions, "session_id")
        .select("session_id", "second", explode(keywords).alias("keyword"))
        .distinct()
        .withColumn("is_click", col("keyword") == "")
    )
    return (
        with_window_measures(
            events,
            ["session_id"],
            ["second", "is_click", "keyword"],
            period_index("second", HOUR_S),
            next_keyword=lead_value("keyword"),
            next_second=lead_value("second"),
        )
        .filter(~col("is_click") & ~col("next_keyword").isin("", col("keyword")))
        .filter((col("next_second") - col("second")).between(1, within_s))
        .groupBy("keyword", "next_keyword")
        .agg(
            count("*").alias("refinements"),
            count_distinct("session_id").alias("sessions"),
        )
    )
