"""Validation, cleaning and type casting of the action table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    substring,
    timestamp_seconds,
    when,
    xxhash64,
)

from shoptrail.functions.actions import NO_ID, id_or_null, is_click
from shoptrail.functions.text import has_bad_item, list_items, not_blank
from shoptrail.functions.times import epoch_seconds
from shoptrail.operators.copies import estimate_duplicate_stats, count_duplicates
from shoptrail.operators.ranking import scalar_aggregate

CLICK_ID_COLUMNS = ("click_category_id", "click_product_id")
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def build_quality_report(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count the rows that violate each format, referential integrity and uniqueness rule."""
    action_flags = (
        is_click(),
        not_blank("order_category_ids"),
        not_blank("pay_category_ids"),
    )
    row_rules = {
        "missing_key": _has_null_key(),
        "bad_time": _has_invalid_time(),
        "date_mismatch": ~_has_invalid_time() & ~col("date").eqNullSafe(_event_date()),
        "mixed_kinds": sum(flag.cast("int") for flag in action_flags) > 1,
        "bad_list": reduce(or_, map(has_bad_item, ID_LIST_COLUMNS)),
    }

    def count_orphans(
        foreign_key: Column, dimension: DataFrame, join_key: str
    ) -> Column:
        key_counts = (
            actions.groupBy(foreign_key.alias(join_key))
            .count()
            .filter(col(join_key).isNotNull())
        )
        unmatched = key_counts.join(dimension, join_key, "left_anti")
        return scalar_aggregate(unmatched, coalesce(F.sum("count"), lit(0)))

    counts = actions.agg(
        count("*").alias("total_rows"),
        *[
            count_if(is_violation).alias(rule)
            for rule, is_violation in row_rules.items()
        ],
    ).withColumns(
        {
            "unknown_user": count_orphans(col("user_id"), users, "user_id"),
            "unknown_city": count_orphans(col("city_id"), cities, "city_id"),
            "unknown_product": count_orphans(
                id_or_null("click_product_id"), products, "product_id"
            ),
            "repeated_row": col("total_rows")
            - scalar_aggregate(count_duplicates(actions), count("*")),
        }
    )
    return counts.unpivot("total_rows", None, "rule", "bad_rows").select(
        "rule", "bad_rows", "total_rows"
    )


def clean_actions(
    actions: DataFrame, duplicate_stats: dict[str, int] | None = None
) -> DataFrame:
    """Drop invalid rows and deduplicate the rest, recording each row's count in ``copies``.

    ``date`` is recomputed from ``action_time``, and null click ids are replaced with -1. Passing
    the ``duplicate_stats`` that ``get_rejected_actions`` observed on the same actions (its
    ``census`` metric) usually saves a scan.
    """
    valid_actions = actions.filter(_reject_reason().isNull())
    return count_duplicates(
        valid_actions.withColumns(_cleaning_expressions()), census=duplicate_stats
    )


def get_rejected_actions(
    actions: DataFrame, observation_name: str | None = None
) -> DataFrame:
    """Return the rows that ``clean_actions`` rejects, unchanged apart from a ``reject_reason``.

    If ``observation_name`` is given, the same scan also observes the valid rows' duplicate
    statistics (``census``) and distinct event dates (``days``).
    """
    flagged_actions = actions.withColumn("reject_reason", _reject_reason())
    if observation_name:
        flagged_actions = _observe_valid_rows(flagged_actions, observation_name)
    return flagged_actions.filter(col("reject_reason").isNotNull())


def cast_action_types(actions: DataFrame) -> DataFrame:
    """Convert the action time to a timestamp, id lists to arrays and sentinel values to nulls."""
    return actions.withColumns(
        {
            "action_time": timestamp_seconds(epoch_seconds("action_time")),
            **{name: id_or_null(name) for name in CLICK_ID_COLUMNS},
            **{
                name: when(not_blank(name), list_items(name))
                for name in ID_LIST_COLUMNS
            },
        }
    ).withColumnRenamed("action_time", "action_ts")


def _has_null_key() -> Column:
    return col("session_id").isNull() | col("page_id").isNull()


def _has_invalid_time() -> Column:
    return epoch_seconds("action_time").isNull()


def _event_date() -> Column:
    return substring("action_time", 1, 10)


def _reject_reason() -> Column:
    return when(_has_null_key(), "missing_key").when(_has_invalid_time(), "bad_time")


def _cleaning_expressions() -> dict[str, Column]:
    return {
        "date": _event_date(),
        **{name: coalesce(name, lit(NO_ID)) for name in CLICK_ID_COLUMNS},
    }


def _observe_valid_rows(flagged_actions: DataFrame, observation_name: str) -> DataFrame:
    cleaning_exprs = _cleaning_expressions()
    is_valid = col("reject_reason").isNull()
    cleaned_cols = [
        cleaning_exprs.get(column, column)
        for column in flagged_actions.drop("reject_reason").columns
    ]
    temp_cols = {
        "_fingerprint": when(is_valid, xxhash64(*cleaned_cols)),
        "_day": when(is_valid, _event_date()),
    }
    metrics = estimate_duplicate_stats("_fingerprint").alias("census"), collect_set(
        "_day"
    ).alias("days")
    return (
        flagged_actions.withColumns(temp_cols)
        .observe(observation_name, *metrics)
        .drop(*temp_cols)
    )
