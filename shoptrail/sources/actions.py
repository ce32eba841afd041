"""The shop's action table: one row per search, click, order, payment or plain page view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from shoptrail.functions.times import DAY_S, epoch_seconds, period_index
from shoptrail.parameters import ALL_DATES, DateRange
from shoptrail.sources.tables import read_table


def read_actions(
    spark: SparkSession, source: str, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Read the actions logged within a date range."""
    return filter_by_date_range(
        read_table(spark, source, "user_visit_action"), date_range
    )


def filter_by_date_range(actions: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep rows whose ``date`` is within the inclusive range.

    Comparing the column directly allows partition pruning and row group skipping.
    """
    if date_range.start:
        actions = actions.filter(col("date") >= date_range.start)
    if date_range.end:
        actions = actions.filter(col("date") <= date_range.end)
    return actions


def parse_action_times(actions: DataFrame, *required_columns: str) -> DataFrame:
    """Parse ``action_time`` into ``second`` (epoch seconds) and ``day`` (epoch day) columns.

    Drops rows with an unparseable time or a null in any of ``required_columns``.
    """
    for name in required_columns:
        actions = actions.filter(col(name).isNotNull())
    # explode blocks predicate pushdown, so the time is parsed once instead of again in each filter.
    parsed = actions.withColumn("second", explode(array(epoch_seconds("action_time"))))
    return parsed.filter(col("second").isNotNull()).withColumn(
        "day", period_index("second", DAY_S)
    )
