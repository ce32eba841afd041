"""The ad click log, whose ``value`` has the format ``<epoch ms> <area> <city> <userid> <adid>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, get, size, split, when

from shoptrail.functions.times import DAY_MS, period_index
from shoptrail.sources.tables import read_table

CLICK_FIELDS = "ms bigint, area string, city string, userid string, adid string"
TEXT_FIELDS = ("area", "city", "userid", "adid")
_FIELD_COUNT = 1 + len(TEXT_FIELDS)
_TIMESTAMP_PATTERN = "[0-9]{1,13}"


def read_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Read and parse the stored click log, dropping malformed lines."""
    return parse_clicks(read_table(spark, source, "ad_click_log"))


def parse_clicks(click_log: DataFrame) -> DataFrame:
    """Parse a batch or streaming click log into one row per well-formed line.

    Replaces ``value`` with the event time ``ms``, its UTC epoch ``day``, the four raw text fields,
    and ``extra_fields``, the number of additional trailing fields.
    """
    text_columns = {
        name: get("fields", index) for index, name in enumerate(TEXT_FIELDS, start=1)
    }
    return (
        # explode blocks predicate pushdown, so the line is split once instead of in each filter.
        click_log.withColumn("fields", explode(array(split("value", " "))))
        .filter(
            (size("fields") >= _FIELD_COUNT)
            & get("fields", 0).rlike(rf"\A{_TIMESTAMP_PATTERN}\z")
        )
        .withColumn("ms", get("fields", 0).try_cast("bigint"))
        .withColumns({"day": period_index("ms", DAY_MS), **text_columns})
        .withColumn("extra_fields", size("fields") - _FIELD_COUNT)
        .drop("value", "fields")
    )


def get_rejected_lines(click_log: DataFrame) -> DataFrame:
    """Return the rows that ``parse_clicks`` drops, each with a ``reject_reason``."""
    line = col("value")
    reason = (
        when(line.isNull() | (line == ""), "empty")
        .when(~line.rlike(r"\A" + "[^ ]*+ " * (_FIELD_COUNT - 1)), "too_few_fields")
        .when(~line.rlike(rf"\A{_TIMESTAMP_PATTERN} "), "bad_timestamp")
    )
    return click_log.withColumn("reject_reason", reason).filter(
        col("reject_reason").isNotNull()
    )
