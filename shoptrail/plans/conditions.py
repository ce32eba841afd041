"""Helpers for evaluating all conditions (stored parameter sets) in one pass over the actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    schema_of_variant,
    size,
    split,
    when,
)

from shoptrail.functions.text import exact_id, not_blank
from shoptrail.parameters import END_KEY, FLOW_KEY, START_KEY

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Lengths of a date's day, month and year prefixes, plus the empty prefix that matches any date.
_PREFIX_LENGTHS = (10, 7, 4, 0)


def parse_conditions(conditions: DataFrame) -> DataFrame:
    """Parse ``start``, ``end`` and ``flow`` from each condition whose document is a JSON object.

    Missing, blank and non-string values become null.
    """
    json_keys = {"start": START_KEY, "end": END_KEY, "flow": FLOW_KEY}
    schema = (
        f"array<struct<{', '.join(f'{key}: variant' for key in json_keys.values())}>>"
    )
    # Wrap the document in an array so that trailing text, which the parser would ignore, is an error.
    wrapped_json = concat(lit("["), "params_json", lit("]"))
    document = get("documents", 0)

    def get_string_field(key: str) -> Column:
        value = document[key].cast("string")
        return when(
            (schema_of_variant(document[key]) == "STRING") & not_blank(value), value
        )

    return (
        conditions.withColumn(
            "documents", from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
        )
        .filter((size("documents") == 1) & document.isNotNull())
        .select(
            "condition_id",
            *[get_string_field(key).alias(name) for name, key in json_keys.items()],
        )
    )


def get_condition_hops(conditions: DataFrame) -> DataFrame:
    """Return the distinct hops (``from_page``, ``to_page``) in each parsed condition's flow."""
    flow_pages = conditions.withColumn("items", split("flow", ",")).select(
        "condition_id", "items", posexplode("items").alias("place", "item")
    )
    return (
        flow_pages.select(
            "condition_id",
            exact_id("item").alias("from_page"),
            exact_id(get("items", col("place") + 1)).alias("to_page"),
        )
        .dropna()
        .distinct()
    )


def join_conditions_by_date(df: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join each row to the ``condition_id`` of every parsed condition that covers its ``date``.

    Every date in a range starts with the common prefix of its bounds. Using that prefix as the
    join key turns the range join into an equi-join that matches rows only to candidate conditions.
    """
    date = col("date")
    start = col("start")
    end = col("end")
    common_prefix = coalesce(
        *[
            when(start_prefix == end_prefix, start_prefix)
            for start_prefix, end_prefix in zip(_prefixes(start), _prefixes(end))
        ],
        lit(""),
    )
    date_ranges = conditions.select(
        "condition_id", start, end, common_prefix.alias("prefix")
    )
    prefixes = array(*_prefixes(coalesce(date, lit(""))))
    return (
        df.withColumn("prefix", explode(array_distinct(prefixes)))
        .join(date_ranges, "prefix")
        .filter((start.isNull() | (date >= start)) & (end.isNull() | (date <= end)))
        .select("condition_id", *df.columns)
    )


def _prefixes(date: Column) -> list[Column]:
    return [date.substr(1, length) for length in _PREFIX_LENGTHS]
