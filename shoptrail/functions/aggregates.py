"""Aggregate helpers with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from shoptrail.functions.text import as_column


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def weighted_argmax(value: Column | str, weight: Column | str) -> Column:
    """Return the value with the highest weight. Unlike ``max_by``, break ties by smallest value."""
    return F.min(struct(-as_column(weight), as_column(value).alias("value")))["value"]
