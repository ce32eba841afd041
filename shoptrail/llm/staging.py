"""Temporary storage for operators that make multiple passes over a corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shoptrail.workspace import Store, scratch_tables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def staging(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materialises a DataFrame in shared storage until the context exits.

    A materialised step survives executor loss, so its shuffle files are no longer needed. Eager
    shuffle cleanup is enabled so that only one step's shuffle files are on disk at a time.
    """
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), scratch_tables(spark) as store:
        yield store


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value and restore it when the context exits."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)
