"""Batch readers.

A source is either a directory containing ``<table>.parquet`` (a file or a directory of files) for
each table, or ``catalog:<database>`` for tables in the Spark catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoptrail.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name and cast them to their declared types."""
    fields = StructType.fromDDL(schema)
    return df.select([col(field.name).cast(field.dataType) for field in fields])


def catalog_name(source: str, table: str) -> str | None:
    """Return the qualified table name, or None if the source is not a catalog database."""
    if not source.startswith(CATALOG_PREFIX):
        return None
    return f"{source.removeprefix(CATALOG_PREFIX)}.{table}"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if qualified_name := catalog_name(source, table):
        return conform_to_schema(spark.table(qualified_name), SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")
