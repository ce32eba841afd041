"""Helpers for reading corpus tables and identifying documents.

A document is a row with a ``doc_id`` and a ``text``. Both are nullable and neither has to be
unique, so operators identify a document by a composite *key*: the id plus a hash of the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from shoptrail.sources.tables import catalog_name

KEY_TYPE = "struct<doc_id: long, version: long>"


def read_corpus(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source's ``documents``, ``pages`` or ``embeddings`` table with all its columns."""
    if qualified_name := catalog_name(source, table):
        return spark.table(qualified_name)
    return spark.read.parquet(f"{source}/{table}.parquet")


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def document_key() -> Column:
    """Build the document ``key`` column. Rows with the same id and text share a key."""
    # Match the stored key type exactly, since a cast in a join would cause an extra shuffle.
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE).alias("key")


def key_order() -> Column:
    """Return a sort expression that orders rows by the id in their ``key``, nulls last."""
    return struct(col("key.doc_id").isNull(), "key")


def filter_documents_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs_df``, with all its columns, for each ``key`` in ``keys_df``."""
    keyed_df = docs_df.select(document_key(), struct("*").alias("document"))
    return (
        keyed_df.dropDuplicates(["key"])
        .join(keys_df, "key", "left_semi")
        .select("document.*")
    )
