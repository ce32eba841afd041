"""Streaming readers. The Kafka source and the stored click log share the same schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.tables import catalog_name, conform_to_schema

FILES_PER_BATCH = 1_000


def stream_table(
    spark: SparkSession,
    source: str,
    table: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's existing and newly arriving files.

    Each micro-batch reads at most ``files_per_batch`` files. Pass None for no limit.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if qualified_name := catalog_name(source, table):
        return conform_to_schema(reader.table(qualified_name), SCHEMAS[table])
    # A literal path must be a directory; the glob also matches a single-file table.
    return reader.schema(SCHEMAS[table]).parquet(f"{source}/{{{table}.parquet}}")


def stream_click_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the ad click log from Kafka. Requires the ``spark-sql-kafka-0-10`` package.

    A new job starts from the latest offsets unless ``options`` sets ``startingOffsets``. After
    that, offsets are tracked in its checkpoint, alongside its results, and not committed to Kafka.
    """
    kafka_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "latest",
    }
    kafka_options.update(options or {})
    return as_click_log(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def as_click_log(records: DataFrame) -> DataFrame:
    """Map Kafka records to the ad click log schema."""
    return records.select(
        col("partition").cast("bigint").alias("log_shard"),
        col("offset").alias("log_offset"),
        unix_millis("timestamp").alias("arrival_ms"),
        col("value").cast("string"),
    )
