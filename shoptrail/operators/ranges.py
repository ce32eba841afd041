"""Explode integer ranges of any length into one row per value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

CHUNK_SIZE = 10_000


def explode_range(
    df: DataFrame,
    output_col: str,
    start: Column | str,
    end: Column | str,
    chunk: int = CHUNK_SIZE,
    spread: Column | None = None,
) -> DataFrame:
    """Repeat each row with ``output_col`` ranging from ``start`` to ``end`` inclusive.

    Requires ``start <= end``. ``explode(sequence(...))`` would build a long range as one array and
    write it in one task, so the range is split into chunks that are distributed across tasks. If
    ``spread`` is given, only rows matching it are shuffled; the rest stay in their partitions.
    """
    chunk_starts = explode(sequence(start, end, lit(chunk)))
    chunks = df.withColumn("_chunk", chunk_starts)
    if spread is None:
        chunks = chunks.repartition(*chunks.columns)
    else:
        # Chunk rows are small, so Spark would coalesce them without an explicit partition count.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = chunks.filter(spread).repartition(
            num_partitions, *chunks.columns
        )
        chunks = chunks.filter(~spread.eqNullSafe(True)).union(repartitioned)
    chunk_values = sequence("_chunk", least(col("_chunk") + chunk - 1, end))
    return chunks.withColumn(output_col, explode(chunk_values)).drop("_chunk")
