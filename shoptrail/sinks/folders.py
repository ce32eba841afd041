"""Helpers for plain Parquet directories on any Hadoop-compatible file system."""

from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shoptrail.functions.text import as_column


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the updated table.

    The rebalance hint avoids small files while still splitting skewed partitions.
    """
    rebalanced = df.hint("rebalance", *partition_by)
    writer = rebalanced.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_day_partitions(
    df: DataFrame, path: str, day_column: str, days: set[str]
) -> DataFrame:
    """Like ``overwrite_partitions``, but also truncate any of ``days`` with no rows in ``df``.

    ``days`` contains partition values produced by ``day_partition_value``.
    """
    spark = df.sparkSession
    if existing_days := {
        day for day in days if exists(spark, f"{path}/{day_column}={day}")
    }:
        empty_df = df.drop(day_column).limit(0)
        for day in existing_days - collect_distinct_days(df, col(day_column)):
            empty_df.write.parquet(f"{path}/{day_column}={day}", mode="overwrite")
    return overwrite_partitions(df, path, day_column)


def append_missing(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Append the rows missing from a table, preserving duplicates, and return the updated table.

    Existing data is never overwritten, so loads may overlap, be partial or be retried after a
    failure. The last partition column must be the day; only days present in ``df`` are compared.
    """
    spark = df.sparkSession
    reader = spark.read.schema(df.schema)
    if exists(spark, path):
        day_column = col(partition_by[-1])
        existing_df = reader.parquet(path).filter(
            day_column.isin(collect_distinct_days(df, day_column))
        )
        df = (
            df
            if existing_df.isEmpty()
            else df.exceptAll(existing_df.select(*df.columns))
        )
    df.write.partitionBy(*partition_by).parquet(path, mode="append")
    return reader.parquet(path).select(*df.columns)


def collect_distinct_days(df: DataFrame, day_column: Column) -> set[str]:
    """Collect the distinct days to the driver, which is safe given their low cardinality."""
    return {value for (value,) in df.select(day_column).distinct().collect()}


def day_partition_value(date: Column | str) -> Column:
    """Return a safe partition value: the date if formatted as yyyy-MM-dd, otherwise 'undated'."""
    date = as_column(date)
    return when(date.rlike(r"\A\d{4}-\d\d-\d\d\z"), date).otherwise("undated")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write up to 64 KB of text, length-prefixed so that partial writes can be detected."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.writeUTF(text)


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Return the text written by ``write_metadata_file``, or None if missing or incomplete."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readUTF()
    except Py4JJavaError:
        return None


def finished_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the subdirectories that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _get_filesystem_and_path(spark, f"{path}/*/_SUCCESS")
    markers = fs.globStatus(marker_glob) or ()
    return [marker.getPath().getParent().getName() for marker in markers]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
