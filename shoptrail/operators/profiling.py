"""Exact column statistics for data profiling."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, when


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the data type, row count, null count and distinct count of each column.

    Columns of the same type are unpivoted and counted together. Multiple distinct counts in one
    aggregation would instead copy each row, at full width, once per column.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)
    profiles = [
        _describe_columns_of_type(df, columns, data_type)
        for data_type, columns in columns_by_type.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _describe_columns_of_type(
    df: DataFrame, columns: list[str], data_type: str
) -> DataFrame:
    value_counts = df.select(posexplode(array(*columns))).groupBy("pos", "col").count()
    # Add a zero-count null row per column so that an empty table still reports every column.
    positions = df.sparkSession.range(len(columns), numPartitions=1)
    zero_counts = positions.select("id", lit(None), lit(0))
    null_count = when(col("col").isNull(), col("count")).otherwise(0)
    return (
        value_counts.union(zero_counts)
        .groupBy("pos")
        .agg(
            lit(columns)[col("pos")].alias("column_name"),
            lit(data_type).alias("data_type"),
            F.sum("count").alias("row_count"),
            F.sum(null_count).alias("null_count"),
            count("col").alias("distinct_count"),
        )
        .drop("pos")
    )
