"""Top-k lists, ranks and percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark applies the per-group limit before the shuffle, so a large group costs no more than a
    small one.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_overall(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``, applying the limit before ranking."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery, for use as a denominator."""
    return df.agg(aggregate).scalar()


def compute_rank_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count the rows ``below``, ``above`` and ``in_group`` for each distinct value in a group."""
    histogram = df.groupBy(group_col, value_col).agg(count("*").alias("weight"))
    return _with_cumulative_weights(histogram, group_col, value_col).select(
        group_col,
        value_col,
        (col("at_or_below") - col("weight")).alias("below"),
        (col("in_group") - col("at_or_below")).alias("above"),
        "in_group",
    )


def percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles (one column each) and total weight ``in_group``.

    Uses a histogram of each group's values, so it suits low-cardinality data such as whole seconds.
    """
    histogram = df.groupBy(group_col, value_col).agg(F.sum(weight_col).alias("weight"))

    def percentile_expr(percent: int) -> Column:
        reaches_percentile = col("at_or_below") * 100 >= col("in_group") * percent
        return F.min(when(reaches_percentile, col(value_col)))

    return (
        _with_cumulative_weights(histogram, group_col, value_col)
        .groupBy(group_col, "in_group")
        .agg(
            *[
                percentile_expr(percent).alias(name)
                for name, percent in percents.items()
            ]
        )
    )


def _with_cumulative_weights(
    histogram: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    cumulative_window = Window.partitionBy(group_col).orderBy(value_col)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "at_or_below": F.sum("weight").over(cumulative_window),
            "in_group": F.sum("weight").over(full_window),
        }
    )
