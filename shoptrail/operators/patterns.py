"""Frequent pattern mining with a maximum pattern length."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, flatten, size, transform

# Projected databases with more items than this are processed across the cluster, not locally.
_ITEMS_PER_TASK = 1_000_000


def compute_min_support(
    num_records: int, min_count: int, min_fraction: Fraction
) -> int:
    """Return the minimum number of records that must contain a pattern for it to be frequent."""
    return max(min_count, ceil(num_records * min_fraction))


def mine_frequent_subsequences(
    sequences: DataFrame, num_sequences: int, min_support: int, max_length: int
) -> DataFrame:
    """Return each frequent ``pattern`` of 2 to ``max_length`` items with its count, ``holders``.

    ``sequences`` has ``num_sequences`` rows with an ``items`` array. A pattern is frequent if at
    least ``min_support`` arrays contain its items in order, not necessarily contiguously. Only
    frequent prefixes are extended, which avoids enumerating every subsequence of a long array.
    """
    prefix_span = PrefixSpan(
        minSupport=min(1.0, (min_support - 0.5) / max(num_sequences, 1)),
        maxPatternLength=max_length,
        maxLocalProjDBSize=_ITEMS_PER_TASK,
    )
    itemset_sequences = sequences.select(
        transform("items", lambda x: array(x)).alias("sequence")
    )
    return (
        prefix_span.findFrequentSequentialPatterns(itemset_sequences)
        .select(flatten("sequence").alias("pattern"), col("freq").alias("holders"))
        .filter((size("pattern") >= 2) & (col("holders") >= min_support))
    )
