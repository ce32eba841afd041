"""Duplicate row counting with partition sizes that stay bounded as the table grows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count_if,
    getbit,
    greatest,
    lit,
    struct,
    xxhash64,
)

from shoptrail.workspace import ROWS_PER_TASK, compute_num_partitions

_FREQUENT_ROWS = 1_000
_HASH_SPLIT_BITS = 16


def estimate_duplicate_stats(hash_col: str) -> Column:
    """Count non-null hashes (``total``) and estimate the highest row frequency (``most_copies``).

    Each hash bit splits distinct rows into nearly equal halves. Duplicates of a row all land in the
    same half, so the imbalance between the halves approximates their count.
    """
    total = F.count(hash_col)
    bit_counts = [
        count_if(getbit(hash_col, lit(bit)) == 1) for bit in range(_HASH_SPLIT_BITS)
    ]
    max_frequency = greatest(
        *[F.abs(total - 2 * bit_count) for bit_count in bit_counts]
    )
    return struct(total.alias("total"), max_frequency.alias("most_copies"))


def count_duplicates(
    df: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
    census: dict[str, int] | None = None,
) -> DataFrame:
    """Return each distinct row with its exact count in ``copies``, treating nulls as equal.

    A plain ``groupBy`` partially aggregates a whole input split in memory, and a compressed split
    can hold millions of distinct rows. This repartitions first, with a partition count based on
    the row count. Only heavy hitters that would overload a task are aggregated map-side. They are
    identified by a top-k sketch, which affects only how a row is routed, never its count.

    The sketch costs an extra pass. It is skipped if ``census``, the result of
    ``estimate_duplicate_stats``, shows that no row's duplicates would fill even half a task.
    """
    row_hash = xxhash64(*df.columns)
    if census and census["most_copies"] < rows_per_task / 2:
        total, top_hashes = census["total"], []
    else:
        top_k_sketch = call_function("approx_top_k", row_hash, lit(_FREQUENT_ROWS))
        total, top_hashes = df.agg(F.count("*"), top_k_sketch).first()
    heavy_hitters = [item for item, count in top_hashes if count > rows_per_task / 10]
    num_partitions = compute_num_partitions(df.sparkSession, total, rows_per_task)

    def count_occurrences(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    is_heavy_hitter = row_hash.isin(heavy_hitters)
    repartitioned = df.filter(~is_heavy_hitter).repartition(num_partitions, *df.columns)
    return count_occurrences(repartitioned).union(
        count_occurrences(df.filter(is_heavy_hitter))
    )
