"""Mergeable sketches for approximate distinct counts.

Theta sketches retain the smallest hashes of the input values. Estimates depend only on the set of
values, not on ordering, duplicates or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

# 2^13 hashes: exact up to 8,192 values, a standard error of 1.1% beyond, and at most 64 KB.
_LOG2_HASHES = 13


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a sketch, hashing first as sketches skip empty strings."""
    return theta_sketch_agg(xxhash64(value), _LOG2_HASHES)


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate sketches into their union."""
    return theta_union_agg(sketch, _LOG2_HASHES)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the number of distinct values from a sketch."""
    return theta_sketch_estimate(sketch)
