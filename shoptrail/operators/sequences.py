"""Skew-resistant window functions for sequences too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task, so a hot key such as a crawler's
session dominates the job's runtime. ``with_window_measures`` splits each sequence into slices, such
as hours, and evaluates the window within each slice. The last row of each slice provides a summary,
a second window over the summaries computes what each slice inherits from the others, and those
values are joined back to the rows. The result is identical to that of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    lag,
    last,
    lead,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from shoptrail.functions.text import as_column
from shoptrail.functions.times import period_index


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into the stages used by ``with_window_measures``.

    ``within_slice`` computes the slice-local value. ``slice_summary``, read from a slice's last row,
    is the state needed by other slices. ``inherited`` derives each slice's carry-over value from
    its key's slice summaries, and ``combine`` merges that with a row's slice-local value.
    """

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[WindowSpec], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_value(value: Column | str) -> WindowMeasure:
    """Build a lag measure, which is null for the first row. ``value`` must be non-null."""
    return WindowMeasure(
        within_slice=lag(value).over,
        slice_summary=lambda _: as_column(value),
        inherited=lambda summary, window: lag(summary).over(window),
    )


def lead_value(value: Column | str) -> WindowMeasure:
    """Build a lead measure, which is null for the last row. ``value`` must be non-null."""
    return WindowMeasure(
        within_slice=lead(value).over,
        slice_summary=lambda window: first(value).over(_cumulative_frame(window)),
        inherited=lambda summary, window: lead(summary).over(window),
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Build a measure that sums a non-null value up to and including the current row."""

    def cumulative_sum(window: WindowSpec) -> Column:
        return F.sum(value).over(_cumulative_frame(window))

    return WindowMeasure(
        within_slice=cumulative_sum,
        slice_summary=cumulative_sum,
        inherited=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local_sum, preceding_sum: local_sum
        + coalesce(preceding_sum, lit(0)),
    )


def last_non_null(value: Column | str) -> WindowMeasure:
    """Build a forward-fill measure: the last non-null value up to and including the current row."""

    def forward_fill(window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(_cumulative_frame(window))

    return WindowMeasure(
        within_slice=forward_fill,
        slice_summary=forward_fill,
        inherited=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def per_slice(aggregate: Callable[[WindowSpec], Column]) -> WindowMeasure:
    """Build a per-slice aggregate. ``aggregate`` may use its window to access neighbouring rows."""

    def aggregate_slice(window: WindowSpec) -> Column:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return aggregate(window).over(full_window)

    return WindowMeasure(
        aggregate_slice,
        slice_summary=lambda _: lit(None),
        inherited=lambda *_: lit(None),
    )


def slice_exceeds(value: Column | str, limit: int) -> WindowMeasure:
    """Build a flag that is true if the slice's sum of ``value`` exceeds ``limit``, otherwise null.

    The flag comes from the join, so Spark skips branches that filter on it if no slice is flagged.
    """
    return WindowMeasure(
        within_slice=lambda _: lit(None),
        slice_summary=running_sum(value).slice_summary,
        inherited=lambda summary, _: when(summary > limit, True),
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    *,
    ends_only: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and ordered by ``order_by``.

    ``slice_by`` must be non-null and non-decreasing in that order. A task holds one slice of a key
    at a time, so deduplicate or pre-aggregate repeated rows to bound the slice size. Rows with a
    null key are dropped.

    ``ends_only`` keeps only the last row of each slice, which avoids the join and a second sort.
    """
    # Break ties on the remaining columns. Both uses of the window then see the same order and,
    # because they read the same columns, share one shuffle.
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by, *tie_breakers)
    summary_window = Window.partitionBy(*keys).orderBy("_slice")

    for key in keys:
        df = df.filter(col(key).isNotNull())
    sliced = (
        df.withColumn("_slice", slice_by)
        .repartition(*keys, "_slice")
        .select(
            "*",
            lead("_slice").over(slice_window).isNull().alias("_ends_slice"),
            *[
                m.within_slice(slice_window).alias(f"_own_{name}")
                for name, m in measures.items()
            ],
            *[
                m.slice_summary(slice_window).alias(f"_summary_{name}")
                for name, m in measures.items()
            ],
        )
    )
    inherited = {
        f"_inherited_{name}": measure.inherited(col(f"_summary_{name}"), summary_window)
        for name, measure in measures.items()
    }
    slice_ends = sliced.filter("_ends_slice")
    if ends_only:
        with_inherited = slice_ends.withColumns(inherited)
    else:
        inherited_by_slice = slice_ends.select(
            *keys, "_slice", *[value.alias(name) for name, value in inherited.items()]
        ).filter(reduce(or_, [col(name).isNotNull() for name in inherited]))
        with_inherited = sliced.join(inherited_by_slice, [*keys, "_slice"], "left")
    return with_inherited.select(
        *df.columns,
        *[
            measure.combine(col(f"_own_{name}"), col(f"_inherited_{name}")).alias(name)
            for name, measure in measures.items()
        ],
    )


def asof_join(
    df: DataFrame,
    candidates: DataFrame,
    key: str,
    time_col: str,
    slice_length: int,
    *,
    forward: bool = False,
    same_time: bool = True,
    within: int | None = None,
) -> DataFrame:
    """Add a ``match`` struct holding the nearest candidate in time with the same key, or null.

    Matches the latest candidate before the row, or with ``forward`` the earliest one after it, at
    most ``within`` away. ``same_time`` allows exact timestamp matches. Ties on time resolve to the
    greatest candidate struct. Both sides are unioned and sorted into one sequence, so the work is
    linear in the number of rows and candidates per key.
    """
    fields = [name for name in candidates.columns if name != key]
    candidate_structs = candidates.select(
        key, time_col, struct(*fields).alias("_candidate")
    )
    is_left_row = col("_candidate").isNull()
    merged = (
        df.unionByName(candidate_structs, allowMissingColumns=True)
        .filter(col(key).isNotNull())
        .withColumn("_at", -col(time_col) if forward else col(time_col))
        .withColumn("_last", is_left_row if same_time else ~is_left_row)
    )
    order_by = ["_at", "_last", "_candidate"]
    current_slice = period_index("_at", slice_length)
    nearest = last_non_null("_candidate")
    if within is not None and within <= slice_length:
        # A candidate can match at most one slice ahead, so copying it there avoids the second pass.
        last_slice = when(is_left_row, current_slice).otherwise(
            period_index(col("_at") + within, slice_length)
        )
        slice_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
        sliced = merged.withColumn(
            "_slice", explode(sequence(current_slice, last_slice))
        )
        matched = sliced.withColumn("match", nearest.within_slice(slice_window))
    else:
        matched = with_window_measures(
            merged, [key], order_by, current_slice, match=nearest
        )

    match = col("match")
    if within is not None:
        match = when(F.abs(match[time_col] - col(time_col)) <= within, match)
    return matched.filter(is_left_row).select(*df.columns, match.alias("match"))


def interval_sum(
    df: DataFrame, intervals: DataFrame, key: str, time_col: str, slice_length: int
) -> DataFrame:
    """Add ``total``, the sum of ``value`` over the key's intervals that contain the row's time.

    An interval covers the integers ``first`` to ``last`` inclusive. Its value is added to a running
    sum at its start and subtracted after its end, which avoids a range join.
    """
    boundary_deltas = stack(lit(2), "first", "value", col("last") + 1, -col("value"))
    deltas = (
        intervals.select(key, boundary_deltas.alias(time_col, "_change"))
        .groupBy(key, time_col)
        .agg(F.sum("_change").alias("_change"))
    )
    merged = df.unionByName(deltas, allowMissingColumns=True)
    cumulative = with_window_measures(
        merged.withColumn("_is_row", col("_change").isNull()),
        [key],
        [time_col, "_is_row"],
        period_index(time_col, slice_length),
        total=running_sum(coalesce("_change", lit(0))),
    )
    return cumulative.filter("_is_row").select(*df.columns, "total")
