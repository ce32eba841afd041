"""Helpers for applying Python functions to Arrow batches, sliced to limit worker memory usage."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def split_batch(batch: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a batch, each a single row or at most ``slice_bytes`` in size."""
    if len(batch) > 1 and batch.nbytes > slice_bytes:
        yield from split_batch(batch[: len(batch) // 2], slice_bytes)
        yield from split_batch(batch[len(batch) // 2 :], slice_bytes)
    elif len(batch):
        yield batch


def with_batch_udf_columns(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    *input_cols: Column,
    slice_bytes: int = 2 << 20,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``func`` with one Arrow array per input column.

    Existing columns with the same names are replaced. Only the input columns leave the JVM.
    """
    result_type = StructType.fromDDL(schema)

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in split_batch(batch, slice_bytes):
                yield func(*batch_slice.flatten())
        # Spark reuses Python workers, so release this task's memory before the worker goes idle.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so a downstream filter on its output does not evaluate it twice.
    udf_expr = process_batches.asNondeterministic()(struct(*input_cols))
    temp_col = f"results_{uuid.uuid4().hex}"
    output_cols = {name: col(temp_col)[name] for name in result_type.names}
    return df.withColumn(temp_col, udf_expr).withColumns(output_cols).drop(temp_col)


def with_row_udf_columns(
    df: DataFrame, func: Callable[..., tuple], schema: str, *input_cols: Column
) -> DataFrame:
    """Like ``with_batch_udf_columns``, but ``func`` maps a single row's values to a tuple."""
    result_type = pa.struct(arrow_schema(schema))

    def map_rows(*columns: pa.Array) -> pa.StructArray:
        values = [column.to_pylist() for column in columns]
        return pa.array(list(map(func, *values)), result_type)

    return with_batch_udf_columns(df, map_rows, schema, *input_cols)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each group to produce the output columns. Group size must be bounded."""
    output_schema = arrow_schema(schema)
    return groups.applyInArrow(
        lambda group: pa.table(func(group), schema=output_schema), schema
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def build_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting the values into consecutive lists of these sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
