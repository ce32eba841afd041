"""Helpers for comparing Spark results with their reference SQL definitions."""

import datetime
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.cli import COMMANDS
from shoptrail.definitions import load_sql_definitions
from shoptrail.sources.schemas import SCHEMAS

DEFINITIONS = load_sql_definitions()
FUNCTIONS = {
    command.__name__: command for group in COMMANDS.values() for command in group
}


def run_sql(source: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'")
        return pa.table(conn.sql(query))


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, source: str
) -> None:
    """Assert that the result has the same schema and rows as its SQL definition produces."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    if "task_id" in actual.column_names:
        actual = actual.drop_columns("task_id")
    expected = run_sql(source, DEFINITIONS[name])
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_rows(actual), _rows(expected))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            math.isclose(a, b, rel_tol=tolerance) if _are_floats(a, b) else a == b
            for a, b in zip(actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def _are_floats(*values) -> bool:
    return all(isinstance(value, float) for value in values)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not _are_floats(value)]
    return non_floats, [value for value in row if _are_floats(value)]


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalise_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> list[tuple]:
    def to_naive_utc(value):
        if isinstance(value, datetime.datetime) and value.tzinfo:
            return value.astimezone(datetime.UTC).replace(tzinfo=None)
        return value

    return list(
        zip(*[map(to_naive_utc, column.to_pylist()) for column in table.columns])
    )
