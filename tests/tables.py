"""Helpers for building small input tables in tests."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.clicks import parse_clicks
from shoptrail.sources.schemas import SCHEMAS

# Base timestamp for test data. This date is a daylight saving time transition in New York.
START = datetime(2024, 3, 10, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}


def timestamp_at(offset_s: int) -> str:
    """Return the formatted timestamp ``offset_s`` seconds after ``START``."""
    return (START + timedelta(seconds=offset_s)).strftime("%Y-%m-%d %H:%M:%S")


def make_action(
    offset_s: int = 0, page: int | None = 1, session: str | None = "s", **fields
) -> dict:
    """Build a page view row, adding or overriding columns with ``fields``."""
    timestamp = timestamp_at(offset_s)
    return {
        "date": timestamp[:10],
        "action_time": timestamp,
        "page_id": page,
        "session_id": session,
    } | fields


def line(ms: int = 0, user: str = "u", ad: str = "1", area: str = "North") -> str:
    """Build a click log line with an event time ``ms`` milliseconds after ``START``."""
    return f"{START_MS + ms} {area} Aby {user} {ad}"


def log(lines, first_offset: int = 0, arrival: int = 0) -> list[dict]:
    """Build single-shard log rows from ``lines``, all arriving ``arrival`` ms after ``START``."""
    return [
        {
            "log_shard": 0,
            "log_offset": offset,
            "arrival_ms": START_MS + arrival,
            "value": value,
        }
        for offset, value in enumerate(lines, first_offset)
    ]


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build the named Arrow table from dicts (missing fields become null) or complete tuples."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_actions_df(spark: SparkSession, rows) -> DataFrame:
    """Create a ``user_visit_action`` DataFrame from ``rows``."""
    return make_df(spark, "user_visit_action", rows)


def make_clicks_df(spark: SparkSession, lines) -> DataFrame:
    """Parse click log lines into a DataFrame."""
    return parse_clicks(make_df(spark, "ad_click_log", log(lines)))


def write_tables(source_dir: Path, **tables) -> str:
    """Write all input tables to ``source_dir`` as Parquet. Omitted tables are written empty."""
    source_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            source_dir / f"{table_name}.parquet",
        )
    return str(source_dir)


def append_table_file(source_dir: Path, table_name: str, rows) -> None:
    """Append a Parquet part file to a table directory, simulating an upstream writer."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
    temp_file = table_dir / "_unfinished"
    pq.write_table(make_arrow_table(table_name, rows), temp_file)
    temp_file.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
