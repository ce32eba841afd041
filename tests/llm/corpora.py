"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, added to test inputs to expose name collisions.
RESERVED_COLUMN_NAMES = (
    "key row node size data spans piece document group name score ids matches host rule verdict"
    " offset sequence_id vector copies title problem url_length page"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text from a vocabulary large enough that different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5_000)}" for _ in range(num_words))


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r "),
    (903, "one"),
    (904, "naïve 世界 😀\u00a0\u0085\u2028\x00\x1c end"),
    (905, generate_text(905, 30_000)),
    (906, generate_text(906, 70)),
    (906, generate_text(906, 70)),
    (907, generate_text(907, 70)),
    (907, generate_text(908, 70)),
    (None, generate_text(907, 70)),
    (None, generate_text(909, 70)),
    (None, None),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name that an operator might use internally."""
    return df.withColumns({name: lit("extra") for name in RESERVED_COLUMN_NAMES})


def table(spark: SparkSession, rows, **columns: pa.DataType) -> DataFrame:
    """Create a DataFrame from tuples with the given columns, followed by the reserved columns."""
    records = [dict(zip(columns, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, pa.schema(columns))
    return with_clashing_columns(spark.createDataFrame(arrow_table).coalesce(3))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def read_sample_rows(source: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample corpus table as tuples."""
    rows = pq.read_table(
        f"{source}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def ids_last(doc_id: int | None) -> tuple:
    """Return a sort key that puts null IDs last."""
    return doc_id is None, doc_id
