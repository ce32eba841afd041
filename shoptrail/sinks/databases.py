"""Sinks for named result tables, backed by a directory, the Spark catalog or JDBC."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.workspace import named_folder


class FolderDatabase:
    """A directory of named Parquet tables, located in the shared workspace by default."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._spark = spark
        self._path = path or named_folder(spark, "results")

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self._spark.read.parquet(f"{self._path}/{table}").drop("append")

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        # Use a unique partition so concurrent runs cannot delete each other's uncommitted files.
        df.write.parquet(f"{self._path}/{table}/append={uuid.uuid4()}", mode="append")


class CatalogDatabase:
    """A database of Parquet tables in the catalog.

    If it does not exist, it is created at ``location``, or in the warehouse directory by default.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self._spark = spark
        self._name = "`" + name.replace("`", "``") + "`"
        location_clause = (
            "LOCATION '" + location.replace("'", r"\'") + "'" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._name} {location_clause}")

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self._spark.table(f"{self._name}.{table}")

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        qualified_name = f"{self._name}.{table}"
        if not self._spark.catalog.tableExists(qualified_name):
            self._spark.catalog.createTable(
                qualified_name, self._folder(table), "parquet", df.schema
            )
        df.write.saveAsTable(qualified_name, format="parquet", mode="append")

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's data and schema."""
        qualified_name = f"{self._name}.{table}"
        df.write.saveAsTable(
            qualified_name, format="parquet", mode="overwrite", path=self._folder(table)
        )

    def _folder(self, table: str) -> str:
        """Return an explicit location for the table.

        Without one, a non-persistent catalog would refuse to recreate the table over its old files.
        """
        return f"{unquote(self._spark.catalog.getDatabase(self._name).locationUri)}/{table}"


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC sink. Executors insert in batches over at most ``connections`` connections.

    ``options`` are passed to Spark's JDBC writer, e.g. ``user`` and ``password``. ``layouts`` holds
    a source-to-target column mapping per table, and only the mapped columns are written. Tables
    without a mapping receive all columns unchanged.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    layouts: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    connections: int = 4

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if column_map := self.layouts.get(table):
            df = df.select(
                [col(source).alias(target) for source, target in column_map.items()]
            )
        properties = {"numPartitions": str(self.connections), **self.options}
        df.write.jdbc(self.url, table, mode="append", properties=properties)


Database = FolderDatabase | CatalogDatabase | JdbcDatabase
