"""Merge-on-read Parquet tables with exactly-once micro-batch writes.

Parquet files are immutable, and rewriting a large table every few seconds is too expensive.
Instead, each batch writes its rows to a separate directory, and readers merge the directories by
key. A directory is committed once it is fully written and listed in the table's manifest. A failed
batch therefore leaves the table unchanged, and replaying a committed batch writes nothing.

Consecutive directories are compacted as they accumulate, which limits reads to a few dozen
directories. Nothing is ever deleted; ``superseded_folders`` lists what a retention job may remove.
A table supports one writer at a time, and its batch IDs are tied to that writer's checkpoint.
"""

import math
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    greatest,
    lit,
    max_by,
)
from pyspark.sql.types import StructType

from shoptrail.sinks.folders import (
    finished_subfolders,
    make_folder,
    read_metadata_file,
    write_metadata_file,
)
from shoptrail.sources.tables import conform_to_schema
from shoptrail.workspace import cached

# Batch ID reserved for a table's seed data.
SEED_BATCH = -1
FOLDERS_PER_MERGE = 16

_BATCH_ID_COLUMN = "batch_id"
_MANIFEST = "_manifest"
# Lookups push down key filters only for tables with more than _SHORT_HISTORY batches, and only
# on columns with an estimated _MAX_FILTER_VALUES distinct lookup values or fewer.
_SHORT_HISTORY = 2
_MAX_FILTER_VALUES = 256
_SET_ROWS_PER_FILE = 1_000_000


def newest(column: str) -> Column:
    """Return the value from the latest batch. Used as the merge rule for upserts."""
    return max_by(column, _BATCH_ID_COLUMN)


class _Folder(NamedTuple):
    """A data directory covering batch IDs ``first`` to ``last``, inclusive."""

    first: int
    last: int
    attempt: str

    @classmethod
    def named(cls, name: str) -> "_Folder":
        _, first, last, attempt = name.split("_")
        return cls(int(first), int(last), attempt)

    @property
    def name(self) -> str:
        return f"batches_{self.first}_{self.last}_{self.attempt}"

    @property
    def batches(self) -> int:
        return self.last - self.first + 1


class AppendTable:
    """An append-only table written in micro-batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        # The writer caches the active directory list; readers reload the manifest each time.
        self._written: list[_Folder] | None = None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, or its snapshot prior to ``before``, the ID of the in-progress batch."""
        return self._content(self._current(before)).drop(_BATCH_ID_COLUMN)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` matching ``keys_df``, which has a subset of the key columns."""
        folders = self._current(before)
        return self._merged(self._matching(folders, keys_df), folders).drop(
            _BATCH_ID_COLUMN
        )

    def touched_by(self, batch_id: int, *key: str) -> DataFrame:
        """Return the table rows that match the latest batch on the ``key`` columns."""
        batch_folders = self._of_batch(batch_id)
        prior_folders = self._current(before=batch_id)
        df = self._scan(batch_folders)
        df = df.unionByName(self._matching(prior_folders, df.select(*key)))
        return self._merged(df, prior_folders + batch_folders).drop(_BATCH_ID_COLUMN)

    def rows_of(self, batch_id: int) -> DataFrame:
        """Return the rows written by the latest batch's first successful attempt."""
        return self._scan(self._of_batch(batch_id)).drop(_BATCH_ID_COLUMN)

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one."""
        return max((folder.last for folder in self._folders()), default=SEED_BATCH) + 1

    def seed(self, df: DataFrame) -> None:
        """Write seed data to a new table. Does nothing if a batch is already committed."""
        if not self._folders():
            self.write(df, SEED_BATCH)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless an earlier attempt already committed it."""
        self._written = self._current()
        last_batch_id = self.next_batch_id() - 1
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self._path} is past batch {batch_id}; was its checkpoint lost?"
            )
        if self._written and batch_id == last_batch_id:
            # A replayed batch must still be evaluated for the streaming state to advance.
            df.write.format("noop").mode("append").save()
            return
        self._merge_small_folders()
        batch_df = conform_to_schema(df, self._schema).withColumn(
            _BATCH_ID_COLUMN, _bigint_literal(batch_id)
        )
        self._save(batch_df, batch_id, batch_id)

    def compact(self) -> None:
        """Compact the table into a single directory. Only call this between batches."""
        if len(folders := self._current()) > 1:
            self._merge(folders)

    def superseded_folders(self) -> list[str]:
        """Return the paths of directories superseded by compaction."""
        next_id = self.next_batch_id()
        superseded = {
            folder for folder in self._listed() if folder.last < next_id
        } - set(self._current())
        return [f"{self._path}/{folder.name}" for folder in sorted(superseded)]

    def _folders(self) -> list[_Folder]:
        """Return the manifest's directories, or a full listing if it is missing or incomplete."""
        if self._written is not None:
            return self._written
        manifest = read_metadata_file(self._spark, f"{self._path}/{_MANIFEST}")
        return (
            self._listed()
            if manifest is None
            else list(map(_Folder.named, manifest.split()))
        )

    def _listed(self) -> list[_Folder]:
        return [
            _Folder.named(name) for name in finished_subfolders(self._spark, self._path)
        ]

    def _current(self, before: int | None = None) -> list[_Folder]:
        """Return the fewest directories that cover each batch exactly once, oldest first."""
        selected: list[_Folder] = []
        for folder in sorted(
            self._folders(), key=lambda f: (f.first, -f.last, f.attempt)
        ):
            in_snapshot = before is None or folder.last < before
            if in_snapshot and (not selected or folder.first > selected[-1].last):
                selected.append(folder)
        return selected

    def _of_batch(self, batch_id: int) -> list[_Folder]:
        return [folder for folder in self._current() if folder.first == batch_id]

    def _matching(self, folders: list[_Folder], keys_df: DataFrame) -> DataFrame:
        """Scan ``folders`` and semi-join the result with ``keys_df``.

        A batch usually has few distinct values in some key column, such as the last few days.
        Pushing them down as an IN filter lets the scan skip unrelated files.
        """
        df = self._scan(folders)
        if sum(folder.batches for folder in folders) > _SHORT_HISTORY:
            counts = keys_df.agg(*map(approx_count_distinct, keys_df.columns)).first()
            if filter_columns := [
                name
                for name, n in zip(keys_df.columns, counts)
                if n <= _MAX_FILTER_VALUES
            ]:
                for name, values in zip(
                    filter_columns,
                    keys_df.agg(*map(collect_set, filter_columns)).first(),
                ):
                    df = df.filter(col(name).isin(values))
        return df.join(keys_df, keys_df.columns, "left_semi")

    def _scan(self, folders: list[_Folder]) -> DataFrame:
        schema = f"{self._schema}, {_BATCH_ID_COLUMN} bigint"
        if not folders:
            null_struct = lit(None).cast(StructType.fromDDL(schema)).alias("row")
            return self._spark.range(1).select(null_struct).select("row.*").limit(0)
        paths = [f"{self._path}/{folder.name}" for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths)

    def _content(self, folders: list[_Folder]) -> DataFrame:
        return self._merged(self._scan(folders), folders)

    def _merged(self, df: DataFrame, folders: list[_Folder]) -> DataFrame:
        """Apply merge-on-read logic to rows scanned from ``folders``. A no-op unless overridden."""
        return df

    def _merge_small_folders(self) -> None:
        """Run size-tiered compaction on the newest directories to limit write amplification."""
        while (
            len(candidates := self._current()[-FOLDERS_PER_MERGE:]) == FOLDERS_PER_MERGE
        ):
            if candidates[0].batches >= FOLDERS_PER_MERGE * candidates[-1].batches:
                return
            self._merge(candidates)

    def _merge(self, folders: list[_Folder]) -> None:
        df = self._content(folders)
        # Sorting enables Parquet page skipping on the leading columns, usually a date and an ID.
        self._save(
            df.sortWithinPartitions(*df.columns[:2]), folders[0].first, folders[-1].last
        )

    def _save(self, df: DataFrame, first: int, last: int) -> None:
        folder = _Folder(first, last, uuid.uuid4().hex)
        active_folders = [*self._current(before=first), folder]
        # Invalidate the cache: after a failure, only the manifest shows whether the write committed.
        self._written = None
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self._path}/{folder.name}")
        write_metadata_file(
            self._spark,
            f"{self._path}/{_MANIFEST}",
            " ".join(f.name for f in active_folders),
        )
        self._written = active_folders


class KeyedTable(AppendTable):
    """A table with one row per key. Each batch must contain at most one row per key.

    ``rules`` maps each value column to the aggregate function that merges its versions, such as
    ``F.sum``, ``F.min`` or ``newest``. The remaining columns form the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        **rules: Callable[[str], Column],
    ) -> None:
        super().__init__(spark, path, schema)
        self._rules = rules
        self._key = [
            name for name in StructType.fromDDL(schema).names if name not in rules
        ]

    def _merged(self, df: DataFrame, folders: list[_Folder]) -> DataFrame:
        return self._fold(df) if len(folders) > 1 else df

    def _fold(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self._rules.items()
        ]
        return df.groupBy(*self._key).agg(
            *agg_exprs, F.max(_BATCH_ID_COLUMN).alias(_BATCH_ID_COLUMN)
        )


class RetractableCountTable(KeyedTable):
    """A table of counts that supports retractions. Rows whose counts all reach zero are dropped."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, *counters: str
    ) -> None:
        super().__init__(spark, path, schema, **dict.fromkeys(counters, F.sum))
        self._counters = counters

    def exchange(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Retract ``old_df`` and add ``new_df`` by writing the net change per key."""
        retractions = old_df.withColumns({name: -col(name) for name in self._counters})
        deltas = new_df.unionByName(retractions).withColumn(
            _BATCH_ID_COLUMN, _bigint_literal(batch_id)
        )
        self.write(self._fold(deltas), batch_id)

    def _fold(self, df: DataFrame) -> DataFrame:
        has_nonzero_count = greatest(
            lit(False), *[col(name) != 0 for name in self._counters]
        )
        return super()._fold(df).filter(has_nonzero_count)


class SetTable:
    """A plain Parquet directory deduplicated on its first column.

    Inserts are idempotent, so no batch IDs are needed, and files may also be added manually.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        make_folder(spark, path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of this call."""
        return self._spark.read.schema(self._schema).parquet(self._path)

    def add(self, df: DataFrame) -> None:
        """Insert rows whose key (the first column) is new. Existing rows are not updated."""
        existing_df = self.read()
        key = existing_df.columns[0]
        unmatched_df = conform_to_schema(df, self._schema).join(
            existing_df, key, "left_anti"
        )
        # Count first to limit small files: skip empty writes and use one file for a typical batch.
        with cached(unmatched_df.dropDuplicates([key])) as new_df:
            if num_files := math.ceil(new_df.count() / _SET_ROWS_PER_FILE):
                new_df.coalesce(num_files).write.parquet(self._path, mode="append")


def _bigint_literal(number: int) -> Column:
    return lit(number).cast("bigint")
