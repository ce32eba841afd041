"""Helpers for materialising intermediate results to shared storage to survive executor loss."""

import json
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

Store = Callable[[DataFrame], DataFrame]

# At a few hundred bytes per row, this fits comfortably in a task's memory.
ROWS_PER_TASK = 500_000
_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    Only a single-machine session may do without both; it is given a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def named_folder(spark: SparkSession, name: str) -> str:
    """Return a path that is stable across runs using the same shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/shoptrail/{name}"


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for jobs with no output directory set."""
    return named_folder(spark, f"{name}-{uuid.uuid4().hex}")


def compute_num_partitions(
    spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a partition count that uses every core, with at most ``rows_per_task`` rows each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint a reused DataFrame to compute it once and truncate its lineage."""
    _scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_observed(rows: DataFrame, name: str) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and return it with the metrics from its ``observe(name, ...)``.

    This avoids ``Observation`` because in Spark 4.1, a session that has used one can no longer
    send fitted Spark ML models to its tasks.
    """
    checkpointed_df = materialise(rows)
    metrics = rows._jdf.queryExecution().observedMetrics().apply(name)
    return checkpointed_df, json.loads(metrics.json())


def materialise_sized(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet so that downstream plans have accurate size statistics.

    A checkpoint only keeps the optimiser's estimate. With the actual size, a join broadcasts the
    table if it is under ``spark.sql.autoBroadcastJoinThreshold``, without first shuffling the other
    side, and shuffles both sides otherwise.
    """
    return _written(rows, _scratch_folder(rows.sparkSession))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialise_sized`` whose tables are deleted on exit.

    The tables go in a new, dedicated directory. Results used after the block must not rely on them.
    """
    folder = f"{_scratch_folder(spark)}/steps-{uuid.uuid4().hex}"
    try:
        yield lambda rows: _written(rows, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scratch_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, creating it under the shared one if unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return spark.sparkContext.getCheckpointDir()
