"""Buffer out-of-order rows and emit them in bounded steps, ordered by arrival time."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, row_number

from shoptrail.functions.times import MINUTE_MS, period_index
from shoptrail.sinks.tables import AppendTable

STEP_ROWS = 200_000_000


class Backlog:
    """A persistent buffer of input batches, split by ``arrival_ms`` into numbered steps.

    A step covers a range of whole minutes and holds at most ``step_rows`` rows, excluding its first
    minute. Step boundaries are persisted before they are yielded, so they survive a restart.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, step_rows: int
    ) -> None:
        self._step_rows = step_rows
        schema = f"delivery bigint, arrival_ms bigint, {schema}"
        self._rows = AppendTable(spark, f"{path}/rows", schema)
        bounds_schema = (
            "first_delivery bigint, last_delivery bigint, from_ms bigint, to_ms bigint"
        )
        self._steps = AppendTable(
            spark, f"{path}/steps", f"step bigint, {bounds_schema}"
        )

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch to the buffer. Idempotent: an already written batch is skipped."""
        sorted_df = batch.withColumn("delivery", lit(batch_id)).sortWithinPartitions(
            "arrival_ms"
        )
        self._rows.write(sorted_df, batch_id)

    def steps(self, first: int) -> Iterator[tuple[int, DataFrame]]:
        """Yield each step's ID and rows, starting at ``first``, until all batches are covered."""
        while True:
            for step in sorted(
                self._steps.read().filter(col("step") >= first).collect()
            ):
                in_batch_range = col("delivery").between(
                    step.first_delivery, step.last_delivery
                )
                in_time_range = col("arrival_ms").between(step.from_ms, step.to_ms)
                yield step.step, self._rows.read().filter(
                    in_batch_range & in_time_range
                )
                first = step.step + 1
            if self._steps.next_batch_id() == self._rows.next_batch_id():
                return
            self._plan(first)

    def _plan(self, first_step_id: int) -> None:
        """Split unplanned batches into steps. The global windows see at most one row per minute."""
        first_batch_id = self._steps.next_batch_id()
        last_batch_id = self._rows.next_batch_id() - 1
        minute_counts = (
            self._rows.read()
            .filter(col("delivery") >= first_batch_id)
            .groupBy(period_index("arrival_ms", MINUTE_MS).alias("minute"))
            .count()
        )
        span_id = floor(
            (F.sum("count").over(Window.orderBy("minute")) - 1) / self._step_rows
        )
        spans = minute_counts.withColumn("span", span_id).groupBy("span")
        steps = spans.agg(
            (F.min("minute") * MINUTE_MS).alias("from_ms"),
            ((F.max("minute") + 1) * MINUTE_MS - 1).alias("to_ms"),
            lit(first_batch_id).alias("first_delivery"),
            lit(last_batch_id).alias("last_delivery"),
        )
        step_id = row_number().over(Window.orderBy("span")) + (first_step_id - 1)
        self._steps.write(steps.withColumn("step", step_id), last_batch_id)
