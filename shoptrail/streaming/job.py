"""Base classes for streaming jobs: output paths, checkpoints, triggers and catch-up runs.

A job's checkpoint and tables share one folder and must be kept together. When restarted on that
folder, the job resumes from its checkpoint. Spark replays at most the last batch, and table writes
are idempotent per batch ID.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.sinks.tables import AppendTable
from shoptrail.sources.clicks import parse_clicks, get_rejected_lines
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.workspace import cached, new_folder

Trigger = Mapping[str, object]
# Sends a batch's changed rows and batch ID to an external sink. Rows hold absolute values, not
# deltas, and a replayed batch sends the same rows, so a plain upsert keeps the sink in sync.
Publisher = Callable[[DataFrame, int], None]

EVERY_FIVE_SECONDS: Trigger = MappingProxyType({"processingTime": "5 seconds"})
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})


def make_console_publisher(max_rows: int | None = None) -> Publisher:
    """Return a publisher that prints rows as JSON lines, up to ``max_rows`` per batch if set."""

    def print_rows(changes: DataFrame, batch_id: int) -> None:
        lines = changes.select(to_json(struct(lit(batch_id).alias("batch_id"), "*")))
        for (line,) in (
            lines if max_rows is None else lines.limit(max_rows)
        ).toLocalIterator():
            print(line)

    return print_rows


class StreamJob(ABC):
    """Base job that transforms a stream with ``changes`` and writes each batch with ``store``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_folder(spark, type(self).__name__)

    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. By default, it is passed to ``store`` unchanged."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``changes`` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(
        self, *streams: DataFrame, trigger: Trigger = EVERY_FIVE_SECONDS
    ) -> list[StreamingQuery]:
        """Start or resume the job, and return its running queries."""
        writer = self._writer(self._streamed(*streams), "checkpoint", trigger)
        return [writer.outputMode(self.output_mode).foreachBatch(self._apply).start()]

    def run(self, *streams: DataFrame, trigger: Trigger = AVAILABLE_NOW) -> DataFrame:
        """Run until all queries terminate, and return the result. If one fails, stop them all."""
        queries = self.start(*streams, trigger=trigger)
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def path(self, name: str) -> str:
        """Return the path of a table or checkpoint in the job's folder."""
        return f"{self.folder}/{name}"

    def _streamed(self, *streams: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``_apply``."""
        return self.changes(*streams)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store(batch, batch_id)

    def _writer(
        self, stream: DataFrame, checkpoint: str, trigger: Trigger
    ) -> DataStreamWriter:
        """Build a writer named after its checkpoint path, so Spark rejects a duplicate query."""
        path = self.path(checkpoint)
        writer = stream.writeStream.queryName(path).option("checkpointLocation", path)
        return writer.trigger(**trigger)


class ClickJob(StreamJob):
    """A job whose first input stream is the ad click log.

    ``changes`` receives the parsed clicks. Malformed lines never fail the job: they are appended
    to the ``quarantine`` table with a rejection reason.
    """

    @abstractmethod
    def quarantine(self) -> DataFrame:
        """Return the quarantined malformed lines."""


class OnePassClickJob(ClickJob):
    """A click job with a single stream and no Spark state, which reads each line only once.

    Each raw batch is cached and used for both the parsed clicks and the rejected lines.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['ad_click_log']}, reject_reason string"
        self._rejects = AppendTable(spark, self.path("quarantine"), schema)

    def quarantine(self) -> DataFrame:
        return self._rejects.read()

    def _streamed(self, click_log: DataFrame) -> DataFrame:
        return click_log

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as click_log:
            self._rejects.write(get_rejected_lines(click_log), batch_id)
            self.store(self.changes(parse_clicks(click_log)), batch_id)


class TwoPassClickJob(ClickJob):
    """A click job whose ``changes`` transformation is stateful or combines multiple streams.

    Its batches no longer contain the raw lines, so a second query reads the log for rejected lines.
    """

    def start(
        self, *streams: DataFrame, trigger: Trigger = EVERY_FIVE_SECONDS
    ) -> list[StreamingQuery]:
        click_log, *other_streams = streams
        queries = super().start(
            parse_clicks(click_log), *other_streams, trigger=trigger
        )
        writer = self._writer(
            get_rejected_lines(click_log), "quarantine_checkpoint", trigger
        )
        return [*queries, writer.format("parquet").start(self.path("quarantine"))]

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.path("quarantine"))
