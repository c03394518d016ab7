"""Trigger and rate limit settings for streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

DEFAULT_BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings. By default, a run processes all available files and stops.

    Attributes:
        live: Whether more input is expected. If so, windows still open when the run stops carry
            over to the next run, and rows are processed in arrival order.
        disorder_ms: How long a live stream waits for late events before closing a window, in
            event time.
        every_seconds: Trigger interval for a long-running job. Requires ``live``.
        files_per_batch: Maximum number of files per micro-batch, read oldest first.
        bytes_per_batch: Approximate bytes per micro-batch. Ignored if ``files_per_batch`` is set.
    """

    live: bool = False
    disorder_ms: int = 5_000
    every_seconds: float | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def __post_init__(self):
        if self.every_seconds is not None and not self.live:
            raise ValueError("a job that keeps running has live input")
        if self.disorder_ms < 0:
            raise ValueError("disorder_ms must not be negative")

    @property
    def in_one_batch(self) -> bool:
        return not (self.live or self.files_per_batch or self.bytes_per_batch)

    def in_any_order(self) -> Pace:
        """Return a copy with a bounded batch size, for jobs that don't depend on file order."""
        return replace(
            self, bytes_per_batch=self.bytes_per_batch or DEFAULT_BATCH_BYTES
        )

    def until_caught_up(self) -> Pace:
        """Return a copy that stops once all available input has been processed."""
        return replace(self, every_seconds=None)

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark skips new files that are more than a week older than the newest file.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.bytes_per_batch:
            return reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.every_seconds * 1000)} milliseconds"
            )
        return writer.option("checkpointLocation", checkpoint).start()


BACKLOG = Pace()
