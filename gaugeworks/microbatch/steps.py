"""Stateful micro-batch processing with multiple sinks.

Spark may deliver the same micro-batch to ``foreachBatch`` twice, so each becomes a numbered step.
Sinks skip steps they have already committed, and a step's state is committed only after all its
outputs are written. An interruption at any point neither loses nor duplicates rows.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeworks.microbatch.pace import Pace
from gaugeworks.operators.memory import StateStore
from gaugeworks.session import allow_duplicate_json_keys, settings, run_concurrently
from gaugeworks.sources.folders import (
    BatchId,
    Commit,
    CommitLog,
    Folder,
    generate_writer_id,
)
from gaugeworks.sources.tables import UpsertTable, Sink
from gaugeworks.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# State keys are packed into a single struct column, which makes key comparisons null-safe.
_KEY = "_key"
_CACHE_SETTINGS = {
    # Cached rows are read back immediately, so compression would cost more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let Spark coalesce a small micro-batch into fewer tasks, and therefore fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class Step(StateStore):
    """The execution context for one micro-batch, including the state carried between batches.

    Attributes:
        batch: The batch id that identifies this step's writes.
        time_ms: Wall-clock time of the step's first attempt, in epoch milliseconds.
    """

    lasting = True

    def __init__(
        self,
        spark: SparkSession,
        pace: Pace,
        start_commit: Commit,
        previous: Commit | None,
        get_state_table: Callable[[str], UpsertTable],
    ):
        self.batch = BatchId(start_commit.note["writer"], start_commit.number)
        self.time_ms = start_commit.note["time_ms"]
        self.closing = start_commit.note["closing"]
        self.checks_order = not pace.live
        self._spark = spark
        self._previous = previous
        self._values = dict(previous.note["values"]) if previous else {}
        self._remembered: dict[str, DataFrame] = {}
        self._keyed_state = get_state_table
        self._updates: dict[Sink, DataFrame] = {}
        self._cached: list[DataFrame] = []

    def recall(self, name: str) -> DataFrame | None:
        if self._previous is None or name not in self._previous.note["schemas"]:
            return None
        schema = StructType.fromJson(self._previous.note["schemas"][name])
        return self._spark.read.schema(schema).parquet(
            (self._previous.folder / name).path
        )

    def remember(self, name: str, df: DataFrame) -> None:
        if name in self._remembered:
            raise ValueError(f"two operators of one job both remember {name!r}")
        self._remembered[name] = df

    def look_up(
        self, name: str, keys: Sequence[str], df: DataFrame
    ) -> DataFrame | None:
        if self.recall(name) is not None:
            raise ValueError(
                f"this output holds {name!r} as a snapshot, not by key; use a new one"
            )
        state_df = self._keyed_state(name).read_before(self.batch)
        if state_df is None:
            return None
        lookup_keys = df.select(*keys).distinct().select(struct(*keys).alias(_KEY))
        matched_df = state_df.join(lookup_keys, _KEY, "left_semi")
        return self.cache(matched_df.select(f"{_KEY}.*", "*").drop(_KEY))

    def update(self, name: str, keys: Sequence[str], df: DataFrame) -> None:
        table = self._keyed_state(name)
        if table in self._updates:
            raise ValueError(f"two operators of one job both update {name!r}")
        self._updates[table] = df.withColumn(_KEY, struct(*keys)).drop(*keys)

    def value(self, name: str) -> Any:
        return self._values.get(name)

    def note(self, name: str, value: Any) -> None:
        self._values[name] = value

    def cache(self, df: DataFrame) -> DataFrame:
        if not df.is_cached:
            with settings(df.sparkSession, _CACHE_SETTINGS):
                self._cached.append(df.persist())
        return df

    def write(self, outputs: Outputs) -> None:
        """Write ``outputs`` immediately, for writes that must precede the rest of the step."""
        run_concurrently(self._spark, self._writes(outputs))

    def run(
        self, handler: BatchHandler, batch_df: DataFrame, state_dir: Folder
    ) -> dict[str, Any]:
        """Run ``handler``, write its outputs and save state snapshots to ``state_dir``.

        Returns the commit metadata for the next step.
        """
        try:
            writes = self._writes(handler(batch_df, self)) + self._writes(self._updates)
            for name, snapshot in self._remembered.items():
                writes.append(partial(snapshot.write.parquet, (state_dir / name).path))
            run_concurrently(self._spark, writes)
        finally:
            for cached_df in reversed(self._cached):
                cached_df.unpersist()
        schemas = {
            name: snapshot.schema.jsonValue()
            for name, snapshot in self._remembered.items()
        }
        return {"schemas": schemas, "values": self._values}

    def _writes(self, outputs: Outputs) -> list[Callable[[], None]]:
        return [partial(sink.write, df, self.batch) for sink, df in outputs.items()]


Outputs = Mapping[Sink, DataFrame]
BatchHandler = Callable[[DataFrame, Step], Outputs]


def run_micro_batches(
    stream: DataFrame, workspace: Workspace, job: str, pace: Pace, handler: BatchHandler
) -> dict[str, Any]:
    """Call ``handler`` on each micro-batch and write the DataFrames it returns to their sinks.

    A run over a backlog ends with a closing step, in which operators flush any buffered rows.
    Returns the state values recorded with ``Step.note``.
    """
    progress_dir = workspace.progress(job)
    started_log = CommitLog(progress_dir / "started")
    finished_log = CommitLog(progress_dir / "finished")

    @cache
    def get_state_table(name: str) -> UpsertTable:
        return UpsertTable(progress_dir / "state" / name, [_KEY])

    def run_step(batch_df: DataFrame, batch_id: int | None, closing: bool) -> None:
        # A retried step reuses the settings of its first attempt to keep its outputs consistent.
        start_commit = started_log.latest()
        if start_commit is None or start_commit.note["micro_batch"] != batch_id:
            start_commit = started_log.add_note(
                writer=(
                    start_commit.note["writer"]
                    if start_commit
                    else generate_writer_id(job)
                ),
                micro_batch=batch_id,
                closing=closing,
                time_ms=time.time_ns() // 1_000_000,
            )

        def run(state_dir: Folder, previous: Commit | None) -> dict[str, Any]:
            logger.info("%s: step %d", job, start_commit.number)
            step = Step(
                batch_df.sparkSession, pace, start_commit, previous, get_state_table
            )
            return step.run(handler, batch_df, state_dir)

        finished_log.add(run, BatchId(job, start_commit.number))
        started_log.discard_own(keep=[start_commit.number])
        finished_log.discard_own(keep=[start_commit.number])

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in its own session, so the caller's session is unaffected.
        allow_duplicate_json_keys(batch_df.sparkSession)
        run_step(batch_df, batch_id, closing=pace.in_one_batch)

    def run_closing_step() -> None:
        run_step(
            workspace.spark.createDataFrame([], stream.schema).limit(0),
            None,
            closing=True,
        )

    # Spark replays its own interrupted micro-batches, but a closing step must be retried here.
    last_started = started_log.latest()
    if last_started and last_started.note["micro_batch"] is None:
        run_closing_step()

    writer = stream.writeStream.foreachBatch(process_micro_batch)
    await_termination(pace.start(writer, (progress_dir / "stream").path))

    last_started = started_log.latest()
    last_finished = finished_log.latest()
    caught_up = (
        last_started and last_finished and last_started.number == last_finished.number
    )
    if last_started is None or (
        caught_up and not pace.live and not last_started.note["closing"]
    ):
        run_closing_step()
        last_finished = finished_log.latest()
    return last_finished.note["values"] if last_finished else {}


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
