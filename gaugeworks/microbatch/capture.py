"""Incremental data capture by polling a table with a cursor."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

from gaugeworks.microbatch.pace import Pace
from gaugeworks.operators.screening import passes, required
from gaugeworks.session import checkpoint_reliably
from gaugeworks.sources.folders import BatchId, CommitLog, generate_writer_id
from gaugeworks.sources.tables import Sink
from gaugeworks.sources.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PollResult:
    """The result of one poll. Timestamps in ``cursor`` are epoch microseconds."""

    number: int
    row_count: int
    cursor: list | None


class IncrementalCapture:
    """Polls a table and writes the rows after a stored cursor (high-water mark) to a sink.

    ``cursor_columns`` are compared lexicographically. An incrementing id captures inserts only. A
    timestamp also captures updates, but misses rows that tie with the cursor; combining timestamp
    and id avoids this. ``transform`` converts the captured rows, including their ``poll`` number,
    to the sink's format. With ``settle_ms``, a cursor whose first column is a timestamp lags the
    wall clock by that much, giving slow transactions time to commit.

    Each poll records its upper bound, writes the rows, and then commits the cursor. An interrupted
    poll is retried with the same bound on the next call.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        cursor_columns: Sequence[str],
        sink: Sink,
        transform: Callable[[DataFrame], DataFrame],
        settle_ms: int | None = None,
    ):
        self._name = name
        self._columns = list(cursor_columns)
        self._sink = sink
        self._prepare = transform
        self._settle_ms = settle_ms
        self._started = CommitLog(workspace.progress(name) / "started")
        self._finished = CommitLog(workspace.progress(name) / "finished")

    def poll(self, source: DataFrame, volatile: bool = False) -> PollResult:
        """Write new rows to the sink and advance the cursor.

        A sink may scan its input several times, so rows from a ``volatile`` source (one that can
        change between scans, such as a database) are first checkpointed to shared storage.
        """
        finished = self._finished.latest()
        started = self._started.latest()
        cursor = finished.note["cursor"] if finished else None
        if started is None or (finished and finished.number == started.number):
            writer_id = (
                started.note["writer"] if started else generate_writer_id(self._name)
            )
            started = self._started.add_note(
                writer=writer_id, **self._look_ahead(source, cursor)
            )
        result = PollResult(
            started.number + 1, started.note["row_count"], started.note["cursor"]
        )

        if result.row_count or not self._sink.exists():
            in_range = self._beyond(source, cursor) & ~self._beyond(
                source, result.cursor
            )
            captured_df = source.filter(in_range).select(
                lit(result.number).alias("poll"), "*"
            )
            if volatile:
                captured_df = checkpoint_reliably(captured_df)
            self._sink.write(
                self._prepare(captured_df),
                BatchId(started.note["writer"], result.number),
            )
        self._finished.add_note(cursor=result.cursor)
        for log in (self._started, self._finished):
            log.discard_own(keep=[started.number])
        logger.info(
            "%s: poll %d captured %d rows", self._name, result.number, result.row_count
        )
        return result

    def pending(self, source: DataFrame) -> DataFrame:
        """Return the rows after the last committed cursor."""
        finished = self._finished.latest()
        return source.filter(
            self._beyond(source, finished.note["cursor"] if finished else None)
        )

    def _look_ahead(self, source: DataFrame, cursor: list | None) -> dict:
        if missing := [name for name in self._columns if name not in source.columns]:
            raise ValueError(
                f"{self._name}: the table lacks the cursor columns {missing}"
            )
        has_null = ~passes(required(*self._columns))
        cursor_exprs = [
            (
                unix_micros(name).alias(name)
                if _is_timestamp_column(source, name)
                else col(name)
            )
            for name in self._columns
        ]
        in_range = self._beyond(source, cursor)
        if self._settle_ms is not None:
            cutoff_ms = time.time_ns() // 1_000_000 - self._settle_ms
            in_range &= col(self._columns[0]) < timestamp_millis(lit(cutoff_ms))
        row_count, null_count, max_cursor = (
            source.filter(in_range | has_null)
            .agg(count("*"), count_if(has_null), F.max(struct(*cursor_exprs)))
            .collect()[0]
        )
        if null_count:
            raise ValueError(
                f"{null_count} rows have nulls in the cursor columns {self._columns}"
            )
        return {
            "row_count": row_count,
            "cursor": list(max_cursor) if row_count else cursor,
        }

    def _beyond(self, source: DataFrame, cursor: list | None) -> Column:
        """Build a predicate for the rows after ``cursor``.

        Simple comparisons with literals allow pushdown to a database or Parquet scan.
        """
        if cursor is None:
            return lit(True)
        predicate = lit(False)
        for name, value in reversed(list(zip(self._columns, cursor))):
            bound = (
                timestamp_micros(lit(value))
                if _is_timestamp_column(source, name)
                else lit(value)
            )
            predicate = (col(name) > bound) | ((col(name) == bound) & predicate)
        return predicate


def poll_times(pace: Pace) -> Iterator[None]:
    """Yield immediately, then after each polling interval if ``pace.every_seconds`` is set."""
    yield
    while pace.every_seconds is not None:
        time.sleep(pace.every_seconds)
        yield


def _is_timestamp_column(df: DataFrame, name: str) -> bool:
    return dict(df.dtypes)[name] == "timestamp"
