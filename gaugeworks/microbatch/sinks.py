"""Helpers for writing a stream to a single table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.microbatch.pace import Pace
from gaugeworks.microbatch.steps import Step, run_micro_batches, await_termination
from gaugeworks.operators.merges import get_new_rows
from gaugeworks.sources.tables import Sink, RangePartitionedTable
from gaugeworks.sources.workspace import Workspace


def start_append_query(
    stream: DataFrame, workspace: Workspace, name: str, pace: Pace
) -> StreamingQuery:
    """Start appending to the table ``name`` with Spark's built-in exactly-once Parquet sink."""
    writer = stream.writeStream.format("parquet").option(
        "path", workspace.files(name).root.path
    )
    return pace.start(writer, workspace.progress(name).path)


def read_appended(stream: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Read the rows that ``start_append_query`` has written so far."""
    return workspace.spark.read.schema(stream.schema).parquet(
        workspace.files(name).root.path
    )


@contextmanager
def alongside(query: StreamingQuery, pace: Pace) -> Iterator[None]:
    """Keep a background query running during a ``with`` block and stop it on exit.

    If the block succeeds and there is no trigger interval, wait for the query to finish first.
    """
    try:
        yield
        if pace.every_seconds is None:
            query.awaitTermination()
    finally:
        query.stop()


def console_preview(
    stream: DataFrame, workspace: Workspace, name: str, pace: Pace
) -> AbstractContextManager:
    """Print each micro-batch's first rows during a ``with`` block, computing only those rows."""
    writer = stream.writeStream.foreachBatch(lambda df, _: df.show(truncate=False))
    return alongside(
        pace.start(writer, workspace.progress(f"{name}_preview").path), pace
    )


def append_stream(
    stream: DataFrame, workspace: Workspace, name: str, pace: Pace
) -> DataFrame:
    """Append a stream to the table ``name`` without transforming it."""
    if workspace.database:
        return write_stream(stream, workspace, name, pace, workspace.table(name))
    await_termination(start_append_query(stream, workspace, name, pace))
    return read_appended(stream, workspace, name)


def write_stream(
    stream: DataFrame,
    workspace: Workspace,
    job: str,
    pace: Pace,
    sink: Sink,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write a stream to any sink, applying ``transform`` to each micro-batch."""
    run_micro_batches(
        stream, workspace, job, pace, lambda df, step: {sink: transform(df)}
    )
    return sink.read()


def filter_new_rows(
    table: Sink, batch_df: DataFrame, keys: Sequence[str], step: Step
) -> DataFrame:
    """Return the micro-batch rows whose keys are not yet in ``table``, using ``get_new_rows``.

    For a range-partitioned table, only the partitions that overlap the batch are read.
    """
    if not table.exists():
        return batch_df
    batch_df = step.cache(batch_df)
    existing_df = (
        table.read_before(step.batch, batch_df)
        if isinstance(table, RangePartitionedTable)
        else table.read()
    )
    return (
        batch_df if existing_df is None else get_new_rows(batch_df, existing_df, keys)
    )


def append_results(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    pace: Pace,
    operator: Callable[..., DataFrame],
) -> DataFrame:
    """Apply ``operator(df, memory=...)`` to each micro-batch and append the results to a table."""
    table = workspace.table(name)
    run_micro_batches(
        stream,
        workspace,
        name,
        pace,
        lambda df, step: {table: operator(df, memory=step)},
    )
    return table.read()
