"""Topic consumption by consumer group. Each group's Spark checkpoint tracks its position."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeworks.microbatch.pace import Pace
from gaugeworks.microbatch.sinks import filter_new_rows
from gaugeworks.microbatch.steps import BatchHandler, Outputs, Step, run_micro_batches
from gaugeworks.operators.offsets import PARTITION, deduplicate_records
from gaugeworks.sources.inputs import Source, stream_topic
from gaugeworks.sources.tables import Sink, RangePartitionedTable
from gaugeworks.sources.workspace import Workspace

OFFSETS_PER_SPAN = 1 << 22

_RECORD_ID = ["record_offset", *PARTITION]


def consume(
    source: Source,
    topic: str,
    workspace: Workspace,
    group: str,
    pace: Pace,
    handler: BatchHandler,
    received: Sink | None = None,
) -> None:
    """Process a topic with ``run_micro_batches``, dropping duplicate and redelivered records.

    ``received`` is a sink to which ``handler`` outputs every record's topic, partition and offset.
    If omitted, these three columns are appended to a table next to the checkpoint.
    """
    job = f"{group}/{topic}"
    id_table = RangePartitionedTable(
        workspace.progress(job) / "received.parquet", "record_offset", OFFSETS_PER_SPAN
    )

    def process_new_records(batch_df: DataFrame, step: Step) -> Outputs:
        new_records = filter_new_rows(
            received or id_table, deduplicate_records(batch_df), _RECORD_ID, step
        )
        outputs = handler(new_records, step)
        return (
            outputs if received else {**outputs, id_table: batch_df.select(*_RECORD_ID)}
        )

    records = stream_topic(workspace.spark, source, topic, pace.in_any_order())
    run_micro_batches(records, workspace, job, pace, process_new_records)
