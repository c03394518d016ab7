"""Jobs that publish to, consume from and maintain partitioned topics."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    greatest,
    least,
    timestamp_millis,
    unix_millis,
    when,
)

from gaugeworks.functions.json_values import to_json_line
from gaugeworks.functions.numbers import long
from gaugeworks.functions.times import DAY_MS, MINUTE_MS, TIMESTAMP_RANGE_MS
from gaugeworks.microbatch.consumer import OFFSETS_PER_SPAN, consume
from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.sinks import write_stream
from gaugeworks.microbatch.steps import Outputs, Step, run_micro_batches
from gaugeworks.operators import offsets
from gaugeworks.operators.ordered import check_arrival_order
from gaugeworks.operators.series import (
    SMOKE_ALERTS,
    is_within_age,
    get_max_timestamp_micros,
)
from gaugeworks.session import checkpoint_reliably
from gaugeworks.sources.inputs import (
    TOPIC_RECORDS_TABLE,
    Source,
    read_table,
    read_topic,
    stream_table,
)
from gaugeworks.sources.workspace import Output, Workspace


def topic_publish(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "sensor_readings",
    partitions: int = 6,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Publish each reading as JSON, keyed by sensor to preserve per-sensor ordering.

    Returns each record's key, partition and offset, with ``seq`` and ``ts_ms`` from its value.
    """
    workspace = Workspace.of(spark, output)
    readings_df = stream_table(spark, source, "sensor_readings", pace)
    topic_sink = workspace.topic(topic, partitions, "seq bigint")

    def to_records(batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            "seq",
            col("sensor_id").alias("record_key"),
            to_json_line("*").alias("record_value"),
            col("arrived_at").alias("record_time"),
        )

    published_df = write_stream(
        readings_df, workspace, f"publish_{topic}", pace, topic_sink, to_records
    )
    reading = from_json(col("record_value").cast("string"), "seq bigint, ts_ms bigint")
    return published_df.withColumn("reading", reading).select(
        "reading.seq",
        col("record_key").cast("string").alias("record_key"),
        "reading.ts_ms",
        "partition_no",
        "record_offset",
    )


def topic_consume(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "text_lines",
    group: str = "text_reader",
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Consume a text topic from the earliest offset, resuming from saved offsets on restart.

    Each consumer ``group`` tracks its own offsets and appends to ``consumed_by_<group>``.
    """
    workspace = Workspace.of(spark, output)
    table = workspace.spanned_table(
        f"consumed_by_{group}", "record_offset", OFFSETS_PER_SPAN
    )

    def append_batch(batch_df: DataFrame, step: Step) -> Outputs:
        return {table: offsets.decode_as_text(batch_df)}

    consume(source, topic, workspace, group, pace, append_batch, received=table)
    return table.read().filter(col("topic") == topic).drop("topic")


def topic_replay(
    spark: SparkSession,
    source: Source,
    *,
    topic: str = "text_lines",
    partition: int = 0,
    offset: int = 15,
    count: int = 5,
) -> DataFrame:
    """Seek to an offset in one partition and read ``count`` records without committing offsets."""
    records_df = read_topic(spark, source, topic, seek=(partition, offset))
    return offsets.decode_as_text(
        offsets.take_first_records(records_df, offset, count)
    ).drop("topic", "record_time")


def topic_delivery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the record count, offset range and latest timestamp of each topic partition."""
    return offsets.summarize_delivery(read_table(spark, source, TOPIC_RECORDS_TABLE))


def topic_retention(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    retention_ms: int = DAY_MS,
    per_topic_ms: Mapping[str, int] | None = None,
    now_ms: int | None = None,
) -> DataFrame:
    """Purge records older than their topic's retention period and return a retention report.

    Retained records keep their offsets in the output's ``topic_records``, which any topic job
    can read. The output may be the source itself; otherwise any retained records missing from it
    are copied in. Age is relative to ``now_ms``, which defaults to the latest record timestamp.
    """
    records_df = read_table(spark, source, TOPIC_RECORDS_TABLE)
    now_micros = (
        get_max_timestamp_micros(records_df, "record_time")
        if now_ms is None
        else now_ms * 1000
    )
    retention_overrides = [
        when(col("topic") == topic, long(ms))
        for topic, ms in (per_topic_ms or {}).items()
    ]
    is_retained = is_within_age(
        "record_time", coalesce(*retention_overrides, long(retention_ms)), now_micros
    )
    report_df = checkpoint_reliably(
        offsets.summarize_retention(records_df, is_retained)
    )

    workspace = Workspace.of(spark, output)
    missing_df = records_df.filter(is_retained)
    if topic_logs := workspace.logs():
        existing_df = read_table(spark, workspace.folder.path, TOPIC_RECORDS_TABLE)
        missing_df = missing_df.join(existing_df, offsets.RECORD_ID, "left_anti")
    if not (topic_logs and missing_df.isEmpty()):
        workspace.copied_records().write(offsets.deduplicate_records(missing_df))
    for topic_log in topic_logs:
        topic_log.remove(~is_retained)
    return report_df


def topic_publish_purge_consume(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "smoke_alerts",
    retention_ms: int = 5 * MINUTE_MS,
    group: str | None = None,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Publish smoke alerts to a file-backed topic, purge after each batch, and consume the rest.

    Each purge retains records less than ``retention_ms`` older than the latest published timestamp.
    Returns the records received by the consumer ``group``, which defaults to a new group.
    """
    workspace = Workspace.of(spark, output)
    if workspace.brokers:
        raise ValueError(
            "Kafka purges its topics itself; set the topic's retention.ms there"
        )
    topic_sink = workspace.topic(topic, 1, "seq bigint")

    def publish_and_purge(batch_df: DataFrame, step: Step) -> Outputs:
        check_arrival_order(batch_df, step)
        alerts_df = SMOKE_ALERTS.points(batch_df)
        # Clamp to the supported timestamp range.
        clamped_ms = least(
            greatest("time_ms", long(-TIMESTAMP_RANGE_MS)), long(TIMESTAMP_RANGE_MS)
        )
        records_df = alerts_df.select(
            col("source_id").alias("seq"),
            timestamp_millis(clamped_ms).alias("record_time"),
            col("sensor_id").cast("string").alias("record_value"),
        )
        step.write({topic_sink: records_df})
        latest_ms = alerts_df.agg(
            greatest(F.max(clamped_ms), long(step.value("newest_ms")))
        ).collect()[0][0]
        step.note("newest_ms", latest_ms)
        topic_sink.remove(unix_millis("record_time") <= long(latest_ms) - retention_ms)
        return {}

    samples_df = stream_table(spark, source, SMOKE_ALERTS.table, pace)
    run_micro_batches(
        samples_df, workspace, f"publish_{topic}", pace, publish_and_purge
    )
    group = group or f"reader_{uuid.uuid4().hex[:12]}"
    return topic_consume(
        spark, workspace.folder.path, workspace, topic=topic, group=group
    ).select(
        "record_offset",
        unix_millis("record_time").alias("record_ms"),
        col("value_text").alias("message"),
    )
