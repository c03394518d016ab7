"""Change data capture (CDC) and table replication jobs.

A capture job either polls once and saves its cursor, or polls every ``pace.every_seconds``.
The source can be a directory or a database. ``watched`` specifies the table name, primary key
and timestamp column.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    desc,
    from_json,
    inline,
    lit,
    size,
    struct,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from gaugeworks.functions.json_values import LOSSLESS_JSON, to_json_line
from gaugeworks.functions.numbers import long
from gaugeworks.functions.text import lower_hex
from gaugeworks.microbatch.capture import IncrementalCapture, PollResult, poll_times
from gaugeworks.microbatch.consumer import consume
from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.sinks import write_stream
from gaugeworks.microbatch.steps import Outputs, Step, run_micro_batches
from gaugeworks.operators.envelopes import (
    declared_columns,
    encode_envelope,
    decode_payload,
    extract_payload_json,
    validate_envelopes,
)
from gaugeworks.operators.framing import decode_as, encode_framed
from gaugeworks.operators.merges import audit_replica, union_all
from gaugeworks.operators.panels import (
    BUCKET_MS,
    CURRENT_MEANS_RULE,
    assign_buckets,
    recompute_bucket_means,
)
from gaugeworks.session import run_concurrently
from gaugeworks.sources.folders import BatchId
from gaugeworks.sources.inputs import (
    TOPIC_RECORDS_TABLE,
    Source,
    is_volatile,
    literal_table,
    read_table,
    stream_table,
    stream_topic,
    list_tables,
)
from gaugeworks.sources.record_schemas import CAPTURED_READING
from gaugeworks.sources.registry import register_schemas
from gaugeworks.sources.tables import UpsertTable, Sink
from gaugeworks.sources.workspace import Output, Workspace

# Cursor column overrides for tables where an incrementing ``seq`` isn't the best choice.
CURSORS = {
    "db_readings": ("reading_timestamp", "reading_id"),
    "post_feed": ("received_at", "seq"),
}

_POLL_REPORT = """
    poll int, captured_rows bigint, rows_behind bigint, lag_ms bigint, rows_missing bigint,
    rows_stale bigint, took_ms bigint"""


class CaptureTableSpec(NamedTuple):
    """A source table's name, integer primary key and last-modified timestamp column."""

    name: str
    key: str
    time: str


READINGS = CaptureTableSpec("db_readings", "reading_id", "reading_timestamp")


def capture_by_id_to_text(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    watched: CaptureTableSpec = READINGS,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Capture new rows by incrementing ID and append them as JSON Lines.

    Updates and inserts below the cursor are not detected. Returns the parsed contents of the
    ``<table>_lines.txt`` directory.
    """
    workspace = Workspace.of(spark, output)
    table = CaptureTableSpec(*watched)
    text_sink = workspace.lines(f"{table.name}_lines")

    def serialize_rows(df: DataFrame) -> DataFrame:
        return df.select(to_json_line("*").alias("value"))

    capture = IncrementalCapture(
        workspace, f"capture_{table.name}_lines", [table.key], text_sink, serialize_rows
    )
    _run_poll_loop(spark, source, table, capture.poll, pace)
    schema = (
        read_table(spark, source, table.name).select(lit(0).alias("poll"), "*").schema
    )
    return text_sink.read().select(
        _expand_struct(from_json("value", schema, LOSSLESS_JSON))
    )


def capture_by_time_to_avro(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    watched: CaptureTableSpec = READINGS,
    schema: str = CAPTURED_READING,
    schema_id: int = 8,
    partitions: int = 3,
    settle_ms: int | None = None,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Capture inserts and updates by timestamp and publish them as framed Avro.

    Rows committed late with a timestamp at or before the cursor are missed, unless
    ``settle_ms`` keeps the cursor far enough behind the current time. Timestamps are written as
    epoch milliseconds. Returns the hex-encoded record values of the ``<table>_avro`` topic.
    """
    workspace = Workspace.of(spark, output)
    table = CaptureTableSpec(*watched)
    topic = f"{table.name}_avro"
    register_schemas(workspace, topic, {schema_id: schema})
    topic_sink = _topic(workspace, topic, partitions, table)

    def to_avro_records(df: DataFrame) -> DataFrame:
        return _to_keyed_records(
            _timestamps_to_millis(df), table, encode_framed(schema_id, schema)
        )

    capture = IncrementalCapture(
        workspace,
        f"capture_{topic}",
        [table.time],
        topic_sink,
        to_avro_records,
        settle_ms,
    )
    _run_poll_loop(spark, source, table, capture.poll, pace)
    return topic_sink.read().select(
        "poll", table.key, lower_hex("record_value").alias("value_hex")
    )


def capture_by_time_and_id(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    watched: CaptureTableSpec = READINGS,
    partitions: int = 3,
    settle_ms: int | None = None,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Capture changes by timestamp and ID, so rows with equal timestamps are not skipped.

    Each row is published in an envelope with its schema. Rows less than ``settle_ms`` old are
    deferred to a later poll. Returns the decoded rows of the ``<table>_json`` topic.
    """
    workspace = Workspace.of(spark, output)
    table = CaptureTableSpec(*watched)
    topic = f"{table.name}_json"
    topic_sink = _topic(workspace, topic, partitions, table)
    to_records = partial(_to_envelope_records, table=table)
    capture = IncrementalCapture(
        workspace,
        f"capture_{topic}",
        [table.time, table.key],
        topic_sink,
        to_records,
        settle_ms,
    )
    _run_poll_loop(spark, source, table, capture.poll, pace)
    schema = read_table(spark, source, table.name).schema
    return topic_sink.read().select(
        "poll", _expand_struct(decode_payload("record_value", schema))
    )


def capture_tables_to_topics(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    tables: Sequence[str] | None = None,
    cursors: Mapping[str, Sequence[str]] = CURSORS,
    default_cursor: Sequence[str] = ("seq",),
    prefix: str = "postgres_event_",
    partitions: int = 3,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Capture each of ``tables`` (default: all source tables) to a ``<prefix><table>`` topic.

    A table's last cursor column is its ID. Cursors are tracked per table, so a rejected table or
    an interrupted capture does not affect the others' progress. Records embed their schema and
    encode timestamps as epoch milliseconds. Returns the payloads from all of the topics.
    """
    workspace = Workspace.of(spark, output)
    table_names = list_tables(spark, source) if tables is None else tables
    if not table_names:
        raise ValueError("there is no table to capture")
    topic_sinks = {
        name: workspace.topic(prefix + name, partitions, "poll int, source_id bigint")
        for name in table_names
    }

    def make_poller(name: str) -> Callable[[], PollResult]:
        cursor_cols = cursors.get(name, default_cursor)

        def to_records(df: DataFrame) -> DataFrame:
            df = _timestamps_to_millis(df)
            key = col(cursor_cols[-1])
            value = encode_envelope(df.drop("poll").schema, name).alias("record_value")
            return df.select(
                "poll",
                key.alias("source_id"),
                key.cast("string").alias("record_key"),
                value,
            )

        capture = IncrementalCapture(
            workspace,
            f"capture_{prefix}{name}",
            cursor_cols,
            topic_sinks[name],
            to_records,
        )
        return lambda: capture.poll(
            read_table(spark, source, name), is_volatile(source, name)
        )

    pollers = [make_poller(name) for name in topic_sinks]
    for _ in poll_times(pace):
        run_concurrently(spark, pollers)
    return union_all(*(sink.read() for sink in topic_sinks.values())).select(
        "topic",
        "poll",
        "source_id",
        extract_payload_json("record_value").alias("payload_json"),
    )


def replica_from_topic(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "reading_envelopes",
    keys: Sequence[str] = ("reading_id",),
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Maintain the ``<topic>_replica`` table from a topic whose records embed their schema.

    The table uses the most common schema among the first valid records. For each key, the record
    with the highest offset is retained. Records that can't be applied, including those with fields
    not in the table schema, go to ``<topic>_rejected`` with their raw bytes and rejection reason.
    """
    workspace = Workspace.of(spark, output)
    replica = workspace.keyed_table(f"{topic}_replica", keys, "record_position")
    dead_letter_sink = workspace.files(f"{topic}_rejected")
    position = col("record_offset").cast("decimal(19,0)") * 2**32 + col("partition_no")

    def process_batch(records: DataFrame, step: Step) -> Outputs:
        validated_df = step.cache(validate_envelopes(records, keys))
        fields = step.value("fields") or _get_most_common_fields(
            validated_df.filter("reason IS NULL")
        )
        step.note("fields", fields)
        expected_fields = [
            struct(lit(name).alias("name"), lit(dtype).alias("type"))
            for name, dtype in fields
        ]
        mismatch_reason = when(
            size(array_except("fields", array(*expected_fields))) > 0, "other_schema"
        )
        validated_df = validated_df.withColumn(
            "reason", coalesce("reason", mismatch_reason)
        )
        outputs = {
            dead_letter_sink: validated_df.filter("reason IS NOT NULL").select(
                *records.columns, "reason"
            )
        }
        if fields:
            outputs[replica] = validated_df.filter("reason IS NULL").select(
                *declared_columns(fields),
                position.cast("decimal(30,0)").alias("record_position"),
            )
        return outputs

    consume(source, topic, workspace, "replica", pace, process_batch)
    if not replica.exists():
        return spark.range(0).select(*(col("id").alias(key) for key in keys))
    return replica.read().drop("record_position")


def database_to_dashboard(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    bucket_ms: int = BUCKET_MS,
    settle_ms: int | None = None,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Keep the ``bucket_means`` table in sync with mutable readings through a CDC topic.

    Each poll publishes the changed rows as framed Avro, for ``topic_to_current_means`` to apply.
    """
    workspace = Workspace.of(spark, output)
    topic_source = {
        TOPIC_RECORDS_TABLE: workspace.topic_source,
        "schema_registry": workspace.folder.path,
    }
    for _ in poll_times(pace):
        capture_by_time_to_avro(spark, source, workspace, settle_ms=settle_ms)
        means_df = topic_to_current_means(
            spark, topic_source, workspace, bucket_ms=bucket_ms
        )
    return means_df


def topic_to_current_means(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "db_readings_avro",
    bucket_ms: int = BUCKET_MS,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Maintain ``bucket_means`` from each reading's latest version in an Avro topic keyed by ID.

    Only buckets affected by a new or superseded version are written. Their sums are recomputed,
    because subtracting a very large value would leave a permanent rounding error. Records that
    can't be decoded go to ``bucket_means_undecodable``.
    """
    workspace = Workspace.of(spark, output)
    key_cols = [READINGS.key]
    versions_table = UpsertTable(
        workspace.folder / "last_versions", key_cols, "record_offset", replacing=True
    )
    means_table = workspace.merged_table("bucket_means", CURRENT_MEANS_RULE)
    dead_letter_sink = workspace.files("bucket_means_undecodable")

    def process_batch(records: DataFrame, step: Step) -> Outputs:
        registry_df = read_table(spark, source, "schema_registry")
        decoded_df = decode_as(records, registry_df, CAPTURED_READING)
        is_ok = col("status") == "ok"
        # Only dead-letter records still need their raw bytes.
        decoded_df = decoded_df.withColumn(
            "record", when(~is_ok, struct(*records.columns))
        )
        bucketed_df = step.cache(
            assign_buckets(
                decoded_df, bucket_ms, *key_cols, "record_offset", "record", "status"
            )
        )
        incoming_df = bucketed_df.filter(is_ok).drop("record", "status")
        # Write this first to populate the cache; concurrent writes would each decode the batch.
        step.write(
            {dead_letter_sink: bucketed_df.filter(~is_ok).select("record.*", "status")}
        )

        previous_df = versions_table.read_before(step.batch)
        changed_df = None
        retained_df = None
        if previous_df is not None:
            max_offsets_df = incoming_df.groupBy(*key_cols).agg(
                F.max("record_offset").alias("new_offset")
            )
            matched_df = step.cache(previous_df.join(max_offsets_df, key_cols))
            # Rewrite stored versions that are newer than all incoming ones so they aren't replaced.
            retained_df = matched_df.filter(
                "record_offset > coalesce(new_offset, -1)"
            ).drop("new_offset")
            changed_df = union_all(incoming_df, matched_df)
        step.write({versions_table: union_all(incoming_df, retained_df)})
        updated_means_df = recompute_bucket_means(
            versions_table.read(), changed_df, step
        )
        return {
            means_table: updated_means_df.withColumn(
                "revision", long(step.batch.number)
            )
        }

    records = stream_topic(spark, source, topic, pace.in_any_order())
    run_micro_batches(records, workspace, "bucket_means", pace, process_batch)
    return means_table.read().drop("revision")


def replica_upsert_sink(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = BACKLOG
) -> DataFrame:
    """Load an initial snapshot of the readings into ``replica``, then upsert the change stream.

    Each row stores the sequence number of its last change, so a redelivered change never
    overwrites a newer one.
    """
    workspace = Workspace.of(spark, output)
    replica = workspace.keyed_table("replica", [READINGS.key], version="change_seq")
    snapshot_df = read_table(spark, source, READINGS.name)
    replica.load(
        snapshot_df.select(long(None).alias("change_seq"), "*"), BatchId("first_load")
    )
    changes_df = stream_table(spark, source, "db_changes", pace)
    return write_stream(
        changes_df, workspace, "replica_upsert_sink", pace, replica
    ).drop("change_seq")


def replicate_through_topic(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    watched: CaptureTableSpec = READINGS,
    partitions: int = 3,
    settle_ms: int | None = None,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Replicate a table through a topic using timestamp-based CDC, then audit the replica.

    Returns each source key with its ``<table>_replica`` row and ``state``: 'current', or
    'stale' or 'missing' if a transaction longer than ``settle_ms`` committed behind the cursor.
    """
    table = CaptureTableSpec(*watched)
    replication = Replication(Workspace.of(spark, output), table, partitions, settle_ms)
    _run_poll_loop(spark, source, table, replication.advance, pace)
    return replication.audit(read_table(spark, source, table.name))


def live_replication(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    watched: CaptureTableSpec = READINGS,
    partitions: int = 3,
    settle_ms: int | None = None,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Continuously replicate a live table and report row counts and lag for each poll."""
    table = CaptureTableSpec(*watched)
    replication = Replication(Workspace.of(spark, output), table, partitions, settle_ms)
    read_source = partial(read_table, spark, source, table.name)
    return replication.follow(
        read_source, poll_times(pace), is_volatile(source, table.name)
    )


class Replication:
    """Timestamp-based CDC to ``<table>_events``, with an upsert sink into ``<table>_replica``.

    The capture has a cursor and the sink a checkpoint, so each can fail and resume independently.
    Records are keyed by ID, so offsets determine the order of a row's versions.
    """

    def __init__(
        self,
        workspace: Workspace,
        table: CaptureTableSpec = READINGS,
        partitions: int = 3,
        settle_ms: int | None = None,
    ):
        self._work = workspace
        self._table = table
        self._topic = f"{table.name}_events"
        self.replica = workspace.keyed_table(
            f"{table.name}_replica", [table.key], "record_offset"
        )
        self.capture = IncrementalCapture(
            workspace,
            f"capture_{self._topic}",
            [table.time],
            _topic(workspace, self._topic, partitions, table),
            partial(_to_envelope_records, table=table),
            settle_ms,
        )

    def advance(self, source: DataFrame, volatile: bool = False) -> PollResult:
        """Poll the source once and apply all pending topic records to the replica."""
        poll = self.capture.poll(source, volatile)
        self.catch_up(source.schema)
        return poll

    def catch_up(self, schema: StructType) -> None:
        """Upsert unconsumed topic records into the replica."""
        records = stream_topic(
            self._work.spark, self._work.topic_source, self._topic, BACKLOG
        )
        changes_df = records.select(
            "record_offset", _expand_struct(decode_payload("record_value", schema))
        )
        write_stream(
            changes_df, self._work, f"apply_{self._topic}", BACKLOG, self.replica
        )

    def audit(self, source: DataFrame) -> DataFrame:
        return audit_replica(source, self.replica.read(), [self._table.key])

    def follow(
        self,
        read_source: Callable[[], DataFrame],
        poll_schedule: Iterable[None],
        volatile: bool = False,
    ) -> DataFrame:
        """Replicate once per item in ``poll_schedule`` and append metrics to ``<table>_polls``.

        The source is read again once the replica has caught up. ``rows_behind`` counts the rows
        changed since the poll, and ``lag_ms`` is how far the latest change is ahead of the cursor.
        Commits behind the cursor are not detected, so ``rows_missing`` and ``rows_stale`` come
        from comparing the replica with the source.
        """
        metrics_sink = self._work.files(f"{self._table.name}_polls")
        for _ in poll_schedule:
            start_time = time.monotonic()
            poll = self.advance(read_source(), volatile)
            elapsed_ms = int((time.monotonic() - start_time) * 1000)
            metrics_row = (
                poll.number,
                poll.row_count,
                *self._lag(read_source(), poll),
                elapsed_ms,
            )
            metrics_sink.write(
                literal_table(self._work.spark, [metrics_row], _POLL_REPORT)
            )
        return metrics_sink.read()

    def _lag(self, source: DataFrame, poll: PollResult) -> tuple[int, ...]:
        timestamp_micros = unix_micros(self._table.time)
        cursor_micros = long(poll.cursor[0]) if poll.cursor else F.min(timestamp_micros)
        lag_df = self.capture.pending(source).agg(
            count("*"), F.max(timestamp_micros) - cursor_micros
        )
        rows_behind, lag_micros = lag_df.collect()[0]
        mismatch_counts = [
            count_if(col("state") == state) for state in ("missing", "stale")
        ]
        return (
            rows_behind,
            (lag_micros or 0) // 1000,
            *self.audit(source).agg(*mismatch_counts).collect()[0],
        )


def _run_poll_loop(
    spark: SparkSession,
    source: Source,
    table: CaptureTableSpec,
    poll: Callable[[DataFrame, bool], PollResult],
    pace: Pace,
) -> None:
    for _ in poll_times(pace):
        poll(read_table(spark, source, table.name), is_volatile(source, table.name))


def _timestamps_to_millis(rows: DataFrame) -> DataFrame:
    timestamp_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp"]
    return rows.withColumns({name: unix_millis(name) for name in timestamp_cols})


def _get_most_common_fields(records: DataFrame) -> list[list[str]]:
    most_common = (
        records.groupBy("fields").count().orderBy(desc("count"), "fields").first()
    )
    return [list(field) for field in most_common.fields] if most_common else []


def _topic(
    workspace: Workspace, name: str, partitions: int, table: CaptureTableSpec
) -> Sink:
    return workspace.topic(name, partitions, f"poll int, `{table.key}` bigint")


def _to_keyed_records(
    rows: DataFrame, table: CaptureTableSpec, value: Column
) -> DataFrame:
    key = col(table.key).cast("string")
    return rows.select(
        "poll", table.key, key.alias("record_key"), value.alias("record_value")
    )


def _to_envelope_records(rows: DataFrame, table: CaptureTableSpec) -> DataFrame:
    return _to_keyed_records(
        rows, table, encode_envelope(rows.drop("poll").schema, table.name)
    )


def _expand_struct(struct_col: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct only once."""
    return inline(array(struct_col))
