"""Tests for change data capture and replication."""

import time

import pytest

from gaugeworks.microbatch.capture import IncrementalCapture
from gaugeworks.plans import avro_topics, replication
from gaugeworks.sources.inputs import literal_table, read_table
from gaugeworks.sources.record_schemas import CAPTURED_READING
from gaugeworks.sources.schemas import DB_READINGS
from tests.support.comparing import assert_same_rows, assert_same_table


@pytest.fixture
def table_of(spark):
    """Return a factory that builds a source from (id, microsecond) pairs."""

    def build_source(*rows):
        readings = [
            (key, None, micros and f"2024-03-05T00:00:00.{micros:06}Z")
            for key, micros in rows
        ]
        return {"db_readings": literal_table(spark, readings, DB_READINGS)}

    return build_source


ROWS_BEFORE = [(2, 5), (4, 3)]
# Two inserts tied with the latest timestamp, one insert with an older timestamp, and an update.
ROWS_AFTER = [(2, 5), (1, 5), (3, 5), (5, 4), (4, 6)]


@pytest.mark.parametrize(
    "job, second_poll",
    [
        (replication.capture_by_id_to_text, [5]),
        (replication.capture_by_time_to_avro, [4]),
        (replication.capture_by_time_and_id, [3, 4]),
    ],
)
def test_captured_changes_depend_on_cursor_columns(
    spark, work, table_of, job, second_poll
):
    for rows in (ROWS_BEFORE, ROWS_AFTER, ROWS_AFTER):
        captured_df = job(spark, table_of(*rows), work.folder.path)
    expected = [(1, 2), (1, 4), *((2, key) for key in second_poll)]
    assert_same_rows(captured_df.select("poll", "reading_id"), expected)


@pytest.mark.parametrize(
    "job", [replication.capture_by_id_to_text, replication.capture_by_time_and_id]
)
def test_edge_case_values_round_trip_through_text(spark, tables, job):
    assert_same_table(
        job(spark, tables).drop("poll"), read_table(spark, tables, "db_readings")
    )


def test_captured_avro_matches_source_at_millisecond_precision(spark, tables, work):
    replication.capture_by_time_to_avro(spark, tables, work)
    decoded_df = avro_topics.avro_consume(
        spark,
        work.folder.path,
        topic="db_readings_avro",
        reader_schema=CAPTURED_READING,
        group="g",
    )
    source_df = read_table(spark, tables, "db_readings")
    millis_expr = (
        "timestamp_millis(unix_millis(reading_timestamp)) AS reading_timestamp"
    )
    expected_df = source_df.selectExpr(
        *(millis_expr if "time" in c else c for c in source_df.columns)
    )
    assert_same_table(decoded_df.select(*source_df.columns), expected_df)


def test_replicates_arbitrary_table_and_defers_recent_rows(spark, work):
    events_df = spark.range(3).selectExpr(
        "int(id) AS event_id",
        f"timestamp_seconds({int(time.time())} - id * 3600) AS changed_at",
        "cast(id / 3 AS decimal(30, 20)) AS share",
        "date'1969-12-31' AS day",
    )
    source = {"events": events_df}
    table_spec = ("events", "event_id", "changed_at")
    for settle_ms, latest_row_state in [(1_800_000, "missing"), (0, "current")]:
        audit_df = replication.replicate_through_topic(
            spark, source, work, watched=table_spec, settle_ms=settle_ms
        )
        expected = [(0, latest_row_state), (1, "current"), (2, "current")]
        assert_same_rows(audit_df.select("event_id", "state"), expected)


def test_rejects_null_in_cursor_column(spark, table_of):
    with pytest.raises(ValueError, match="nulls in the cursor"):
        replication.capture_by_time_and_id(spark, table_of((1, 5), (2, None)))


def test_handles_empty_source(spark, work, table_of):
    assert replication.capture_by_id_to_text(spark, table_of(), work).isEmpty()
    captured_df = replication.capture_by_id_to_text(spark, table_of((-3, 1)), work)
    assert_same_rows(captured_df.select("poll", "reading_id"), [(2, -3)])


def test_captures_exactly_once_after_failure_before_cursor_commit(spark, work):
    table = work.files("captured")

    class FailAfterWriteSink:
        def write(self, df, batch):
            table.write(df, batch)
            raise OSError("made-up outage")

    with pytest.raises(OSError):
        IncrementalCapture(
            work, "ids", ["id"], FailAfterWriteSink(), lambda df: df
        ).poll(spark.range(2))
    resumed_capture = IncrementalCapture(work, "ids", ["id"], table, lambda df: df)
    assert [resumed_capture.poll(spark.range(3)).row_count for _ in range(3)] == [
        2,
        1,
        0,
    ]
    assert_same_rows(table.read(), [(1, 0), (1, 1), (2, 2)])


def test_audit_detects_changes_missed_due_to_late_commits(spark, work, table_of):
    replication.replicate_through_topic(spark, table_of((1, 5), (2, 3), (3, 3)), work)
    updated_source = table_of((1, 5), (2, 6), (3, 4), (4, 5))
    audit_df = replication.replicate_through_topic(spark, updated_source, work).select(
        "reading_id", "state"
    )
    assert_same_rows(
        audit_df, [(1, "current"), (2, "current"), (3, "stale"), (4, "missing")]
    )


def test_sink_catches_up_on_multiple_polls_and_reports_lag(work, table_of):
    snapshots = [
        table_of((1, micros))["db_readings"] for micros in (1_000, 2_000, 9_000)
    ]
    replica = replication.Replication(work)
    replica.capture.poll(snapshots[0])
    report_df = replica.follow(iter(snapshots[1:]).__next__, [None])
    assert_same_rows(report_df.drop("took_ms"), [(2, 1, 1, 7, 0, 1)])
    assert_same_rows(replica.audit(snapshots[1]).select("state"), [("current",)])
