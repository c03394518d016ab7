"""Tests for the micro-batch runner, with failures injected at critical points."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gaugeworks import Pace
from gaugeworks.microbatch.steps import run_micro_batches
from gaugeworks.operators import running
from gaugeworks.operators.merges import union_all
from gaugeworks.plans.alerts import jump_alerts
from gaugeworks.plans.feeds import stream_valid_readings
from gaugeworks.plans.lateness import late_readings
from gaugeworks.plans.running import high_count_by_shard
from gaugeworks.session import settings
from gaugeworks.sources.inputs import with_heartbeat
from gaugeworks.sources.tables import MergeOnReadTable
from tests.support.comparing import assert_same_rows


class FailOnceSink:
    """A sink whose next write fails before anything is stored."""

    def __init__(self, sink):
        self.sink = sink
        self.armed = True

    def write(self, df, batch_id):
        if self.armed:
            self.armed = False
            raise OSError("made-up outage")
        self.sink.write(df, batch_id)


def run(feed, work, process_batch, pace=Pace()):
    return run_micro_batches(
        stream_valid_readings(work.spark, feed.path, pace),
        work,
        "job",
        pace,
        process_batch,
    )


def test_failure_between_sink_writes_preserves_exactly_once_output(feed, work):
    first_sink = work.files("first")
    second_sink = FailOnceSink(work.files("second"))

    def count_by_sensor(batch_df, step):
        counts_df = running.counts(batch_df, step, n="sensor_id").select("seq", "n")
        step.write({first_sink: counts_df})
        return {second_sink: counts_df}

    second_sink.armed = False
    feed.add_readings(("a", 0, 1.0), ("a", 0, 1.0))
    run(feed, work, count_by_sensor)
    second_sink.armed = True
    feed.add_readings(("a", 0, 1.0), first_seq=3)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run(feed, work, count_by_sensor)
    assert (first_sink.read().count(), second_sink.sink.read().count()) == (3, 2)

    feed.add_readings(("a", 0, 1.0), first_seq=4)
    run(feed, work, count_by_sensor)
    for table in (first_sink, second_sink.sink):
        assert_same_rows(table.read(), [(1, 1), (2, 2), (3, 3), (4, 4)])


def make_counting_step(sink):
    def count_by_sensor(batch_df, step):
        return {sink: running.counts(batch_df, step, n="sensor_id").select("seq", "n")}

    return count_by_sensor


def test_step_writes_state_only_for_keys_in_batch(spark, feed, work):
    feed.add_readings(*((f"s{i}", 0, 1.0) for i in range(50)))
    feed.add_readings(("s1", 0, 1.0), ("s1", 0, 1.0), first_seq=100)
    feed.add_readings(("s2", 0, 1.0), ("s1", 0, 1.0), first_seq=200)
    run(feed, work, make_counting_step(work.files("out")), Pace(files_per_batch=1))
    assert_same_rows(
        work.read("out").filter("seq >= 100"), [(100, 2), (101, 3), (200, 2), (201, 4)]
    )
    state_df = spark.read.parquet(
        (work.progress("job") / "state" / "by_sensor_id").path
    )
    assert_same_rows(state_df.groupBy("commit_no").count(), [(0, 50), (1, 1), (2, 2)])


def test_state_from_failed_step_is_not_double_counted(feed, work, monkeypatch):
    monkeypatch.setattr(MergeOnReadTable, "MERGE_AFTER", 2)
    sink = FailOnceSink(work.files("out"))
    for seq, sensor in enumerate("abaa", 1):
        feed.add_readings((sensor, 0, 1.0), first_seq=seq)
        sink.armed = True
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            run(feed, work, make_counting_step(sink))
        run(feed, work, make_counting_step(sink))
    assert_same_rows(work.read("out"), [(1, 1), (2, 1), (3, 2), (4, 3)])


def test_null_key_state_persists_across_batches(feed, work):
    count_by_sensor = make_counting_step(work.files("out"))
    for seq in (1, 2, 3):
        feed.add_readings(("a", 0, 1.0), first_seq=seq)
    pace = Pace(files_per_batch=1)
    run(
        feed,
        work,
        lambda batch_df, step: count_by_sensor(batch_df.replace("a", None), step),
        pace,
    )
    assert_same_rows(work.read("out"), [(1, 1), (2, 2), (3, 3)])


def buffer_until_end_of_input(first_sink, second_sink):
    """Return a batch handler that buffers readings with ts_ms > 0 in state until the input ends."""

    def process_batch(df, step):
        df = union_all(step.recall("waiting"), df)
        emit_condition = "true" if step.closing else "ts_ms <= 0"
        step.remember("waiting", df.filter(f"NOT {emit_condition}"))
        output_df = df.filter(emit_condition).select("seq")
        step.write({first_sink: output_df})
        return {second_sink: output_df}

    return process_batch


def test_failed_live_step_is_retried_in_live_mode(feed, work):
    first_sink = work.files("first")
    second_sink = FailOnceSink(work.files("second"))
    feed.add_readings(("a", 0, 1.0), ("a", 60_000, 1.0))
    with pytest.raises(StreamingQueryException):
        run(
            feed,
            work,
            buffer_until_end_of_input(first_sink, second_sink),
            Pace(live=True),
        )
    assert_same_rows(first_sink.read(), [(1,)])

    run(feed, work, buffer_until_end_of_input(first_sink, second_sink))
    for table in (first_sink, second_sink.sink):
        assert_same_rows(table.read(), [(1,), (2,)])


def test_interrupted_closing_step_completes_before_new_input(feed, work):
    first_sink = work.files("first")
    second_sink = FailOnceSink(work.files("second"))
    feed.add_readings(("a", 1, 1.0))
    run(
        feed,
        work,
        buffer_until_end_of_input(first_sink, second_sink.sink),
        Pace(live=True),
    )
    with pytest.raises(OSError):
        run(feed, work, buffer_until_end_of_input(first_sink, second_sink))

    feed.add_readings(("a", 1, 1.0), first_seq=2)
    run(feed, work, buffer_until_end_of_input(first_sink, second_sink))
    for table in (first_sink, second_sink.sink):
        assert_same_rows(table.read(), [(1,), (2,)])


def test_stream_with_heartbeat_recovers_from_failure(spark, feed, work):
    sink = FailOnceSink(work.files("out"))

    def run_job():
        stream_df = with_heartbeat(stream_valid_readings(spark, feed.path, Pace()))
        run_micro_batches(
            stream_df,
            work,
            "job",
            Pace(),
            lambda batch_df, step: {sink: batch_df.dropna()},
        )

    for seq in (1, 2):
        feed.add_readings(("a", 0, 1.0), first_seq=seq)
        sink.armed = True
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            run_job()
        run_job()
    assert_same_rows(work.read("out").select("seq"), [(1,), (2,)])


def test_run_retains_only_latest_state_and_unpersists_cached_dataframes(
    spark, feed, work
):
    cached_dfs = []

    def count_rows(batch_df, step):
        cached_dfs.append(step.cache(batch_df))
        step.note("rows", (step.value("rows") or 0) + batch_df.count())
        step.remember("last", batch_df)
        return {}

    for seq in range(3):
        feed.add_readings(("a", 0, 1.0), first_seq=seq)
    assert run(feed, work, count_rows, Pace(files_per_batch=1)) == {"rows": 3}
    assert len(list(Path(work.progress("job").path, "finished").iterdir())) == 1
    assert not any(df.storageLevel.useMemory for df in cached_dfs)


def test_counts_resume_after_shuffle_partition_count_changes(spark, feed, work):
    high_count_by_shard(
        spark, feed.add_readings(("s_1", 0, 31.0), ("s_5", 0, 31.0)), work
    )
    feed.add_readings(("s_9", 0, 31.0), ("s_2", 0, 31.0), ("s_2", 0, 30.0), first_seq=3)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        result_df = high_count_by_shard(spark, feed.path, work)
    assert_same_rows(result_df, [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 1)])


@pytest.mark.parametrize("job", [jump_alerts, late_readings])
def test_out_of_order_backlog_is_rejected(spark, feed, work, job):
    feed.add_readings(("a", 9_000, 10.0), first_seq=2)
    feed.add_readings(("a", 0, 20.0), first_seq=1)
    with pytest.raises(StreamingQueryException, match="lower seq"):
        job(spark, feed.path, work, pace=Pace(files_per_batch=1))

    live_result_df = job(spark, feed.path, work, pace=Pace(live=True))
    assert_same_rows(live_result_df.select("seq"), [(1,)])


def test_trigger_interval_requires_live_mode():
    with pytest.raises(ValueError):
        Pace(every_seconds=1)
