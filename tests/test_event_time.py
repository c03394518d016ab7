"""Tests for watermarks, streaming windows and control events, using small hand-computed cases."""

from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from gaugeworks import Pace
from gaugeworks.functions.numbers import LONG_MAX, LONG_MIN
from gaugeworks.functions.times import DAY_MS, HOUR_MS
from gaugeworks.operators import lateness
from gaugeworks.operators.readings import filter_valid_readings
from gaugeworks.operators.rising import rising_alerts
from gaugeworks.operators.windows import early_means
from gaugeworks.plans import alerts, windows
from gaugeworks.plans.lateness import (
    allowed_lateness_counts,
    late_readings,
    window_first_on_time,
)
from gaugeworks.sources.folders import CommitLog
from gaugeworks.sources.inputs import read_table, stream_table
from tests.support.comparing import assert_same_rows

LIVE_PACE = Pace(live=True)


def make_readings_at_seconds(*seconds):
    return [("a", int(second * 1000), 50.0) for second in seconds]


def read_state(workspace, job_name, state_name):
    state_dir = CommitLog(workspace.progress(job_name) / "finished").latest().folder
    return workspace.spark.read.parquet((state_dir / state_name).path)


def test_only_readings_strictly_before_watermark_are_late(spark, feed, work):
    late_df = late_readings(
        spark,
        feed.add_readings(*make_readings_at_seconds(20, 15, 14, -40, -40.001)),
        work,
    )
    expected = [(3, 15_000, False), (4, 15_000, False), (5, 15_000, True)]
    assert_same_rows(late_df.select("seq", "watermark_ms", "late_at_60s"), expected)
    assert_same_rows(work.read("timely_readings").select("seq"), [(1,), (2,)])


def test_closed_windows_are_evicted_from_state(spark, feed, work):
    window_first_on_time(
        spark, feed.add_readings(*make_readings_at_seconds(1, 20)), work
    )
    feed.add_readings(*make_readings_at_seconds(14, 9, 21), first_seq=3)
    result_df = window_first_on_time(spark, feed.path, work).select("seq", "output")
    assert_same_rows(result_df, [(1, "first"), (2, "first"), (3, "first"), (4, "late")])
    open_windows_df = read_state(work, "window_first_on_time", "reported_windows")
    assert_same_rows(open_windows_df, [("a", 20_000), ("a", 30_000)])


def test_first_and_late_readings_with_duplicates_nulls_and_empty_batches(
    spark, feed, work
):
    feed.add_readings((None, DAY_MS, 1.0), ("a", None, 1.0), ("a", DAY_MS, None))
    feed.add(
        "sensor_readings",
        2 * [(4, "a", 14_998, 1.0), (5, "a", 1, 1.0), (6, "", -1, 1.0)],
    )
    feed.add("sensor_readings", [])
    feed.add_readings(
        *make_readings_at_seconds(2, 14.999, 3), ("a", LONG_MIN, 1.0), first_seq=7
    )
    result_df = window_first_on_time(
        spark, feed.path, work, pace=Pace(files_per_batch=1)
    )
    late_rows = [(seq, "late") for seq in (6, 6, 9, 10)]
    assert_same_rows(
        result_df.select("seq", "output"), [(4, "first"), (5, "first"), *late_rows]
    )
    assert_same_rows(
        read_state(work, "window_first_on_time", "reported_windows"), [("a", 20_000)]
    )


def test_late_readings_update_count_until_window_state_expires(spark, feed, work):
    def ingest_and_count(*seconds, first_seq):
        feed.add_readings(*make_readings_at_seconds(*seconds), first_seq=first_seq)
        return allowed_lateness_counts(spark, feed.path, work, pace=LIVE_PACE).drop(
            "sensor_id"
        )

    assert_same_rows(ingest_and_count(1, 14.998, first_seq=1), [])
    assert_same_rows(ingest_and_count(2, 14.999, first_seq=3), [(10_000, 2, "first")])
    corrected_df = ingest_and_count(3, 19.999, 4, first_seq=5)
    assert_same_rows(corrected_df, [(10_000, 2, "first"), (10_000, 3, "update")])
    open_windows_df = read_state(work, "corrected_counts", "open_windows")
    assert_same_rows(open_windows_df.select("window_end_ms"), [(20_000,)])


def test_window_with_many_late_readings(spark):
    readings_df = spark.range(25_002).selectExpr(
        "id AS seq", "'a' AS sensor_id", "if(id = 0, 16000L, 1L) AS ts_ms"
    )
    counts_df = lateness.corrected_counts(readings_df).filter("window_end_ms = 10000")
    expected = [(n, "first" if n == 1 else "update") for n in range(1, 25_002)]
    assert_same_rows(counts_df.select("reading_count", "kind"), expected)


def test_idle_sensor_state_expires(spark, feed, work):
    feed.add_readings(
        ("clock", 0, 1.0),
        ("silent", 1, 50.0),
        ("gone", 1, 50.0),
        ("clock", 2, 1.0),
        ("awake", 2, 50.0),
        ("clock", HOUR_MS + 1, 1.0),
        ("silent", HOUR_MS, 90.0),
        ("awake", HOUR_MS, 90.0),
    )
    alerts_df = alerts.jump_alerts_expiring(spark, feed.path, work)
    assert_same_rows(alerts_df, [(8, "awake", 90.0, 50.0)])
    sensors_df = read_state(work, "recent_jump_alerts", "by_sensor_id").select(
        "sensor_id"
    )
    assert_same_rows(sensors_df, [("awake",), ("clock",), ("silent",)])


def test_expiring_jump_alerts_scan_source_three_times(spark, feed, work):
    scan_count = spark.sparkContext.accumulator(0)
    count_scan = udf(lambda: scan_count.add(1) or True, "boolean").asNondeterministic()
    readings_df = stream_table(
        spark, feed.add_readings(("a", 0, 50.0)), "sensor_readings"
    )
    alerts.jump_alerts_expiring(
        spark, {"sensor_readings": readings_df.filter(count_scan())}, work
    )
    # One scan for the event-time clock and slice boundaries, one for the per-slice aggregates,
    # and one for the rows themselves.
    assert scan_count.value == 3


def test_event_time_persists_across_empty_batches_and_null_or_duplicate_seqs(
    spark, feed, work
):
    feed.add("sensor_readings", [(None, "a", 0, 10.0)])
    feed.add(
        "sensor_readings",
        [(1, "a", 1, 20.0), (1, "a", 1, 20.0), (2, "b", HOUR_MS + 1, 1.0)],
    )
    feed.add("sensor_readings", [])
    feed.add_readings(
        (None, DAY_MS, 1.0), ("b", None, 9.0), ("b", DAY_MS, None), first_seq=3
    )
    feed.add_readings(("a", 2, 40.0), ("a", 3, 80.0), first_seq=LONG_MAX - 1)
    alerts_df = alerts.jump_alerts_expiring(
        spark, feed.path, work, pace=Pace(files_per_batch=1)
    )
    assert_same_rows(alerts_df, [(LONG_MAX, "a", 80.0, 40.0)])


def test_live_windows_close_at_watermark_and_result_includes_late_rows(
    spark, feed, work
):
    feed.add_readings(("a", 0, 50.0), ("a", 9_000, 32.0), (None, 0, 1.0))
    feed.add_readings(("a", 4_999, 68.0), ("a", 10_000, 32.0), first_seq=4)
    pace = Pace(live=True, files_per_batch=1)
    windows.window_avg_celsius(spark, feed.path, work, pace=pace)
    assert_same_rows(
        work.read("celsius_means_live").drop("celsius_sum"), [("a", 5_000, 2, 15.0)]
    )

    feed.add_readings(
        ("a", 1, 212.0), ("a", 15_000, 32.0), ("a", 10**17, 32.0), first_seq=6
    )
    means_df = windows.window_avg_celsius(spark, feed.path, work, pace=pace)
    closed_windows_df = work.read("celsius_means_live").drop("celsius_sum")
    assert_same_rows(closed_windows_df, [("a", 5_000, 2, 15.0), ("a", 10_000, 1, 0.0)])
    expected_counts = [
        (5_000, 3),
        (10_000, 1),
        (15_000, 1),
        (20_000, 1),
        (10**17 + 5_000, 1),
    ]
    assert_same_rows(means_df.select("window_end_ms", "reading_count"), expected_counts)
    assert_same_rows(
        work.read("ignored_readings").select("seq", "reason"), [(3, "no_sensor_id")]
    )


def test_live_early_results_stop_at_watermark(spark, feed, work):
    feed.add_readings(("a", 27_500, 10.0), ("a", 29_000, 20.0), ("a", 30_000, 7.0))
    feed.add_readings(("b", 32_500, 1.0), first_seq=4)
    windows.early_window_results(
        spark, feed.path, work, pace=Pace(True, disorder_ms=1_000)
    )
    early_df = work.read("early_means_live")
    assert_same_rows(
        early_df.select(
            "window_end_ms", "tick_ms", "reading_count", "avg_temperature", "is_final"
        ),
        [
            (30_000, 28_000, 1, 10.0, False),
            (30_000, 29_000, 1, 10.0, False),
            (30_000, 30_000, 2, 15.0, True),
            (60_000, 31_000, 1, 7.0, False),
        ],
    )


def test_invalid_readings_are_quarantined_with_reason(spark, feed, work):
    feed.add_readings(
        (None, None, 1.0), ("a", None, 1.0), ("a", 0, float("nan")), ("a", 0, 212.0)
    )
    assert_same_rows(
        windows.window_avg_celsius(spark, feed.path, work), [("a", 5_000, 1, 100.0)]
    )
    assert_same_rows(
        work.read("ignored_readings").select("seq", "reason"),
        [(1, "no_sensor_id"), (2, "no_ts_ms"), (3, "no_finite_temperature")],
    )


def test_handles_extreme_timestamps_without_data_loss(spark, feed):
    feed.add_readings(("a", LONG_MIN, 1.0), ("a", LONG_MAX, 2.0), ("a", 0, 1.0))
    readings_df = filter_valid_readings(read_table(spark, feed.path, "sensor_readings"))
    counts_df = lateness.on_time_means(readings_df).select(
        "on_time_count", "late_count"
    )
    assert_same_rows(counts_df, [(1, 0), (1, 0), (0, 1)])
    assert early_means().of(readings_df).filter("is_final").count() == 3
    assert rising_alerts(readings_df).count() == 1


def test_dashboard_shows_zero_for_sensors_without_results(spark, feed, work):
    feed.add_readings(
        ("sensor_1", 10_000, -5.0), ("sensor_1", 9_999, 80.0), ("sensor_5", 0, 1.0)
    )
    windows.latest_window_max(spark, feed.path, work)
    dashboard_df = work.read("maximum_board")
    assert dashboard_df.columns == [f"sensor_{number}" for number in range(5)]
    assert_same_rows(dashboard_df, [(0.0, -5.0, 0.0, 0.0, 0.0)])


def test_text_file_words_are_counted_in_five_sliding_windows(spark, tmp_path, work):
    Path(tmp_path, "lines").mkdir()
    Path(tmp_path, "lines", "a.txt").write_bytes(b"a  b a \r\n\xff\n")
    counts_df = windows.sliding_word_count(spark, str(tmp_path / "lines"), work)
    expected = [("a", 2), ("", 1), ("b", 1), ("\ufffd", 1)]
    assert_same_rows(counts_df.select("word", "word_count"), 5 * expected)

    Path(tmp_path, "lines", "b.txt").write_bytes(b"\r\n \t\nb\rb\n")
    totals_df = windows.text_word_count(spark, str(tmp_path / "lines"), work)
    expected = [("a", 10), ("", 10), ("b", 15), ("\ufffd", 5)]
    assert_same_rows(totals_df.select("word", "total_count"), expected)
    assert_same_rows(totals_df.filter("word = 'a'"), [("a", 10, 5, 2)])


@pytest.mark.parametrize("level, expected", [("Low", [(1,), (4,)]), ("High", [(2,)])])
def test_fire_alerts_use_configured_smoke_level(spark, feed, level, expected):
    feed.add_readings(
        ("a", 1, 101.0), ("a", 2, 102.0), ("a", 5, 100.0), ("b", 6, 103.0)
    )
    feed.add("smoke_samples", [(1, None, 2, 1.0), (2, None, 2, 9.0), (3, None, 4, 3.0)])
    assert_same_rows(
        alerts.fire_alerts(spark, feed.path, level=level).select("seq"), expected
    )


def test_accepts_switches_as_list(spark, feed, work):
    switches = [("a", 0, 10_000), ("a", 5, 1)]
    feed.add_readings(("a", -1, 1.0), ("a", 0, 1.0), ("b", 1, 1.0))
    alerts.switch_gated_readings(spark, feed.path, work, switches=switches)
    feed.add_readings(("a", 9_999, 1.0), ("a", 10_000, 1.0), first_seq=4)
    filtered_df = alerts.switch_gated_readings(
        spark, feed.path, work, switches=switches
    )
    assert_same_rows(filtered_df.select("seq"), [(2,), (4,)])
    events_df = spark.read.parquet(
        (work.progress("gated_readings") / "events.parquet").path
    )
    assert events_df.filter("last_open_ms IS NOT NULL").count() == 2


def test_accepts_rules_as_list(spark, feed):
    feed.add_readings(
        ("a", 0, 10.0), ("a", 1, 5.0), ("b", 0, 1.0), ("b", 1, 4.0), ("b", 2, 16.1)
    )
    alerts_df = alerts.dynamic_threshold_alerts(spark, feed.path, rules=[("a", 0.4)])
    assert_same_rows(alerts_df.select("seq", "threshold"), [(2, 0.4), (5, 4.0)])


def test_late_rule_applies_to_previously_ingested_readings(spark, feed, work):
    now = 3 * DAY_MS

    def add_rules(*rules):
        feed.add(
            "sensor_controls",
            [(ts, "a", ts, "threshold", None, value) for ts, value in rules],
        )

    add_rules((1, 9.0), (2, 1.5))
    feed.add_readings(("a", now - 9_000, 1.0), ("a", now - 8_000, 2.0), ("a", now, 2.5))
    alerts_df = alerts.dynamic_threshold_alerts(spark, feed.path, work, pace=LIVE_PACE)
    assert_same_rows(alerts_df.select("seq", "threshold"), [(2, 1.5)])

    add_rules((now - 1, 1.2))
    feed.add_readings(("a", now + 6_000, 2.5), first_seq=4)
    alerts_df = alerts.dynamic_threshold_alerts(spark, feed.path, work, pace=LIVE_PACE)
    assert_same_rows(alerts_df.select("seq", "threshold"), [(2, 1.5), (3, 1.2)])
