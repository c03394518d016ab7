"""Tests for rising-temperature alerts against a row-by-row reference timer implementation."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

import pytest

from gaugeworks import Pace
from gaugeworks.operators import rising
from gaugeworks.plans.alerts import rising_alerts, rising_alerts_wall_clock
from gaugeworks.plans.common_sql import READINGS_CTE
from gaugeworks.sources.inputs import literal_table
from tests.support.comparing import assert_same_rows, to_sorted_rows, run_sql

READINGS_SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double"


def reference_rising_alerts(readings, hold_ms=1_000):
    alerts = []
    sorted_readings = sorted(
        (sensor, ts, seq, temperature) for seq, sensor, ts, temperature in readings
    )
    for sensor, series in groupby(sorted_readings, key=lambda reading: reading[0]):
        deadline_ms = previous_temperature = None
        for _, ts_ms, _, temperature in series:
            if deadline_ms is not None and deadline_ms <= ts_ms:
                alerts.append((sensor, deadline_ms))
                deadline_ms = None
            if not previous_temperature or temperature < previous_temperature:
                deadline_ms = None
            elif temperature > previous_temperature and deadline_ms is None:
                deadline_ms = ts_ms + hold_ms
            previous_temperature = temperature
        if deadline_ms is not None:
            alerts.append((sensor, deadline_ms))
    return alerts


def generate_random_walk_readings(seed, count=1_500):
    """Generate series from noisy to monotonic, with duplicate timestamps, gaps and zero crossings."""
    rng, readings = random.Random(seed), []
    for sensor, drop_probability in {
        "jittery": 0.3,
        "steady": 0.02,
        "ever_rising": 0.0,
    }.items():
        ts_ms, temperature = -20_000, -30.0
        for _ in range(count):
            ts_ms += rng.choice(
                [
                    0,
                    0,
                    1,
                    7,
                    50,
                    300,
                    500,
                    999,
                    1_000,
                    1_001 if drop_probability else 998,
                ]
            )
            temperature += (
                -2 if rng.random() < drop_probability else rng.choice([0, 1, 1])
            )
            readings.append((len(readings), sensor, ts_ms, temperature))
    return readings


def test_rising_alerts_match_reference_implementation(spark, tables):
    valid_readings_sql = (
        f"WITH {READINGS_CTE} SELECT seq, sensor_id, ts_ms, temperature FROM readings"
    )
    expected = [
        (
            sensor,
            alert_ms,
            f"Temperature of sensor {sensor} monotonically increased for 1 second",
        )
        for sensor, alert_ms in reference_rising_alerts(
            to_sorted_rows(run_sql(valid_readings_sql, tables))
        )
    ]
    assert_same_rows(rising_alerts(spark, tables), expected)


@pytest.mark.parametrize(
    "block_ms, hold_ms", [(1_000, 1_000), (3_500, 1_000), (60_000, 2_500)]
)
def test_timers_span_time_block_boundaries(
    spark, cut_small_keys, monkeypatch, block_ms, hold_ms
):
    monkeypatch.setattr(rising, "BLOCK_MS", block_ms)
    readings = generate_random_walk_readings(seed=block_ms)
    alerts_df = rising.rising_alerts(
        literal_table(spark, readings, READINGS_SCHEMA), hold_ms
    )
    assert_same_rows(
        alerts_df.select("sensor_id", "alert_ms"),
        reference_rising_alerts(readings, hold_ms),
    )


def test_timer_and_temperature_state_is_restored_after_restart(spark, feed, work):
    readings = sorted(
        generate_random_walk_readings(seed=5, count=200),
        key=lambda row: row[2] + row[0] * 37 % 4_000,
    )
    for start in range(0, len(readings), 300):
        feed.add("sensor_readings", readings[start : start + 300])
        partial_df = rising_alerts(spark, feed.path, work, pace=Pace(live=True))
        assert_same_rows(
            partial_df.select("sensor_id", "alert_ms"),
            reference_rising_alerts(readings[: start + 300]),
        )
    alerts_df = rising_alerts(spark, feed.path, work)
    assert_same_rows(
        alerts_df.select("sensor_id", "alert_ms"), reference_rising_alerts(readings)
    )


def test_wall_clock_alerts_fire_for_trailing_rises_in_backlog(spark, feed):
    series = {
        "up": [1, 2, 2],
        "down": [1, 2, 1],
        "again": [2, 1, 3],
        "zero": [0, 5],
        "one": [4],
    }
    readings = [
        (sensor, 0, float(value))
        for sensor, values in series.items()
        for value in values
    ]
    start_ms = time.time() * 1000
    alerts = rising_alerts_wall_clock(spark, feed.add_readings(*readings)).collect()
    assert sorted(alert.sensor_id for alert in alerts) == ["again", "up"]
    assert all(
        start_ms < alert.alert_ms - 1_000 < time.time() * 1000 for alert in alerts
    )


def test_later_temperature_drop_cancels_wall_clock_timer(spark, feed, work):
    feed.add_readings(("a", 0, 1.0), ("a", 0, 2.0), ("b", 0, 1.0), ("b", 0, 2.0))
    first_run_df = rising_alerts_wall_clock(
        spark, feed.path, work, hold_ms=10**7, pace=Pace(live=True)
    )
    assert first_run_df.isEmpty()
    second_run_ms = time.time() * 1000
    feed.add_readings(("a", 0, 1.5), ("b", 0, 3.0), first_seq=5)
    (alert,) = rising_alerts_wall_clock(spark, feed.path, work, hold_ms=10**7).collect()
    assert alert.sensor_id == "b" and alert.alert_ms < second_run_ms + 10**7


def test_wall_clock_alert_fires_without_further_input(spark, feed, work):
    feed.add_readings(("a", 0, 1.0), ("a", 0, 2.0))
    table = work.table("wall_clock_alerts")
    pace = Pace(live=True, every_seconds=0.2)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            rising_alerts_wall_clock, spark, feed.path, work, pace=pace
        )
        deadline = time.monotonic() + 120
        while not future.done() and time.monotonic() < deadline:
            if table.exists() and not table.read().isEmpty():
                break
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert_same_rows(table.read().select("sensor_id"), [("a",)])
