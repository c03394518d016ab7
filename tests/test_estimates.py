"""Tests that approximate percentiles are within rank tolerance and other aggregates are exact."""

import math
import random
import statistics
from collections import defaultdict

import pytest

from gaugeworks.functions.times import HOUR_MS
from gaugeworks.plans.alerts import dynamic_threshold_alerts, threshold_calibration
from gaugeworks.plans.dashboard import sensor_summary_approx
from gaugeworks.plans.lateness import arrival_delay_quantiles
from tests.support.feeding import InputFeeder

READING_COUNTS_BY_SENSOR = {
    "busy": 30_000,
    "usual": 1_500,
    "just_enough": 101,
    "too_few": 100,
    "pair": 2,
    "": 1,
}


def generate_readings(seed):
    rng = random.Random(seed)
    sensors = [
        sensor
        for sensor, count in READING_COUNTS_BY_SENSOR.items()
        for _ in range(count)
    ]
    rng.shuffle(sensors)
    for seq, sensor in enumerate(sensors):
        delay_micros = int(rng.lognormvariate(14, 2)) - 300_000
        temperature = rng.lognormvariate(4, 0.2)
        ts_ms = seq * 200
        yield seq, sensor, ts_ms, temperature, None, ts_ms * 1000 + delay_micros


@pytest.fixture(scope="module")
def readings():
    return list(generate_readings(seed=1))


@pytest.fixture(scope="module")
def source(spark, readings, tmp_path_factory):
    feed = InputFeeder(tmp_path_factory.mktemp("estimates"))
    for part in range(4):
        feed.add("sensor_readings", readings[part::4])
    return feed.add_readings(("busy", 0, math.nan), ("busy", None, 1e9), first_seq=-9)


def is_within_rank_tolerance(estimate, values, quantile, tolerance):
    sorted_values = sorted(values)
    low, high = (
        math.ceil(round((quantile + sign * tolerance) * len(values), 9))
        for sign in (-1, 1)
    )
    return sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def group_temperatures_by_sensor(readings):
    by_sensor = defaultdict(list)
    for _, sensor, _, temperature, *_ in readings:
        by_sensor[sensor].append(temperature)
    return by_sensor


def test_sensor_summaries(spark, source, readings):
    summaries = sensor_summary_approx(spark, source).collect()
    by_sensor = group_temperatures_by_sensor(readings)
    assert len(summaries) == len(READING_COUNTS_BY_SENSOR)
    for sensor, count, mean, minimum, maximum, median, p95 in summaries:
        values = by_sensor[sensor]
        assert (count, minimum, maximum) == (len(values), min(values), max(values))
        assert mean == pytest.approx(statistics.fmean(values), rel=1e-9)
        assert is_within_rank_tolerance(
            median, values, 0.5, 0.01
        ) and is_within_rank_tolerance(p95, values, 0.95, 0.01)


def test_arrival_delays(spark, source, readings):
    delays_by_hour = defaultdict(list)
    for _, _, ts_ms, _, _, arrival_micros in readings:
        arrival_ms = arrival_micros // 1000
        delays_by_hour[arrival_ms - arrival_ms % HOUR_MS].append(arrival_ms - ts_ms)
    hourly_stats = arrival_delay_quantiles(spark, source).collect()
    assert len(hourly_stats) == len(delays_by_hour) > 1
    for hour, *exact_stats, p50, p95, p99 in hourly_stats:
        delays = delays_by_hour[hour]
        over_limit_counts = [
            sum(delay > limit for delay in delays) for limit in (5_000, 60_000)
        ]
        assert exact_stats == [len(delays), *over_limit_counts, max(delays)]
        for estimate, quantile in ((p50, 0.5), (p95, 0.95), (p99, 0.99)):
            assert is_within_rank_tolerance(estimate, delays, quantile, 0.001)


def test_fitted_thresholds_generalize_to_holdout_data(
    spark, source, readings, feed, work
):
    fits = threshold_calibration(spark, source, work).collect()
    by_sensor = group_temperatures_by_sensor(readings)
    assert {fit.sensor_id for fit in fits if not fit.fitted} == {"too_few", "pair", ""}
    for sensor, step_count, is_fitted, threshold in fits:
        values = by_sensor[sensor]
        ratios = [current / previous for previous, current in zip(values, values[1:])]
        assert step_count == len(ratios)
        assert (
            is_within_rank_tolerance(threshold, ratios, 0.99, 0.005)
            if is_fitted
            else threshold == 4.0
        )

    holdout_path = feed.add("sensor_readings", generate_readings(seed=2))
    sources = {"sensor_readings": holdout_path, "sensor_controls": work.folder.path}
    alert_count = (
        dynamic_threshold_alerts(spark, sources).filter("sensor_id = 'busy'").count()
    )
    assert 0.007 < alert_count / READING_COUNTS_BY_SENSOR["busy"] < 0.013
