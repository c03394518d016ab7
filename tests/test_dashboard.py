"""Tests for dashboard panels, the stored series and the alert rule, using hand-computed results."""

import re
from itertools import count

import pytest

from gaugeworks.functions.times import MINUTE_MS
from gaugeworks.plans import dashboard
from tests.support.comparing import assert_same_rows


@pytest.fixture
def add_points(feed):
    """Return a function that appends (sensor, time in milliseconds, value) points to db_readings."""
    ids = count(1)

    def add(*points):
        rows = [
            (next(ids), None, round(ts_ms * 1000), value, None, sensor)
            for sensor, ts_ms, value in points
        ]
        return feed.add("db_readings", rows)

    return add


def test_range_end_is_inclusive_and_critical_threshold_is_exclusive(spark, add_points):
    source = add_points(("1", 5_000, 0.987), ("1", 5_000.001, 0.988))
    expected = [
        ("1", 5_000, 0.987, False),
        ("1", 10_000, 0.988, True),
        ("1", 15_000, 0.988, True),
    ]
    assert_same_rows(dashboard.panel_recent_max(spark, source), expected)


def test_median_interpolates_and_percentile_uses_nearest_rank(spark, add_points):
    source = add_points(
        *((str(n), 1, float(x)) for n in (20, 21) for x in range(1, n + 1))
    )
    summary_df = dashboard.panel_sensor_summary(spark, source).filter(
        "refresh_ms = 5000"
    )
    expected = [
        ("20", 20, 10.5, 10.5, 1.0, 20.0, 19.0),
        ("21", 21, 11.0, 11.0, 1.0, 21.0, 20.0),
    ]
    assert_same_rows(summary_df.drop("refresh_ms"), expected)


def test_bucket_end_is_exclusive_and_empty_buckets_stay_null(spark, add_points):
    source = add_points(
        ("1", -1, -0.01), ("1", 0, 0.25), ("1", 4_999.999, 0.75), (None, 0, 9.0)
    )
    filled_df = dashboard.panel_mean_filled(spark, source)
    assert (
        filled_df.count() == 2 * 72
        and filled_df.filter("point_count = 0").count() == 2 * 72 - 5
    )
    five_second_df = filled_df.filter("bucket_seconds = 5 AND mean_value IS NOT NULL")
    assert_same_rows(five_second_df, [("1", 5, -5_000, 1, -0.01), ("1", 5, 0, 2, 0.5)])
    heatmap_df = dashboard.panel_heat_grid(spark, source)
    assert_same_rows(heatmap_df, [(-5_000, -1, 1), (0, 5, 1), (0, 15, 1)])
    legend_df = dashboard.panel_series_legend(spark, source)
    assert_same_rows(legend_df, [("1", 2, 0.245, 0.5, -0.01, 0.5)])


def test_series_excludes_range_start_and_breaks_ties_by_id(spark, add_points):
    source = add_points(("1", 0, 0.1), ("1", 9, 0.2), ("1", 9, 0.3), ("1", 0.001, 0.4))
    add_points(("12", 60_000, 0.5))
    series_df = dashboard.panel_selected_series(spark, source).select(
        "position", "reading_id"
    )
    assert_same_rows(series_df, [(1, 4), (2, 2), (3, 3)])


def test_pressure_requires_integer_sensor_id_and_smoke_alert_requires_odd_code(
    spark, feed
):
    feed.add(
        "pressure_samples", [(1, 7.0, 0, 1), (2, 7.0, 4_999_999, 2), (3, 7.5, 0, 9)]
    )
    assert_same_rows(
        dashboard.panel_pressure_median(spark, feed.path), [(7, 0, 2, 1.5)]
    )
    feed.add("smoke_samples", [(1, 7, 5_000, None, -3), (2, 7, 5_000, 9.0, 2)])
    totals_df = dashboard.panel_smoke_totals(spark, feed.path)
    assert_same_rows(
        totals_df, [(7, refresh_ms, 1) for refresh_ms in range(5_000, 60_001, 5_000)]
    )


def test_alerts_on_sixth_consecutive_breach(spark, add_points):
    source = add_points(
        ("high", 0, 0.58), ("high", MINUTE_MS, 0.58), ("limit", 59_999, 0.57)
    )
    states = (
        dashboard.sustained_alerts(spark, source)
        .orderBy("sensor_id", "tick_ms")
        .collect()
    )
    expected = [*5 * ["pending"], "alerting", "no_data", *5 * ["ok"], "no_data"]
    assert [row.state for row in states] == expected and states[0].tick_ms == MINUTE_MS
