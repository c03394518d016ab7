"""Event-time rules match a single full run regardless of event lateness or batching."""

import random
from itertools import pairwise
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException

from gaugeworks import Pace, Workspace
from gaugeworks.functions.times import DAY_MS, HOUR_MS
from gaugeworks.operators.rising import rising_rule
from gaugeworks.plans import alerts
from gaugeworks.sources.inputs import literal_table
from tests.support.comparing import assert_same_rows, assert_same_table
from tests.support.feeding import InputFeeder
from tests.support.stated import JOBS
from tests.support.together import run_cases

RULE_JOBS = [
    "rising_alerts",
    "fire_alerts",
    "switch_gated_readings",
    "dynamic_threshold_alerts",
]


def generate_hour_boundary_events(seed):
    """Generate two days of events near hour boundaries, with gaps and one far-future timestamp."""
    rng = random.Random(seed)
    choice = rng.choice
    sensors = [f"s{i}" for i in range(12)]

    def random_ts():
        return rng.randrange(48) * HOUR_MS + rng.randrange(-4, 4) * 400

    readings = [
        (choice(sensors), random_ts(), choice([0.0, 50.0, 101.0, 300.0]))
        for _ in range(500)
    ]
    readings += [
        ("rising", ts_ms, 200.0 + ts_ms) for ts_ms in (random_ts() for _ in range(200))
    ]
    readings.insert(0, ("ahead", 4 * DAY_MS, 101.0))
    settings = ["switch", "threshold"], [500, 9 * HOUR_MS], [0.5, 2.0]
    commands = [
        (choice(sensors), random_ts(), *map(choice, settings)) for _ in range(120)
    ]
    smoke = [(1, random_ts(), choice([1.0, 9.0])) for _ in range(24)]
    tables = {
        "sensor_readings": readings,
        "sensor_controls": commands,
        "smoke_samples": smoke,
    }
    return {
        name: [(seq, *row) for seq, row in enumerate(rows)]
        for name, rows in tables.items()
    }


@pytest.fixture(scope="module")
def in_pieces_and_at_once(request, spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("pieces")

    def run_job(name):
        feeder = InputFeeder(tmp_dir / name / "source")
        output = str(tmp_dir / name / "output")
        # Keep later batches small so that most historical time ranges are not recomputed.
        for start, end in pairwise([0, 0.8, 0.9, 0.95, 1]):
            for table, rows in generate_hour_boundary_events(seed=3).items():
                feeder.add(table, rows[int(start * len(rows)) : int(end * len(rows))])
            result_df = JOBS[name](
                spark, feeder.path, output, pace=Pace(live=start != 0.9)
            )
        return result_df.toArrow(), JOBS[name](spark, feeder.path).toArrow()

    return run_cases(
        request, test_pieces_in_any_order_give_the_result_of_one_run, run_job
    )


@pytest.mark.parametrize("name", RULE_JOBS)
def test_pieces_in_any_order_give_the_result_of_one_run(in_pieces_and_at_once, name):
    incremental_result, full_result = in_pieces_and_at_once[name].result()
    assert len(full_result) > 20
    assert_same_table(incremental_result, full_result)


def test_late_event_retracts_alert_and_events_are_stored_once(spark, feed, work):
    feed.add_readings(("a", 0, 1.0), ("a", 100, 2.0))
    feed.add_readings(("ahead", 2 * DAY_MS, 1.0), ("a", HOUR_MS, 2.0), first_seq=3)
    feed.add_readings(("a", 200, 1.5), first_seq=5)
    alerts_df = alerts.rising_alerts(
        spark, feed.path, work, pace=Pace(files_per_batch=1)
    )
    assert_same_rows(alerts_df.select("alert_ms"), [(HOUR_MS + 1_000,)])
    log_df = (
        Workspace(spark, work.folder.path)
        .read("rising_alerts")
        .select("alert_ms", "change")
    )
    assert_same_rows(log_df, [(1_100, 1), (1_100, -1), (HOUR_MS + 1_000, 1)])
    events_df = spark.read.parquet(
        (work.progress("rising_alerts") / "events.parquet").path
    )
    assert_same_rows(events_df.select("seq"), [(seq,) for seq in range(1, 6)])


def test_stored_correction_is_replayed_after_changelog_write_failure(spark, feed, work):
    def run_job():
        return alerts.dynamic_threshold_alerts(
            spark, feed.path, work, rules=[("a", 2.0)]
        )

    feed.add_readings(("a", 0, 1.0), ("a", 5 * HOUR_MS, 3.0))
    run_job()
    feed.add_readings(("a", HOUR_MS, 2.5), first_seq=3)
    failing_log = Mock(**{"write.side_effect": OSError("made-up outage")})
    with patch.object(work, "table", return_value=failing_log), pytest.raises(
        PySparkException
    ):
        run_job()
    assert_same_rows(run_job().select("seq", "previous_temperature"), [(3, 1.0)])


def test_new_reading_recomputes_only_hours_between_nearest_temperature_drops(spark):
    def summarize(rows):
        schema = "seq bigint, sensor_id string, ts_ms bigint, temperature double"
        return rule.outline(literal_table(spark, [(0, *row) for row in rows], schema))

    rule, falling_hours = rising_rule(), {1, 3, 7, 8}
    history = [
        (sensor, hour * HOUR_MS + step, -step if hour in falling_hours else step)
        for sensor in "ab"
        for hour in range(10)
        for step in (1, 2)
    ]
    spans = rule.spans(summarize(history), summarize([("a", 5 * HOUR_MS, 0.0)])).filter(
        "reopened"
    )
    assert_same_rows(
        spans.select("sensor_id", "ts_ms"), [("a", h * HOUR_MS) for h in range(3, 8)]
    )
