"""Jobs produce the same result regardless of micro-batch boundaries and restarts."""

import pytest

from gaugeworks import Pace
from tests.support.comparing import assert_same_table, run_sql
from tests.support.feeding import load, pieces
from tests.support.stated import JOBS, REFERENCE_SQL

pytestmark = pytest.mark.usefixtures("cut_small_keys")

ARRIVAL_ORDER_COLUMNS = {
    "db_changes": "change_seq",
    "db_readings": "reading_id",
    "topic_records": None,
}


def load_arrival_batches(tables, table, num_batches):
    return pieces(
        load(tables, table), num_batches, ARRIVAL_ORDER_COLUMNS.get(table, "seq")
    )


@pytest.mark.parametrize(
    "name", ["smoke_levels", "window_min_max", "high_count_by_shard"]
)
def test_rerun_without_new_input_is_idempotent(spark, tables, work, name):
    JOBS[name](spark, tables, work)
    assert_same_table(
        JOBS[name](spark, tables, work), run_sql(REFERENCE_SQL[name], tables)
    )


@pytest.mark.parametrize("name", ["replica_upsert_sink", "reading_update_by_key"])
def test_redelivered_changes_do_not_overwrite_newer_changes(
    spark, tables, feed, work, name
):
    feed.add("db_readings", load(tables, "db_readings"))
    older_changes, newer_changes = load_arrival_batches(tables, "db_changes", 2)
    for batch in (older_changes, newer_changes, older_changes):
        feed.add("db_changes", batch)
    result_df = JOBS[name](spark, feed.path, work, pace=Pace(files_per_batch=1))
    assert_same_table(result_df, run_sql(REFERENCE_SQL[name], tables))


@pytest.mark.parametrize("name", ["sliding_word_count", "topic_to_series_means"])
def test_records_are_deduplicated_regardless_of_arrival_order(
    spark, tables, feed, work, name
):
    records = load(tables, "topic_records").sort_by([("record_offset", "descending")])
    third = len(records) // 3
    for overlapping_batch in (records[: 2 * third], records[third:]):
        result_df = JOBS[name](
            spark, feed.add("topic_records", overlapping_batch), work
        )
    assert_same_table(result_df, run_sql(REFERENCE_SQL[name], tables))


@pytest.mark.parametrize(
    "name, controls",
    [
        ("fire_alerts", "smoke_samples"),
        ("switch_gated_readings", "sensor_controls"),
        ("dynamic_threshold_alerts", "sensor_controls"),
    ],
)
def test_backlog_waits_for_late_arriving_control_records(
    spark, tables, feed, work, name, controls
):
    for batch in load_arrival_batches(tables, "sensor_readings", 2):
        feed.add("sensor_readings", batch)
    for batch in reversed(load_arrival_batches(tables, controls, 2)):
        feed.add(controls, batch)
    result_df = JOBS[name](spark, feed.path, work, pace=Pace(files_per_batch=1))
    assert_same_table(result_df, run_sql(REFERENCE_SQL[name], tables))


def test_open_windows_are_restored_after_restart(spark, tables, feed, work):
    job = JOBS["allowed_lateness_counts"]
    for batch in load_arrival_batches(tables, "sensor_readings", 3):
        job(spark, feed.add("sensor_readings", batch), work, pace=Pace(live=True))
    assert_same_table(
        job(spark, feed.path, work),
        run_sql(REFERENCE_SQL["allowed_lateness_counts"], tables),
    )


@pytest.mark.parametrize(
    "name",
    [
        "celsius_feed",
        "window_avg_celsius",
        "jump_alerts_expiring",
        "allowed_lateness_counts",
    ],
)
def test_job_can_start_with_empty_source_directory(spark, tables, feed, work, name):
    feed.folder("sensor_readings")
    expected = run_sql(REFERENCE_SQL[name], tables)
    assert_same_table(JOBS[name](spark, feed.path, work), expected[:0])
    feed.add("sensor_readings", load(tables, "sensor_readings"))
    assert_same_table(JOBS[name](spark, feed.path, work), expected)
