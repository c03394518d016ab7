"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from gaugeworks.microbatch.capture import IncrementalCapture
from gaugeworks.operators import controls, jumps
from gaugeworks.operators.readings import filter_valid_readings
from gaugeworks.plans import dashboard, lateness, replication, running, topics
from gaugeworks.sources.folders import BatchId
from gaugeworks.sources.inputs import read_table
from gaugeworks.sources.tables import AppendTable
from tests.support.stated import JOBS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job", [running.cyclic_sensor_numbers, lateness.marker_watermark]
)
def test_global_ordering_avoids_single_partition(spark, tables, plan_of, job):
    plan = plan_of(job(spark, tables))
    assert "SinglePartition" not in plan and "Join" not in plan
    # One shuffle for the rows and two for their much smaller partial aggregates.
    assert count_plan_nodes(plan, "Exchange") == 3


def test_small_groups_share_one_shuffle_for_window_and_aggregation(
    spark, tables, plan_of
):
    fitted_df = jumps.fitted_thresholds(
        filter_valid_readings(read_table(spark, tables, "sensor_readings"))
    )
    assert count_plan_nodes(plan_of(fitted_df), "Exchange") == 1


def test_readings_are_not_joined_with_switches(spark, tables, plan_of, cut_small_keys):
    readings_df = filter_valid_readings(read_table(spark, tables, "sensor_readings"))
    switches_df = controls.switch_controls(read_table(spark, tables, "sensor_controls"))
    plan = plan_of(controls.gated(readings_df, switches_df))
    assert "Join" not in plan and "Python" not in plan
    assert "EqualTo(kind,switch)" in plan and "location" not in plan


def test_payload_is_parsed_once(spark, tables, plan_of):
    assert plan_of(JOBS["post_term_counts"](spark, tables)).count("parseJson") == 1


def test_delivery_report_prunes_payload_column(spark, tables, plan_of):
    assert "record_value" not in plan_of(topics.topic_delivery_report(spark, tables))


def test_offset_and_range_filters_are_pushed_down(spark, tables, plan_of):
    assert "LessThan(record_offset," in plan_of(topics.topic_replay(spark, tables))
    series_plan = plan_of(dashboard.panel_selected_series(spark, tables))
    assert (
        "In(sensor_id" in series_plan
        and "GreaterThan(reading_timestamp," in series_plan
    )


def test_cursor_filter_is_pushed_down(spark, tables, work, plan_of):
    source_df = read_table(spark, tables, "db_readings")
    capture = IncrementalCapture(
        work, "c", ["reading_timestamp", "reading_id"], work.files("c"), lambda x: x
    )
    capture.poll(source_df)
    assert "Or(GreaterThan(reading_timestamp," in plan_of(capture.pending(source_df))


def test_keyed_table_is_not_shuffled_after_small_upsert(spark, work, plan_of):
    table = work.keyed_table("latest", ["id"])
    for batch, size in enumerate((1_000, 3)):
        table.write(
            spark.range(size).selectExpr("id", "-id AS value"), BatchId("test", batch)
        )
    plan = plan_of(table.read())
    assert (
        count_plan_nodes(plan, "BroadcastHashJoin") == 2
        and count_plan_nodes(plan, "Exchange") == 1
    )


def test_version_and_mean_tables_scan_initial_load_once(spark, feed, work, plan_of):
    for reading_id in (1, 2):
        feed.add("db_readings", [(reading_id, None, reading_id, 0.5, None, "s")])
        replication.database_to_dashboard(spark, feed.path, work)
    for table_name in ("last_versions", "bucket_means"):
        plan = plan_of(work.read(table_name))
        # One scan each for the initial load, the later commit's keys, and that commit's rows.
        assert count_plan_nodes(plan, "Scan parquet") == 3 and "Aggregate" not in plan


def test_first_and_late_readings_cache_is_materialized_before_write(
    spark, feed, plan_of, monkeypatch
):
    original_write, plans = AppendTable.write, []

    def explain_and_write(table, df, batch):
        if "first_in_window" in table.root.path:
            plans.append(plan_of(df))
        original_write(table, df, batch)

    monkeypatch.setattr(AppendTable, "write", explain_and_write)
    lateness.window_first_on_time(spark, feed.add_readings(("a", 0, 1.0)))
    # A cached adaptive plan is final once it has run. Materializing it before the write keeps
    # the first and late branches from racing to populate the cache.
    assert "InMemoryRelation" in plans[0] and "isFinalPlan=true" in plans[0]
