"""Tests for JDBC tables, using Spark's embedded Derby as an in-process, in-memory database."""

import uuid

import pytest
from pyspark.sql.functions import spark_partition_id

from gaugeworks import Workspace
from gaugeworks.plans import feeds, loads, loads_sql, replication
from gaugeworks.sources.folders import BatchId
from gaugeworks.sources.inputs import literal_table
from gaugeworks.sources.schemas import DB_READINGS
from tests.support.comparing import assert_same_rows, assert_same_table, run_sql
from tests.support.feeding import InputFeeder


@pytest.fixture
def database(spark, tmp_path) -> Workspace:
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Workspace(spark, str(tmp_path / "beside_database"), database=url)


def readings(spark, *rows):
    records = [
        (key, None, f"2024-03-05T00:00:0{second}Z", 0.5, text)
        for key, second, text in rows
    ]
    return literal_table(spark, records, DB_READINGS)


def test_append_is_idempotent(spark, database):
    table = database.table("numbers")
    for batch in (0, 0, 1):
        table.write(spark.range(batch * 50, batch * 50 + 50), BatchId("test", batch))
    assert_same_rows(table.read(), [(number,) for number in range(100)])
    assert table.read().rdd.getNumPartitions() > 1


def test_upsert_creates_table_and_keeps_latest_version(spark, database):
    table = database.keyed_table("latest", ["name"], version="seq")
    batches = [
        [("a", 1, "x"), ("b", 5, "y"), ("b", 4, "old")],
        [("a", 2, None), ("b", 3, "older")],
    ]
    for batch_number, rows in enumerate(batches):
        changes_df = literal_table(spark, rows, "name string, seq int, note string")
        table.write(changes_df, BatchId("test", batch_number))
    assert_same_rows(table.read(), [("a", 2, None), ("b", 5, "y")])


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError):
        database.table("readings; DROP TABLE readings")


def test_all_loads_write_to_database(spark, sample, database):
    report_df = loads.run_all_feeds(spark, str(sample), database)
    assert_same_table(report_df, run_sql(loads_sql.RUN_ALL_FEEDS, sample))
    updated_df = loads.reading_update_by_key(spark, str(sample), database)
    assert_same_table(updated_df, run_sql(loads_sql.READING_UPDATE_BY_KEY, sample))


def test_jobs_in_separate_workspaces_append_to_same_table(spark, database, tmp_path):
    for seq in (1, 2):
        source = InputFeeder(tmp_path / f"in_{seq}").add_readings(
            ("a", 7, 212.0), first_seq=seq
        )
        output = Workspace(
            spark, str(tmp_path / f"out_{seq}"), database=database.database
        )
        feeds.celsius_feed(spark, source, output)
    assert_same_rows(
        database.read("celsius_feed"), [(1, "a", 7, 100.0), (2, "a", 7, 100.0)]
    )


def test_rows_updated_in_place_are_recaptured(spark, database, work):
    source = database.keyed_table("db_readings", ["reading_id"])
    source.write(readings(spark, (1, 1, "a"), (2, 2, None)), BatchId("test"))
    replication.capture_by_time_and_id(spark, database.database, work)
    for _ in range(2):
        loads.reading_mark_updated(spark, database.database, database)
    captured_df = replication.capture_by_time_and_id(spark, database.database, work)
    assert_same_rows(
        captured_df.select("poll", "reading_id", "reading_description"),
        [(1, 1, "a"), (1, 2, None), (2, 1, "__UPDATED__a"), (2, 2, "__UPDATED__")],
    )


def test_keyed_table_read_is_partitioned_by_key_range(spark, database):
    table = database.keyed_table("replica", ["id"], version="change_seq")
    table.load(
        spark.range(160).selectExpr("bigint(NULL) AS change_seq", "id"), BatchId("test")
    )
    partition_counts_df = table.read().groupBy(spark_partition_id()).count()
    assert partition_counts_df.count() == 16


def test_supports_long_string_keys(spark, database):
    workspace = Workspace(
        spark, database.folder.path, database=database.database, key_length=2_000
    )
    table = workspace.keyed_table("latest", ["name"])
    table.write(literal_table(spark, [("x" * 1_500,)], "name string"), BatchId("test"))
    assert_same_rows(table.read(), [("x" * 1_500,)])


def test_full_database_capture_replicates_to_database(spark, database, work):
    database.table("db_readings").write(
        readings(spark, (1, 1, "a"), (2, 2, None)), BatchId("test")
    )
    replication.capture_tables_to_topics(spark, database.database, work, prefix="all_")
    replica_df = replication.replica_from_topic(
        spark, work.folder.path, database, topic="all_db_readings"
    )
    assert_same_rows(
        replica_df.select("reading_id", "reading_description"), [(1, "a"), (2, None)]
    )
