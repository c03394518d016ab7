"""Tests for file-backed tables: atomic writes, idempotency, merges, compaction and cleanup."""

import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from gaugeworks import Workspace
from gaugeworks.operators.merges import get_new_rows, get_updated_rows
from gaugeworks.plans.feeds import sensor_id_tokens
from gaugeworks.plans.running import last_temperature_table, running_sums
from gaugeworks.plans.windows import window_avg_mergeable
from gaugeworks.sources.folders import BatchId, CommitConflict, CommitLog, Folder
from gaugeworks.sources.inputs import literal_table, read_table
from gaugeworks.sources.scratch import ScratchSpace
from gaugeworks.sources.tables import UpsertTable, MergeOnReadTable
from tests.support.comparing import assert_same_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_table(spark, rows, "id bigint, value string")


def test_batch_writes_are_idempotent_per_writer(work, pairs):
    table = work.files("log")
    table.write(pairs((1, "a")), BatchId("one", 5))
    table.write(pairs((2, "again")), BatchId("one", 5))
    work.files("log").write(pairs((3, "older")), BatchId("one", 4))
    table.write(pairs((4, "b")), BatchId("two", 0))
    assert_same_rows(table.read(), [(1, "a"), (4, "b")])


def test_failed_write_leaves_table_unchanged(spark, work, pairs):
    table = work.snapshot("state")
    table.write(pairs((1, "kept")))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "id", "string(assert_true(id < 7)) AS value"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.write(failing_df)
    assert_same_rows(table.read(), [(1, "kept")])


def test_concurrent_write_raises_commit_conflict(work):
    commit_log = CommitLog(work.folder / "notes")
    concurrent_log = CommitLog(work.folder / "notes")

    def write_with_concurrent_commit(folder, previous):
        concurrent_log.add(lambda *_: {"by": "them"})
        return {"by": "us"}

    with pytest.raises(CommitConflict):
        commit_log.add(write_with_concurrent_commit)
    assert commit_log.latest().note["by"] == "them"


def test_purge_removes_only_versions_from_current_run(work, pairs):
    work.snapshot("state").write(pairs((1, "earlier run")))
    table = work.snapshot("state")
    table.write(pairs((2, "replaced")))
    old_snapshot_df = table.read()
    table.write(pairs((3, "current")))
    assert_same_rows(old_snapshot_df, [(2, "replaced")])
    table.purge()
    assert table.commits.numbers() == [0, 2]
    assert [Path(path).name for path in work.superseded()] == ["commit_no=0"]


def test_jobs_resume_after_superseded_directories_are_deleted(spark, feed, work):
    for seq in range(3):
        feed.add_readings((f"sensor_{seq % 2}", 1, 32.0), first_seq=seq)
        sums_df = running_sums(spark, feed.path, work)
        latest_df = last_temperature_table(spark, feed.path, work)
        superseded_paths = work.superseded()
        assert len(superseded_paths) == (4 if seq else 0)
        for path in superseded_paths:
            shutil.rmtree(path)
    assert_same_rows(sums_df.select("seq", "ts_sum"), [(0, 1), (1, 1), (2, 2)])
    assert_same_rows(latest_df.select("seq"), [(1,), (2,)])


def test_upsert_replaces_entire_rows_including_nulls(work, pairs):
    table = work.keyed_table("latest", ["id"])
    table.write(pairs((1, "a"), (2, "b"), (3, "c")), BatchId("load", 0))
    table.write(pairs((1, None), (4, "d")), BatchId("load", 1))
    assert_same_rows(table.read(), [(1, None), (2, "b"), (3, "c"), (4, "d")])
    assert_same_rows(
        table.read_before(BatchId("load", 1)), [(1, "a"), (2, "b"), (3, "c")]
    )


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, work):
    table = work.keyed_table("latest", ["id"], version="version")
    for rows in (
        [(1, None, 0.5), (2, 7, None), (2, 6, 6.5)],
        [(1, -1, 1.5), (2, 3, 3.5)],
    ):
        table.write(literal_table(spark, rows, "id int, version bigint, value double"))
    assert_same_rows(table.read(), [(1, -1, 1.5), (2, 7, None)])


def test_existing_versions_are_still_compared_after_enabling_replace_mode(spark, work):
    for row, replacing in [((1, 7), False), ((1, 3), False), ((2, 1), True)]:
        table = UpsertTable(work.folder / "latest", ["id"], "version", replacing)
        table.write(literal_table(spark, [row], "id int, version bigint"))
    assert_same_rows(table.read(), [(1, 7), (2, 1)])


def test_small_writes_are_compacted(work, pairs, monkeypatch):
    monkeypatch.setattr(MergeOnReadTable, "MERGE_AFTER", 2)
    table = work.keyed_table("latest", ["id"])
    snapshots = []
    for batch_no in range(9):
        table.write(pairs((batch_no % 4, str(batch_no))), BatchId("load", batch_no))
        snapshots.append(table.read())
    assert_same_rows(snapshots[4], [(0, "4"), (1, "1"), (2, "2"), (3, "3")])

    monkeypatch.setattr("gaugeworks.sources.tables.READER_GRACE_SECONDS", 0)
    table.write(pairs((1, "9")), BatchId("load", 9))
    assert_same_rows(table.read(), [(0, "8"), (1, "9"), (2, "6"), (3, "7")])
    # The first nine writes are compacted into one commit; the last remains a separate commit.
    assert len(table.commits.numbers()) == 2 and table.superseded() == []


def test_tables_are_readable_by_name_from_another_session(spark, feed, work):
    for seq, temperature in enumerate((10.0, 30.0)):
        feed.add_readings(("a", 0, temperature), first_seq=seq)
        window_avg_mergeable(spark, feed.path, work)
        last_temperature_table(spark, feed.path, work)
    sensor_id_tokens(spark, feed.path, work)

    other_workspace = Workspace(spark.newSession(), work.folder.path)
    assert_same_rows(
        other_workspace.read("temperature_means"), [("a", 15_000, 2, 40.0, 20.0)]
    )
    assert_same_rows(other_workspace.read("last_temperatures"), [(1, "a", 0, 30.0)])
    assert_same_rows(
        other_workspace.read("sensor_id_tokens"), [(0, 0, "a"), (1, 0, "a")]
    )
    with pytest.raises(FileNotFoundError):
        other_workspace.read("never_written")


def test_empty_partitioned_table_preserves_schema(work, pairs):
    table = work.files("divided", partition_by=["id"])
    table.write(pairs())
    assert table.read().dtypes == pairs().dtypes and table.read().isEmpty()


def test_input_can_be_partitioned_by_schema_column(spark, tmp_path):
    payments_df = literal_table(
        spark, [("007", 1.5), ("b", 2.5)], "id string, amount double"
    )
    payments_df.write.partitionBy("id").parquet(str(tmp_path / "payments.parquet"))
    assert_same_rows(
        read_table(spark, str(tmp_path), "payments"), [("007", 1.5), ("b", 2.5)]
    )


def test_updates_never_insert_and_inserts_never_update(spark, pairs):
    target_df = pairs((1, "a"), (2, "b"))
    rows = [(1, "x", 1), (1, None, 2), (3, "y", 3)]
    changes_df = literal_table(spark, rows, "id bigint, value string, n int")
    assert_same_rows(
        get_updated_rows(target_df, changes_df, ["id"], ["value"], ["n"]), [(1, None)]
    )
    assert_same_rows(
        get_new_rows(pairs((2, "x"), (3, "y")), target_df, ["id"]), [(3, "y")]
    )


def test_remove_hides_rows_and_physically_deletes_only_current_run_files(
    spark, work, pairs
):
    def read_ids_on_disk():
        return spark.read.parquet(table.root.path).select("id")

    Workspace(spark, work.folder.path).files("log").write(pairs((1, "old"), (2, None)))
    table = work.files("log")
    table.write(pairs((3, "old"), (4, "kept")))
    table.write(pairs((5, "untouched")))
    for _ in range(2):
        table.remove(col("value") == "old")
    assert table.commits.numbers() == [0, 1, 2, 3]
    assert_same_rows(table.read(), [(2, None), (4, "kept"), (5, "untouched")])
    assert_same_rows(read_ids_on_disk(), [(1,), (2,), (2,), (4,), (5,)])
    (previous_run_file,) = work.superseded()
    Path(previous_run_file).unlink()
    assert_same_rows(read_ids_on_disk(), [(2,), (4,), (5,)])


def test_outlier_lookup_reads_only_its_range_partition(work, pairs):
    table = work.spanned_table("seen", "id", width=10)
    table.write(pairs(*((key, None) for key in range(0, 100, 5))), BatchId("job", 0))
    table.write(pairs((96, "of the same batch")), BatchId("job", 1))
    pruned_df = table.read_before(BatchId("job", 1), near=pairs((1, None), (99, None)))
    assert_same_rows(pruned_df.select("id"), [(0,), (5,), (90,), (95,)])


def test_scratch_tables_append_by_name_and_are_deleted_on_context_exit(spark, pairs):
    with ScratchSpace(spark) as scratch:
        scratch.keep(pairs((1, "a")), "both")
        scratch_df = scratch.keep(pairs((2, "b")), "both")
        assert_same_rows(scratch_df, [(1, "a"), (2, "b")])
    assert not any(Folder(spark, path).exists() for path in scratch_df.inputFiles())
