"""Sensor database load jobs: appends, upserts and updates to file-based or JDBC tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    lit,
    unix_millis,
    when,
)

from gaugeworks.functions.numbers import is_finite, long
from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.steps import BatchHandler, Outputs, Step, run_micro_batches
from gaugeworks.operators.envelopes import encode_block, decode_block
from gaugeworks.operators.merges import union_all, get_updated_rows
from gaugeworks.operators.ordered import with_row_number
from gaugeworks.operators.readings import smoke_alarm_checks
from gaugeworks.operators.screening import (
    Checks,
    filter_valid_rows,
    filter_rejected_rows,
)
from gaugeworks.operators.sensors import sensor_checks
from gaugeworks.session import run_concurrently
from gaugeworks.sources.folders import BatchId
from gaugeworks.sources.inputs import Source, read_table, stream_table
from gaugeworks.sources.tables import Sink
from gaugeworks.sources.workspace import Output, Workspace

UPDATE_MARKER = "__UPDATED__"

# The columns of a reading that a correction overwrites.
CORRECTED = ("reading_description", "reading_timestamp", "reading_value")


@dataclass(frozen=True)
class Load:
    """An incremental load from one source table to one sink, with its own checkpoint.

    ``count_skipped`` counts the rows of a micro-batch that ``handle`` doesn't apply.
    """

    name: str
    table: str
    target: Sink
    handle: BatchHandler
    count_skipped: Callable[[DataFrame], int]

    def run(
        self, source: Source, workspace: Workspace, pace: Pace, tally: bool = False
    ) -> dict[str, int]:
        """Process new input and return the total rows read and skipped by runs with ``tally`` set."""

        def handle_with_metrics(rows: DataFrame, step: Step) -> Outputs:
            count_tasks = [rows.count, partial(self.count_skipped, rows)]
            write_task = partial(step.write, self.handle(rows, step))
            rows_read, rows_skipped, _ = run_concurrently(
                rows.sparkSession, [*count_tasks, write_task]
            )
            step.note("rows_read", (step.value("rows_read") or 0) + rows_read)
            step.note("rows_skipped", (step.value("rows_skipped") or 0) + rows_skipped)
            return {}

        stream_df = stream_table(workspace.spark, source, self.table, pace)
        return run_micro_batches(
            stream_df,
            workspace,
            f"load_{self.name}",
            pace,
            handle_with_metrics if tally else self.handle,
        )


def sensor_info_upsert(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = BACKLOG
) -> DataFrame:
    """Upsert sensors into the ``sensor_info`` table.

    All columns are non-nullable. Rows containing a null go to ``sensor_info_rejected`` instead.
    """
    workspace = Workspace.of(spark, output)
    load = _build_sensor_info_load(workspace)
    load.run(source, workspace, pace)
    return load.target.read().drop("seq")


def pressure_upsert(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = BACKLOG
) -> DataFrame:
    """Upsert each sensor's last received pressure into the ``pressure`` table, even if it is null.

    Samples without a finite sensor id go to ``pressure_rejected``.
    """
    workspace = Workspace.of(spark, output)
    load = _build_pressure_load(workspace)
    load.run(source, workspace, pace)
    return load.target.read().select("sensor_id", "pressure")


def smoke_alert_publish(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = BACKLOG
) -> DataFrame:
    """Publish the sensor id of each smoke alarm to the ``smoke_alerts`` topic, without a key."""
    workspace = Workspace.of(spark, output)
    load = _build_smoke_alert_load(workspace)
    load.run(source, workspace, pace)
    return load.target.read().select(
        "seq", col("record_value").cast("string").alias("message")
    )


def reading_update_by_key(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    lowest_ids: int | None = None,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Apply corrections to existing rows of the ``readings`` table, ignoring unmatched keys.

    A row's latest change overwrites its description, timestamp and value, and sets ``updated``.
    ``lowest_ids`` limits the update to the N rows with the lowest ids.
    """
    workspace = Workspace.of(spark, output)
    _build_readings_load(workspace).run(source, workspace, pace.until_caught_up())
    load = _build_updates_load(workspace, lowest_ids)
    load.run(source, workspace, pace)
    return (
        load.target.read()
        .withColumn("updated", isnotnull("change_seq"))
        .drop("change_seq")
    )


def reading_mark_updated(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    load_time: str = "2024-03-06 00:00:00",
) -> DataFrame:
    """Set an update marker and the load time on every stored reading so CDC picks it up again.

    Rows are upserted into the ``db_readings`` table, which updates them in place if the source
    and output are the same database. ``load_time`` is in UTC unless it includes an offset.
    A rerun is a no-op unless its load time is later.
    """
    load_ts = datetime.fromisoformat(load_time)
    load_ts = load_ts if load_ts.tzinfo else load_ts.replace(tzinfo=timezone.utc)
    column_updates = {
        "reading_description": concat_ws("", lit(UPDATE_MARKER), "reading_description"),
        "reading_timestamp": lit(load_ts),
    }
    table = Workspace.of(spark, output).keyed_table("db_readings", ["reading_id"])
    batch_id = BatchId("reading_mark_updated", int(load_ts.timestamp() * 1000))
    table.load(
        read_table(spark, source, "db_readings").withColumns(column_updates), batch_id
    )
    return table.read()


def reading_feed_fan_out(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "reading_blocks",
    partitions: int = 3,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Append a stream of readings to the ``fed_readings`` table and publish it as JSON blocks.

    Records are keyed by the reading's GUID. NaN and infinite values become null in both sinks
    because JSON cannot represent them. Returns the union of both, labeled by a ``sink`` column.
    """
    workspace = Workspace.of(spark, output)
    table = workspace.table("fed_readings")
    topic_sink = workspace.topic(topic, partitions, "reading_id bigint")
    finite_value = when(is_finite("reading_value"), col("reading_value"))
    stream_df = stream_table(spark, source, "db_readings", pace).withColumn(
        "reading_value", finite_value
    )
    timestamp_ms = unix_millis("reading_timestamp").alias("reading_timestamp")
    fields = [
        "reading_guid",
        "reading_description",
        "reading_value",
        "sensor_id",
        timestamp_ms,
    ]

    def fan_out(rows: DataFrame, step: Step) -> Outputs:
        key = col("reading_guid")
        block = encode_block(*fields)
        records_df = rows.select(
            "reading_id", key.alias("record_key"), block.alias("record_value")
        )
        return {table: rows, topic_sink: records_df}

    run_micro_batches(stream_df, workspace, "reading_feed_fan_out", pace, fan_out)
    stored_df = table.read().select(*fields)
    published_df = topic_sink.read().select(
        inline(decode_block("record_value", stored_df.schema))
    )
    combined_df = union_all(
        stored_df.select(lit("table").alias("sink"), "*"),
        published_df.select(lit("topic").alias("sink"), "*"),
    )
    return combined_df.withColumnRenamed("reading_timestamp", "reading_ms")


def run_all_feeds(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Run the five sensor database loads and return row counts for each.

    The loads are 'readings', 'updates', 'smoke_alerts', 'sensor_info' and 'pressure'; use ``skip``
    to exclude some. 'updates' runs after 'readings', and the others run concurrently with them.
    After a failure, a rerun resumes incomplete loads and leaves completed ones unchanged.
    """
    workspace = Workspace.of(spark, output)
    chains = [
        [_build_readings_load(workspace), _build_updates_load(workspace)],
        [_build_smoke_alert_load(workspace)],
        [_build_sensor_info_load(workspace)],
        [_build_pressure_load(workspace)],
    ]
    load_names = {load.name for chain in chains for load in chain}
    if not set(skip) <= load_names:
        raise ValueError(f"there are no loads named {sorted(set(skip) - load_names)}")
    if set(skip) == load_names:
        raise ValueError("all loads are switched off")

    def run_and_report(load: Load) -> DataFrame:
        metrics = load.run(source, workspace, BACKLOG, tally=True)
        target_df = load.target.read() if load.target.exists() else spark.range(0)
        return target_df.agg(
            lit(load.name).alias("load_name"),
            long(metrics.get("rows_read", 0)).alias("rows_read"),
            long(metrics.get("rows_skipped", 0)).alias("rows_skipped"),
            count("*").alias("target_rows"),
        )

    def run_chain(chain: Sequence[Load]) -> list[DataFrame]:
        return [run_and_report(load) for load in chain if load.name not in skip]

    reports = run_concurrently(spark, [partial(run_chain, chain) for chain in chains])
    return union_all(
        *(report_df for chain_reports in reports for report_df in chain_reports)
    )


def _build_readings_load(workspace: Workspace) -> Load:
    table = workspace.keyed_table("readings", ["reading_id"], version="change_seq")

    def append(rows: DataFrame, step: Step) -> Outputs:
        table.load(rows.withColumn("change_seq", long(None)), step.batch)
        return {}

    return Load("readings", "db_readings", table, append, lambda rows: 0)


def _build_updates_load(workspace: Workspace, lowest_ids: int | None = None) -> Load:
    table = _build_readings_load(workspace).target
    key_cols = ["reading_id"]

    def get_update_candidates(changes_df: DataFrame) -> DataFrame:
        if not table.exists():
            return changes_df.limit(0)
        if lowest_ids is None:
            return table.read()
        ranked_df = with_row_number(
            table.read().select(*key_cols), [], key_cols, "rank"
        )
        return table.read().join(
            ranked_df.filter(col("rank") <= lowest_ids), key_cols, "left_semi"
        )

    def update(changes_df: DataFrame, step: Step) -> Outputs:
        update_cols = [*CORRECTED, "change_seq"]
        updated_df = get_updated_rows(
            get_update_candidates(changes_df),
            changes_df,
            key_cols,
            update_cols,
            ["change_seq"],
        )
        return {table: updated_df} if table.exists() else {}

    def count_unmatched(changes_df: DataFrame) -> int:
        unmatched_df = (
            changes_df.groupBy(*key_cols)
            .count()
            .join(get_update_candidates(changes_df), key_cols, "left_anti")
        )
        return unmatched_df.agg(F.sum("count")).collect()[0][0] or 0

    return Load("updates", "db_changes", table, update, count_unmatched)


def _build_smoke_alert_load(workspace: Workspace) -> Load:
    topic_sink = workspace.topic("smoke_alerts", 3, "seq bigint")
    checks = smoke_alarm_checks()

    def publish(samples_df: DataFrame, step: Step) -> Outputs:
        message = col("sensor_id").cast("string").alias("record_value")
        return {
            topic_sink: filter_valid_rows(samples_df, checks).select("seq", message)
        }

    return Load(
        "smoke_alerts",
        "smoke_samples",
        topic_sink,
        publish,
        partial(_count_rejected, checks),
    )


def _build_sensor_info_load(workspace: Workspace) -> Load:
    return _build_upsert_load(
        workspace, "sensor_info", "sensor_info_feed", sensor_checks()
    )


def _build_pressure_load(workspace: Workspace) -> Load:
    checks = {"no_finite_sensor_id": is_finite("sensor_id")}
    return _build_upsert_load(workspace, "pressure", "pressure_samples", checks)


def _build_upsert_load(
    workspace: Workspace, name: str, source_table: str, checks: Checks
) -> Load:
    table = workspace.keyed_table(name, ["sensor_id"], version="seq")
    rejected_table = workspace.files(f"{name}_rejected")

    def upsert(rows: DataFrame, step: Step) -> Outputs:
        return {
            table: filter_valid_rows(rows, checks),
            rejected_table: filter_rejected_rows(rows, checks),
        }

    return Load(name, source_table, table, upsert, partial(_count_rejected, checks))


def _count_rejected(checks: Checks, rows: DataFrame) -> int:
    return filter_rejected_rows(rows, checks).count()
