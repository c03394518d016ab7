"""Running totals, counts and latest values computed over a stream in arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.sinks import append_results, write_stream
from gaugeworks.operators import running
from gaugeworks.operators.ordered import with_row_number
from gaugeworks.operators.readings import compute_scaled_totals
from gaugeworks.plans.feeds import stream_valid_readings
from gaugeworks.sources.inputs import Source, read_table
from gaugeworks.sources.workspace import Output, Workspace


def running_sums(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = BACKLOG
) -> DataFrame:
    """Emit per-sensor running sums of timestamps and Celsius temperatures for each reading."""
    readings_df = stream_valid_readings(spark, source, pace)
    return append_results(
        readings_df, Workspace.of(spark, output), "running_sums", pace, running.sums
    )


def watched_sensor_running_max(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sensor: str = "sensor_9",
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Emit the running maximum in Celsius and its timestamp for each reading from ``sensor``."""
    sensor_df = stream_valid_readings(spark, source, pace).filter(
        col("sensor_id") == sensor
    )
    workspace = Workspace.of(spark, output)
    return append_results(sensor_df, workspace, "watched_peaks", pace, running.peaks)


def high_count_by_shard(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    above: float = 30.0,
    shards: int = 4,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Emit a per-shard running count of readings above a temperature threshold.

    A sensor's shard is the numeric suffix of its ID, modulo ``shards``.
    """
    high_temp_df = running.high_readings(
        stream_valid_readings(spark, source, pace), above, shards
    )
    add_counts = partial(running.counts, high_count="shard")
    workspace = Workspace.of(spark, output)
    return append_results(
        high_temp_df.drop("sensor_id"),
        workspace,
        "high_counts_by_shard",
        pace,
        add_counts,
    )


def high_count_by_sensor(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    above: float = 60.0,
    shards: int = 4,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Emit per-sensor and per-shard running counts of readings above a temperature threshold."""
    high_temp_df = running.high_readings(
        stream_valid_readings(spark, source, pace), above, shards
    )
    add_counts = partial(running.counts, sensor_count="sensor_id", shard_count="shard")
    return append_results(
        high_temp_df,
        Workspace.of(spark, output),
        "high_counts_by_sensor",
        pace,
        add_counts,
    )


def last_temperature_table(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = BACKLOG
) -> DataFrame:
    """Maintain a lookup table of each sensor's latest reading for other sessions to query.

    Upserts follow arrival order, so a late reading overwrites one with a newer event time.
    """
    workspace = Workspace.of(spark, output)
    table = workspace.keyed_table("last_temperatures", ["sensor_id"], version="seq")
    readings_df = stream_valid_readings(spark, source, pace)
    latest_df = write_stream(readings_df, workspace, "last_temperatures", pace, table)
    return latest_df.select("sensor_id", "seq", "ts_ms", "temperature")


def cyclic_sensor_numbers(
    spark: SparkSession, source: Source, *, maximum: int = 480
) -> DataFrame:
    """Number stored readings by time and assign sensor numbers 1 to ``maximum`` round-robin."""
    readings_df = read_table(spark, source, "db_readings")
    timestamps_df = readings_df.select(
        "reading_id", unix_micros("reading_timestamp").alias("time")
    )
    sensor_number = ((col("position") - 1) % maximum + 1).cast("int")
    return with_row_number(
        timestamps_df, [], ["time", "reading_id"], "position"
    ).select("reading_id", "position", sensor_number.alias("sensor_number"))


def scale_and_sum(spark: SparkSession, source: Source, *, factor: int = 2) -> DataFrame:
    """Sum each sensor's switch durations, unscaled and scaled by ``factor``, without overflow."""
    switches_df = read_table(spark, source, "sensor_controls").filter("kind = 'switch'")
    totals_df = compute_scaled_totals(switches_df, "sensor_id", "duration_ms", factor)
    return totals_df.withColumnsRenamed(
        {"total": "total_ms", "scaled_total": "scaled_total_ms"}
    )
