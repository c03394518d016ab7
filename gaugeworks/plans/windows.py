"""Streaming window aggregations written to tables.

No late data is dropped: each micro-batch adds partial aggregates to a merged table, so late rows
update their windows without accumulating streaming state. That table is the job's result. On live
input, each window is also appended once to a table with the suffix ``_live``, when Spark's
watermark closes it ``pace.disorder_ms`` after the window end. The difference between the two
tables is the data that the watermarked stream omits.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_millis

from gaugeworks.functions.text import decode_utf8
from gaugeworks.microbatch.consumer import consume
from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.sinks import (
    alongside,
    append_stream,
    start_append_query,
    write_stream,
)
from gaugeworks.microbatch.steps import Outputs, Step, run_micro_batches
from gaugeworks.operators import windows
from gaugeworks.operators.panels import pivot_by_sensor
from gaugeworks.operators.readings import (
    READING_COLUMNS,
    reading_checks,
    filter_valid_readings,
)
from gaugeworks.operators.screening import filter_rejected_rows
from gaugeworks.plans.feeds import stream_valid_readings
from gaugeworks.sources.inputs import Source, is_text_source, stream_lines, stream_table
from gaugeworks.sources.workspace import Output, Workspace

BOARD_SENSORS = ("sensor_0", "sensor_1", "sensor_2", "sensor_3", "sensor_4")


def window_avg_celsius(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    size_ms: int = 5_000,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Compute each sensor's mean Celsius temperature over tumbling event-time windows.

    Readings without a sensor ID, timestamp or finite temperature go to the
    ``ignored_readings`` table with a rejection reason.
    """
    workspace = Workspace.of(spark, output)
    name = "celsius_means"
    summary = windows.mean_celsius_summary(size_ms)
    readings_df = stream_table(
        spark, source, "sensor_readings", pace.in_any_order()
    ).select(*READING_COLUMNS)
    table = workspace.merged_table(name, summary.rule)
    dead_letter_sink = workspace.files("ignored_readings")

    def aggregate_batch(batch_df: DataFrame, step: Step) -> Outputs:
        return {
            table: summary.of(filter_valid_readings(batch_df)),
            dead_letter_sink: filter_rejected_rows(batch_df, reading_checks()),
        }

    with _stream_closed_windows(
        filter_valid_readings(readings_df), workspace, name, summary, pace
    ):
        run_micro_batches(readings_df, workspace, name, pace, aggregate_batch)
    return table.read().select(
        "sensor_id", "window_end_ms", "reading_count", "avg_celsius"
    )


def window_avg_mergeable(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    size_ms: int = 15_000,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Compute each window's mean Fahrenheit temperature, with the sum and count for merging."""
    summary = windows.mean_temperature(size_ms)
    readings_df = stream_valid_readings(spark, source, pace.in_any_order())
    return _write_window_summary(
        readings_df, Workspace.of(spark, output), "temperature_means", summary, pace
    )


def window_min_max(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    size_ms: int = 5_000,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Compute the minimum and maximum temperature per sensor and window."""
    summary = windows.temperature_range_summary(size_ms)
    readings_df = stream_valid_readings(spark, source, pace.in_any_order())
    return _write_window_summary(
        readings_df, Workspace.of(spark, output), "temperature_ranges", summary, pace
    )


def window_max(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    size_ms: int = 10_000,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Compute the maximum temperature per sensor and window (``latest_window_max`` history)."""
    summary = windows.max_temperature_summary(size_ms)
    readings_df = stream_valid_readings(spark, source, pace.in_any_order())
    return _write_window_summary(
        readings_df, Workspace.of(spark, output), "temperature_maxima", summary, pace
    )


def window_coldest_reading(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    size_ms: int = 15_000,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Return the coldest reading's full record per sensor and window; ties go to first arrival."""
    summary = windows.coldest_reading_summary(size_ms)
    readings_df = stream_valid_readings(spark, source, pace.in_any_order(), "location")
    coldest_df = _write_window_summary(
        readings_df, Workspace.of(spark, output), "coldest_readings", summary, pace
    )
    fields = [f"coldest.{name}" for name in ("seq", "ts_ms", "temperature", "location")]
    return coldest_df.select("sensor_id", "window_end_ms", *fields)


def early_window_results(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    size_ms: int = 30_000,
    every_ms: int = 1_000,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Emit each window's running count and mean every ``every_ms``, without waiting for its end.

    Ticks start after the window's first reading. The tick at the window end sets ``is_final``.
    """
    summary = windows.early_means(size_ms, every_ms)
    readings_df = stream_valid_readings(spark, source, pace.in_any_order())
    return _write_window_summary(
        readings_df, Workspace.of(spark, output), "early_means", summary, pace
    ).select(
        "sensor_id",
        "window_end_ms",
        "tick_ms",
        "reading_count",
        "avg_temperature",
        "is_final",
    )


def latest_window_max(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    size_ms: int = 10_000,
    board_sensors: Sequence[str] = BOARD_SENSORS,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Maintain a lookup table of each sensor's maximum temperature in its latest window.

    An older window never overwrites a newer one. After each micro-batch, the values for
    ``board_sensors`` are pivoted into the single-row ``maximum_board`` table, with 0.0 for
    sensors that have no data.
    """
    workspace = Workspace.of(spark, output)
    maxima_table = workspace.merged_table("latest_maxima", windows.LATEST_MAX_RULE)
    dashboard_table = workspace.snapshot("maximum_board")

    def refresh_tables(batch_df: DataFrame, step: Step) -> Outputs:
        step.write({maxima_table: windows.get_latest_window_max(batch_df, size_ms)})
        return {
            dashboard_table: pivot_by_sensor(
                maxima_table.read(), "max_temperature", board_sensors
            )
        }

    readings_df = stream_valid_readings(spark, source, pace.in_any_order())
    run_micro_batches(readings_df, workspace, "latest_window_max", pace, refresh_tables)
    return maxima_table.read()


def latest_max_board(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sensors: Sequence[str] = BOARD_SENSORS,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Refresh the ``latest_maxima`` table and return the single-row dashboard snapshot."""
    workspace = Workspace.of(spark, output)
    latest_window_max(spark, source, workspace, board_sensors=sensors, pace=pace)
    return workspace.read("maximum_board")


def assign_windows(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    size_ms: int = 30_000,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Assign each reading to its tumbling window for downstream aggregation."""
    windowed_df = windows.with_window(
        stream_valid_readings(spark, source, pace.in_any_order()), size_ms
    )
    return append_stream(
        windowed_df, Workspace.of(spark, output), "windowed_readings", pace
    )


def sliding_word_count(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "text_lines",
    text_files: bool | None = None,
    size_ms: int = 5_000,
    slide_ms: int = 1_000,
    drop_empty: bool = False,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Count words in a text topic over sliding windows based on record timestamps.

    Lines are split on each ASCII whitespace character. Late records are never dropped. With
    ``text_files`` (the default for a directory without tables), lines are read from the
    directory's files or from ``socket://host:port`` and timestamped on arrival.
    """
    workspace = Workspace.of(spark, output)
    summary = windows.word_counts(size_ms, slide_ms)
    if is_text_source(spark, source) if text_files is None else text_files:
        words_df = windows.words(
            stream_lines(spark, source, pace.in_any_order()), drop_empty
        )
        return _write_window_summary(words_df, workspace, "word_counts", summary, pace)
    table = workspace.merged_table("word_counts", summary.rule)

    def count_words(batch_df: DataFrame, step: Step) -> Outputs:
        line = decode_utf8("record_value")
        timestamp_ms = unix_millis("record_time")
        lines_df = batch_df.select(line.alias("line"), timestamp_ms.alias("ts_ms"))
        return {table: summary.of(windows.words(lines_df, drop_empty))}

    consume(source, topic, workspace, "sliding_word_count", pace, count_words)
    return table.read()


def text_word_count(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    size_ms: int = 5_000,
    slide_ms: int = 1_000,
    drop_empty: bool = False,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Count words in a directory of text files over sliding windows based on arrival time.

    Per-window counts are written to ``word_counts``. Returns each word's total count across
    windows, the number of windows it appears in, and its maximum count in a single window.
    """
    options = {
        "size_ms": size_ms,
        "slide_ms": slide_ms,
        "drop_empty": drop_empty,
        "pace": pace,
    }
    counts_df = sliding_word_count(spark, source, output, text_files=True, **options)
    return counts_df.groupBy("word").agg(
        F.sum("word_count").alias("total_count"),
        count("*").alias("window_count"),
        F.max("word_count").alias("peak_count"),
    )


def _write_window_summary(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    summary: windows.WindowSummary,
    pace: Pace,
) -> DataFrame:
    table = workspace.merged_table(name, summary.rule)
    with _stream_closed_windows(stream_df, workspace, name, summary, pace):
        return write_stream(stream_df, workspace, name, pace, table, summary.of)


def _stream_closed_windows(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    summary: windows.WindowSummary,
    pace: Pace,
) -> AbstractContextManager:
    if not pace.live:
        return nullcontext()
    closed_windows_df = summary.of_live(stream_df, pace.disorder_ms)
    return alongside(
        start_append_query(closed_windows_df, workspace, f"{name}_live", pace), pace
    )
