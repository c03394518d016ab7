"""Late data jobs: detect late readings, correct window results and measure arrival delays."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    try_subtract,
    unix_millis,
)

from gaugeworks.functions.numbers import LONG_MAX
from gaugeworks.functions.times import HOUR_MS, MINUTE_MS, subtract_delay, window_start
from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.sinks import append_results
from gaugeworks.microbatch.steps import Outputs, Step, run_micro_batches
from gaugeworks.operators import lateness
from gaugeworks.operators.lateness import DELAY_MS
from gaugeworks.operators.merges import union_all
from gaugeworks.operators.readings import READING_COLUMNS, filter_valid_readings
from gaugeworks.plans.feeds import stream_valid_readings
from gaugeworks.sources.inputs import Source, read_table
from gaugeworks.sources.workspace import Output, Workspace


def late_readings(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    delay_ms: int = DELAY_MS,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Route readings that arrive behind the watermark to a separate table.

    Writes on-time readings to ``timely_readings``. Returns the ``late_readings`` table, where
    ``late_at_60s`` flags readings that would also be late with a one-minute watermark delay.
    """
    workspace = Workspace.of(spark, output)
    late_table = workspace.table("late_readings")
    on_time_table = workspace.table("timely_readings")
    is_late_at_60s = col("ts_ms") < subtract_delay(
        col("watermark_ms") + delay_ms, MINUTE_MS
    )

    def route_batch(readings: DataFrame, step: Step) -> Outputs:
        watermarked = step.cache(
            lateness.with_watermark(readings, delay_ms, memory=step)
        )
        return {
            late_table: watermarked.filter(lateness.is_late()).withColumn(
                "late_at_60s", is_late_at_60s
            ),
            on_time_table: watermarked.filter(~lateness.is_late()).select(
                *READING_COLUMNS
            ),
        }

    run_micro_batches(
        stream_valid_readings(spark, source, pace),
        workspace,
        "late_readings",
        pace,
        route_batch,
    )
    return late_table.read()


def window_first_on_time(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    size_ms: int = 10_000,
    delay_ms: int = DELAY_MS,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Emit the first reading per sensor and window, routing readings for closed windows separately.

    Returns the union of ``first_in_window`` and ``late_for_window``, distinguished by the
    ``output`` column.
    """
    workspace = Workspace.of(spark, output)
    first_table = workspace.table("first_in_window")
    late_table = workspace.table("late_for_window")

    def route_batch(readings: DataFrame, step: Step) -> Outputs:
        first_rows, late_rows = lateness.get_first_and_late_readings(
            readings, size_ms, delay_ms, step
        )
        # Write late rows first: concurrent writes would each miss the cache and populate it.
        step.write({late_table: late_rows})
        return {first_table: first_rows}

    run_micro_batches(
        stream_valid_readings(spark, source, pace),
        workspace,
        "window_first_on_time",
        pace,
        route_batch,
    )
    combined = union_all(
        first_table.read().withColumn("output", lit("first")),
        late_table.read().withColumn("output", lit("late")),
    )
    return combined.select(
        "seq", "output", "sensor_id", "window_end_ms", "ts_ms", "temperature"
    )


def allowed_lateness_counts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    size_ms: int = 10_000,
    lateness_ms: int = 5_000,
    delay_ms: int = DELAY_MS,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Count readings per window, emitting an update for each late one within the allowed lateness.

    Windows still open at the end of a backlog run emit their current counts, and readings from
    later runs produce updates. A live run keeps those windows open instead.
    """
    count_batch = partial(
        lateness.corrected_counts,
        size_ms=size_ms,
        lateness_ms=lateness_ms,
        delay_ms=delay_ms,
    )
    readings = stream_valid_readings(spark, source, pace).drop("temperature")
    return append_results(
        readings, Workspace.of(spark, output), "corrected_counts", pace, count_batch
    )


def window_avg_on_time(
    spark: SparkSession,
    source: Source,
    *,
    size_ms: int = 5_000,
    delay_ms: int = DELAY_MS,
) -> DataFrame:
    """Compare each window's mean with and without late readings."""
    readings = filter_valid_readings(read_table(spark, source, "sensor_readings"))
    return lateness.on_time_means(readings, size_ms, delay_ms)


def bounded_watermark(
    spark: SparkSession, source: Source, *, delay_ms: int = DELAY_MS
) -> DataFrame:
    """Return the watermark at each reading's arrival to explain its lateness flag."""
    return _replay_watermark(spark, source, delay_ms, marker=None)


def marker_watermark(
    spark: SparkSession,
    source: Source,
    *,
    marker: str = "sensor_1",
    delay_ms: int = MINUTE_MS,
) -> DataFrame:
    """Advance the watermark from one trusted sensor and flag readings that arrive behind it.

    This prevents another sensor with a fast clock from making all other readings late.
    """
    return _replay_watermark(spark, source, delay_ms, col("sensor_id") == marker)


def arrival_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize delays per arrival hour to help choose a watermark delay.

    Counts and the maximum are exact. Percentiles use a mergeable sketch with a rank error of at
    most 0.01%.
    """
    readings = filter_valid_readings(
        read_table(spark, source, "sensor_readings"), "arrived_at"
    )
    arrival_ms = unix_millis("arrived_at")
    percentiles = (50, 95, 99)
    delay_ms = coalesce(try_subtract(arrival_ms, "ts_ms"), lit(LONG_MAX))
    hourly_stats = readings.groupBy(
        window_start(arrival_ms, HOUR_MS).alias("hour_start_ms")
    ).agg(
        count("*").alias("reading_count"),
        count_if(delay_ms > DELAY_MS).alias("over_5s"),
        count_if(delay_ms > MINUTE_MS).alias("over_60s"),
        F.max(delay_ms).alias("max_delay_ms"),
        percentile_approx(
            delay_ms, [percentile / 100 for percentile in percentiles], 10_000
        ).alias("at"),
    )
    percentile_columns = {
        f"p{percentile}_delay_ms": col("at")[i]
        for i, percentile in enumerate(percentiles)
    }
    return hourly_stats.withColumns(percentile_columns).drop("at")


def _replay_watermark(
    spark: SparkSession, source: Source, delay_ms: int, marker: Column | None
) -> DataFrame:
    readings = filter_valid_readings(read_table(spark, source, "sensor_readings")).drop(
        "temperature"
    )
    watermarked = lateness.with_watermark(readings, delay_ms, marker)
    return watermarked.withColumn("is_late", lateness.is_late())
