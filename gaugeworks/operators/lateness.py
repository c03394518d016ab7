"""Per-row watermarks and late data handling.

A reading's watermark is the maximum event time of earlier arrivals minus the allowed delay.
Spark's built-in watermark advances once per micro-batch, which would make lateness depend on
batch boundaries. This watermark advances per row, so a replay matches the live result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    greatest,
    lit,
    min_by,
    try_add,
    when,
)

from gaugeworks.functions.numbers import celsius, long
from gaugeworks.functions.times import SECOND_MS, subtract_delay, window_end
from gaugeworks.operators.memory import STATELESS, StateStore
from gaugeworks.operators.merges import union_all
from gaugeworks.operators.ordered import (
    OUT_OF_ORDER,
    Aggregation,
    sample_hash_buckets,
    with_running_aggregates,
)
from gaugeworks.session import get_shuffle_parallelism

DELAY_MS = 5 * SECOND_MS

_WINDOW = ["sensor_id", "window_end_ms"]
_ROWS_PER_EXPANSION = 10_000


def with_watermark(
    readings: DataFrame,
    delay_ms: int = DELAY_MS,
    advance_when: Column | None = None,
    memory: StateStore = STATELESS,
) -> DataFrame:
    """Add ``watermark_ms``, which is null until the first reading has arrived.

    If ``advance_when`` is set, only readings that satisfy it advance the watermark.
    """
    event_time = (
        col("ts_ms") if advance_when is None else when(advance_when, col("ts_ms"))
    )
    previous_max_time = memory.value("clock_ms")
    aggregations = {"watermark_ms": Aggregation("max", event_time, "before")}
    buckets = None
    if memory.lasting:
        seq_bounds = F.min("seq").alias("first_seq"), F.max("seq").alias("clock_seq")
        buckets = sample_hash_buckets(
            readings, "seq", *seq_bounds, F.max(event_time).alias("clock_ms")
        )
        _save_watermark_state(buckets, memory)
    running_max_df = with_running_aggregates(
        readings, [], ["seq"], aggregations, lots=buckets
    )
    watermark = subtract_delay(
        greatest("watermark_ms", long(previous_max_time)), delay_ms
    )
    return running_max_df.withColumn("watermark_ms", watermark)


def next_watermark(memory: StateStore, delay_ms: int) -> Column:
    """Return the next micro-batch's initial watermark. Call this after ``with_watermark``."""
    return subtract_delay(long(memory.value("clock_ms")), delay_ms)


def is_late() -> Column:
    """Return whether a reading's event time is strictly before its watermark."""
    return expr("coalesce(ts_ms < watermark_ms, false)")


def get_first_and_late_readings(
    readings: DataFrame,
    size_ms: int = 10 * SECOND_MS,
    delay_ms: int = DELAY_MS,
    memory: StateStore = STATELESS,
) -> tuple[DataFrame, DataFrame]:
    """Return the first reading per sensor and window, and the readings whose window had closed.

    State is retained only for open windows.
    """
    columns = ["seq", "sensor_id", "window_end_ms", "ts_ms", "temperature"]
    windowed_df = _assign_windows(readings, size_ms, delay_ms, memory)
    windowed_df = memory.cache(
        windowed_df.select(*columns, _is_window_closed().alias("late"))
    )
    first_df = (
        windowed_df.filter("NOT late")
        .groupBy(*_WINDOW)
        .agg(
            *(
                min_by(name, "seq").alias(name)
                for name in ("seq", "ts_ms", "temperature")
            )
        )
    )
    reported_df = memory.recall("reported_windows")
    if reported_df is not None:
        first_df = first_df.join(reported_df, _WINDOW, "left_anti")
    seen_windows_df = union_all(reported_df, windowed_df.select(*_WINDOW))
    open_windows_df = seen_windows_df.filter(
        ~_is_window_closed(next_watermark(memory, delay_ms))
    )
    memory.remember("reported_windows", open_windows_df.distinct())
    return first_df.select(*columns), windowed_df.filter("late").select(*columns)


def corrected_counts(
    readings: DataFrame,
    size_ms: int = 10 * SECOND_MS,
    lateness_ms: int = 5 * SECOND_MS,
    delay_ms: int = DELAY_MS,
    memory: StateStore = STATELESS,
) -> DataFrame:
    """Emit a window's count when it closes, then an update per reading within allowed lateness.

    ``kind`` is 'first' for a window's lowest count and 'update' for the rest. A window's state
    is evicted ``lateness_ms`` after it closes, and any further readings for it are dropped.
    """
    windowed_df = _assign_windows(readings, size_ms, delay_ms, memory)
    increments_df = windowed_df.filter(~_is_window_closed(grace_ms=lateness_ms)).select(
        *_WINDOW,
        (~_is_window_closed()).cast("long").alias("counted"),
        _is_window_closed().cast("long").alias("late"),
        long(0).alias("reported"),
    )
    sums = [
        expr(f"coalesce(sum({n}), 0) AS {n}") for n in ("counted", "late", "reported")
    ]
    counts_df = (
        union_all(increments_df, memory.recall("open_windows"))
        .groupBy(*_WINDOW)
        .agg(*sums)
    )
    counts_df = memory.cache(counts_df)

    watermark = next_watermark(memory, delay_ms)
    should_emit = lit(memory.closing) | _is_window_closed(watermark)
    total = expr("counted + late")
    reported_count = when(should_emit, total).otherwise(col("reported"))
    unexpired_df = counts_df.filter(~_is_window_closed(watermark, lateness_ms))
    memory.remember(
        "open_windows",
        unexpired_df.select(
            *_WINDOW, total.alias("counted"), reported_count.alias("reported")
        ),
    )

    min_count = expr("if(counted > reported, counted, counted + 1)")
    updates_df = counts_df.withColumns({"low": min_count, "high": total}).filter(
        should_emit & (min_count <= total)
    )
    kind = expr("if(reported = 0 AND reading_count = low, 'first', 'update') AS kind")
    return _explode_ranges(updates_df, "reading_count").select(
        *_WINDOW, "reading_count", kind
    )


def on_time_means(
    readings: DataFrame, size_ms: int = 5 * SECOND_MS, delay_ms: int = DELAY_MS
) -> DataFrame:
    """Compute each window's mean Celsius temperature, with and without late readings."""
    arrived_late = _is_window_closed()
    temperature_celsius = celsius("temperature")
    return (
        _assign_windows(readings, size_ms, delay_ms, STATELESS)
        .groupBy(*_WINDOW)
        .agg(
            count_if(~arrived_late).alias("on_time_count"),
            count_if(arrived_late).alias("late_count"),
            avg(when(~arrived_late, temperature_celsius)).alias("on_time_celsius"),
            avg(temperature_celsius).alias("complete_celsius"),
        )
    )


def _save_watermark_state(buckets: Sequence[Row], memory: StateStore) -> None:
    """Save the maximum event time and sequence number seen so far for the next micro-batch."""
    previous_max_seq = memory.value("clock_seq")
    first_seq = min(
        (bucket.first_seq for bucket in buckets if bucket.first_seq is not None),
        default=None,
    )
    if (
        memory.checks_order
        and None not in (first_seq, previous_max_seq)
        and first_seq <= previous_max_seq
    ):
        raise ValueError(OUT_OF_ORDER)
    for name in ("clock_ms", "clock_seq"):
        values = [memory.value(name), *(bucket[name] for bucket in buckets)]
        memory.note(
            name, max((value for value in values if value is not None), default=None)
        )


def _assign_windows(
    readings: DataFrame, size_ms: int, delay_ms: int, memory: StateStore
) -> DataFrame:
    watermarked_df = with_watermark(readings, delay_ms, memory=memory)
    return watermarked_df.withColumn("window_end_ms", window_end("ts_ms", size_ms))


def _is_window_closed(watermark: Column | None = None, grace_ms: int = 0) -> Column:
    """Return whether the watermark has reached the window's last millisecond plus ``grace_ms``.

    Uses the row's own watermark by default.
    """
    watermark = col("watermark_ms") if watermark is None else watermark
    return (watermark >= try_add("window_end_ms", lit(grace_ms - 1))).eqNullSafe(True)


def _explode_ranges(ranges: DataFrame, output_col: str) -> DataFrame:
    """Emit one row per integer from ``low`` to ``high``, splitting large ranges across tasks."""
    is_large = expr(f"high - low >= {_ROWS_PER_EXPANSION}")
    chunks_df = (
        ranges.filter(is_large)
        .withColumn(
            "_from", expr(f"explode(sequence(low, high, {_ROWS_PER_EXPANSION}))")
        )
        .repartition(get_shuffle_parallelism(ranges.sparkSession))
        .unionByName(ranges.filter(~is_large).withColumn("_from", col("low")))
    )
    explode_sql = (
        f"explode(sequence(_from, least(high, _from + {_ROWS_PER_EXPANSION - 1})))"
    )
    return chunks_df.withColumn(output_col, expr(explode_sql))
