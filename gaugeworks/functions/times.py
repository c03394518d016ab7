"""Column expressions for epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from gaugeworks.functions.numbers import LONG_MAX, LONG_MIN, to_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
# Maximum offset from the epoch at which a timestamp can be windowed without overflow.
TIMESTAMP_RANGE_MS = 9 * 10**15


def clamp_time(time: Column | str, before: int = 0, after: int = 0) -> Column:
    """Clamp ``time`` to ``[LONG_MIN + before, LONG_MAX - after]``.

    Otherwise, one extreme timestamp would overflow and fail its micro-batch on every retry.
    """
    time = to_column(time)
    if before:
        time = when(time < LONG_MIN + before, LONG_MIN + before).otherwise(time)
    if after:
        time = when(time > LONG_MAX - after, LONG_MAX - after).otherwise(time)
    return time


def subtract_delay(time: Column | str, delay_ms: int) -> Column:
    """Subtract ``delay_ms`` from ``time``, clamping to avoid overflow."""
    return clamp_time(time, before=delay_ms) - delay_ms


def window_start(time: Column | str, size_ms: int) -> Column:
    """Return the start of the epoch-aligned window containing ``time``, even before 1970."""
    time = clamp_time(time, before=size_ms)
    return time - pmod(time, lit(size_ms))


def window_end(time: Column | str, size_ms: int) -> Column:
    """Return the exclusive end of the epoch-aligned window containing ``time``."""
    time = clamp_time(time, after=size_ms)
    return time + (size_ms - pmod(time, lit(size_ms)))


def next_refresh_time(time: Column | str, range_ms: int, interval_ms: int) -> Column:
    """Round ``time`` up to a multiple of ``interval_ms``, clamping for ``range_ms`` of headroom."""
    return window_end(clamp_time(time, before=1, after=range_ms) - 1, interval_ms)


def ceiling_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding microseconds up."""
    return unix_millis(timestamp_micros(unix_micros(timestamp) + 999))


def time_sequence(start: Column | str, count: int, step_ms: int) -> Column:
    """Return an array of ``count`` times, ``step_ms`` apart, beginning at ``start``."""
    start = to_column(start)
    return sequence(start, start + (count - 1) * step_ms, lit(step_ms))


def count_steps(length: int, step: int) -> int:
    """Return the number of steps in ``length``, which must be a positive multiple of ``step``."""
    if step <= 0 or length <= 0 or length % step:
        raise ValueError(f"{length} ms is not a positive multiple of {step} ms")
    return length // step
