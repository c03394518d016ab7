"""Detection of temperature jumps between a sensor's consecutive readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    percentile_approx,
    try_subtract,
    when,
)

from gaugeworks.functions.times import HOUR_MS, subtract_delay
from gaugeworks.operators.lateness import DELAY_MS, next_watermark, with_watermark
from gaugeworks.operators.memory import STATELESS, StateStore
from gaugeworks.operators.ordered import accumulate_by_arrival, previous

JUMP_RATIO = 1.1
DEFAULT_THRESHOLD = 4.0

_ALERT = ("seq", "sensor_id", "temperature", "previous_temperature")


def step_ratio() -> Column:
    """Return the ratio of current to previous temperature; null unless the latter is positive."""
    return expr(
        "if(previous_temperature > 0, temperature / previous_temperature, NULL)"
    )


def with_previous_temperature(
    readings: DataFrame, memory: StateStore = STATELESS
) -> DataFrame:
    """Add ``previous_temperature`` from the sensor's preceding reading in arrival order."""
    aggregations = {"previous_temperature": previous("temperature")}
    return accumulate_by_arrival(readings, ["sensor_id"], aggregations, memory)


def jumps(
    readings: DataFrame, ratio: float = JUMP_RATIO, memory: StateStore = STATELESS
) -> DataFrame:
    """Return readings that exceed ``ratio`` times their sensor's previous temperature."""
    return (
        with_previous_temperature(readings, memory)
        .filter(step_ratio() > ratio)
        .select(*_ALERT)
    )


def recent_jumps(
    readings: DataFrame,
    ratio: float = JUMP_RATIO,
    forget_after_ms: int = HOUR_MS,
    memory: StateStore = STATELESS,
) -> DataFrame:
    """Like ``jumps``, but expire idle sensors after a watermark-based TTL of ``forget_after_ms``.

    This bounds the state size by the number of recently active sensors.
    """
    effective_watermark = coalesce("watermark_ms", subtract_delay("ts_ms", DELAY_MS))
    watermarked_df = with_watermark(readings, memory=memory).withColumn(
        "clock_ms", effective_watermark
    )
    watermarked_df = memory.cache(
        watermarked_df.select("seq", "sensor_id", "temperature", "clock_ms")
    )

    def is_within_ttl(watermark: Column) -> Column:
        return try_subtract(watermark, "heard_at_ms") < forget_after_ms

    aggregations = {
        "previous_temperature": previous("temperature"),
        "heard_at_ms": previous("clock_ms"),
    }
    retention_filter = is_within_ttl(next_watermark(memory, DELAY_MS))
    lagged_df = accumulate_by_arrival(
        watermarked_df, ["sensor_id"], aggregations, memory, retention_filter
    )
    return lagged_df.filter(
        is_within_ttl(col("clock_ms")) & (step_ratio() > ratio)
    ).select(*_ALERT)


def fitted_thresholds(
    readings: DataFrame,
    alert_rate: float = 0.01,
    min_steps: int = 100,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Fit a threshold per sensor that about ``alert_rate`` of its step ratios exceed.

    The quantile comes from a mergeable sketch with a rank error of at most ``alert_rate / 20``.
    Sensors with fewer than ``min_steps`` steps use ``default``.
    """
    accuracy = round(20 / alert_rate)
    quantile = percentile_approx(step_ratio(), 1 - alert_rate, accuracy)
    stats_df = (
        with_previous_temperature(readings)
        .groupBy("sensor_id")
        .agg(count(step_ratio()).alias("step_count"), quantile.alias("quantile"))
    )
    has_enough_steps = col("step_count") >= min_steps
    threshold = when(has_enough_steps, col("quantile")).otherwise(float(default))
    return stats_df.select(
        "sensor_id",
        "step_count",
        has_enough_steps.alias("fitted"),
        threshold.alias("threshold"),
    )
