"""Alerts for sustained temperature rises.

The rule is defined as a state machine: a rise starts a timer unless one is active, a fall cancels
it, and an expired timer raises an alert. However, a rise that is followed too soon by a fall
neither alerts nor suppresses a later alert. The alerts are therefore the sustained rises,
throttled to at least one timer duration apart. Both steps operate on time blocks with at most one
row per millisecond, which bounds the group size even for the highest-volume sensor.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    expr,
    get,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from gaugeworks.functions.numbers import count_at_most, long
from gaugeworks.functions.times import MINUTE_MS, SECOND_MS, window_start, clamp_time
from gaugeworks.operators.event_time import Spans, TimeRule
from gaugeworks.operators.jumps import with_previous_temperature
from gaugeworks.operators.memory import STATELESS, StateStore
from gaugeworks.operators.ordered import Aggregation, previous, with_running_aggregates

BLOCK_MS = 10 * MINUTE_MS

_BLOCK = ["sensor_id", "block_ms"]


def rising_alerts(readings: DataFrame, hold_ms: int = SECOND_MS) -> DataFrame:
    """Emit an alert at ``alert_ms`` for each ``hold_ms`` timer that no reading cancels."""
    aggs = {"previous_temperature": previous("temperature")}
    with_previous = with_running_aggregates(
        readings, ["sensor_id"], ["ts_ms", "seq"], aggs
    )
    block_ms = max(BLOCK_MS, hold_ms)
    event_time = clamp_time("ts_ms", before=2 * block_ms, after=2 * block_ms).alias(
        "ts_ms"
    )
    rises = _find_sustained_rises(
        _aggregate_trend_flags(with_previous, "sensor_id", event_time),
        hold_ms,
        block_ms,
    )
    alert_time = (col("ts_ms") + hold_ms).alias("alert_ms")
    timers = _throttle_rises(rises, hold_ms, block_ms)
    return timers.select(
        "sensor_id", alert_time, _format_alert_message(hold_ms).alias("message")
    )


def rising_rule(hold_ms: int = SECOND_MS) -> TimeRule:
    """Build the rule that computes ``rising_alerts`` incrementally.

    A new reading can shift every timer in its run of rising temperatures, but none beyond a span
    in which the temperature falls or stays constant for ``hold_ms``.
    """
    reading = struct("ts_ms", "seq", "temperature")
    span_aggs = {
        "first": Aggregation("min", reading),
        "last": Aggregation("max", reading),
        "coldest": Aggregation("min", "temperature"),
        "warmest": Aggregation("max", "temperature"),
    }

    def needs_recompute(spans: Spans) -> Column:
        has_fall = (
            "old.first.temperature > old.coldest OR old.last.temperature < old.warmest"
        )
        is_constant = f"old.coldest = old.warmest AND old.last.ts_ms - old.first.ts_ms >= {hold_ms}"
        has_new_rows = isnotnull("new")
        is_boundary = expr(f"{has_fall} OR {is_constant}")
        return spans.before(has_new_rows, is_boundary) | spans.after(
            has_new_rows, is_boundary
        )

    return TimeRule(
        ["sensor_id"],
        partial(rising_alerts, hold_ms=hold_ms),
        span_aggs,
        needs_recompute,
    )


def wall_clock_alerts(
    readings: DataFrame,
    now_ms: int,
    hold_ms: int = SECOND_MS,
    memory: StateStore = STATELESS,
) -> DataFrame:
    """Apply the sustained-rise rule in processing time, with all readings arriving at ``now_ms``.

    Timers that have expired by then fire before the new readings are applied.
    """
    trends = _aggregate_trend_flags(
        with_previous_temperature(readings, memory), "sensor_id"
    )
    timers = memory.recall("timers")
    if timers is None:
        sensors = trends.withColumn("alert_ms", long(None))
    else:
        sensors = trends.join(timers, "sensor_id", "full")
    pending_expiry = expr(
        f"if(alert_ms > {now_ms} AND fell IS NOT TRUE, alert_ms, NULL)"
    )
    alert_time = coalesce(pending_expiry, when(col("rose"), long(now_ms + hold_ms)))
    active_timers = sensors.select("sensor_id", alert_time.alias("alert_ms")).filter(
        "alert_ms IS NOT NULL"
    )

    expired_timers = (
        active_timers.limit(0)
        if timers is None
        else timers.filter(col("alert_ms") <= now_ms)
    )
    if memory.closing:
        expired_timers = expired_timers.unionByName(active_timers)
    else:
        memory.remember("timers", active_timers)
    return expired_timers.withColumn("message", _format_alert_message(hold_ms))


def _format_alert_message(hold_ms: int) -> Column:
    duration = f"{hold_ms / SECOND_MS:g} second" + ("" if hold_ms == SECOND_MS else "s")
    return concat(
        lit("Temperature of sensor "),
        "sensor_id",
        lit(f" monotonically increased for {duration}"),
    )


def _aggregate_trend_flags(readings: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Flag whether any reading in each group ``fell``, and whether any ``rose`` after the last fall.

    A reading whose previous temperature is missing or exactly 0 counts as a fall.
    """
    fell = expr(
        "coalesce(previous_temperature, 0) = 0 OR temperature < previous_temperature"
    )
    rose = ~fell & expr("temperature > previous_temperature")
    return (
        readings.filter(fell | rose)
        .groupBy(*group_cols)
        .agg(bool_or(fell).alias("fell"), max_by(rose, "seq").alias("rose"))
    )


def _find_sustained_rises(trends: DataFrame, hold_ms: int, block_ms: int) -> DataFrame:
    """Collect, per block, the sorted ``times`` of rises not followed by a fall within ``hold_ms``."""
    block_start = window_start("ts_ms", block_ms)
    # A fall early in a block can also cancel the last rises of the previous block.
    lookback_start = col("ts_ms") - when(col("fell"), hold_ms).otherwise(0)
    affected_blocks = sequence(
        window_start(lookback_start, block_ms), block_start, long(block_ms)
    )
    lookahead_window = (
        Window.partitionBy(*_BLOCK)
        .orderBy(desc("ts_ms"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        trends.withColumn("block_ms", explode(affected_blocks))
        .withColumn(
            "next_fall_ms",
            F.min(when(col("fell"), col("ts_ms"))).over(lookahead_window),
        )
        .filter(col("block_ms") == block_start)
        .filter(f"rose AND (next_fall_ms IS NULL OR next_fall_ms >= ts_ms + {hold_ms})")
        .groupBy(*_BLOCK)
        .agg(sort_array(collect_list("ts_ms")).alias("times"))
    )


def _throttle_rises(blocks: DataFrame, hold_ms: int, block_ms: int) -> DataFrame:
    """Keep each sensor's first rise, then each rise at least ``hold_ms`` after the last one kept."""
    with_expiry = blocks.join(
        _propagate_timers(blocks, hold_ms, block_ms), _BLOCK, "left"
    )

    def append_if_eligible(acc: Column, rise_time: Column) -> Column:
        expiry = coalesce(
            try_element_at(acc, lit(-1)) + hold_ms, "free_from_ms", rise_time
        )
        return when(rise_time >= expiry, array_append(acc, rise_time)).otherwise(acc)

    timer_starts = aggregate("times", array().cast("array<bigint>"), append_if_eligible)
    return with_expiry.select("sensor_id", explode(timer_starts).alias("ts_ms"))


def _propagate_timers(blocks: DataFrame, hold_ms: int, block_ms: int) -> DataFrame:
    """Return the timer expiry for each block that may inherit a timer from an earlier block.

    An inherited timer determines which of a block's first few rises starts the next timer. Each
    block therefore precomputes the expiry of its last timer for every candidate start. Only these
    small lookup tables are then chained, in one pass over at most one row per sensor and block.
    """
    times = col("times")
    first_rise = get(times, 0)
    last_rise = element_at(times, -1)

    def advance_timer(expiry: Column, _: Column) -> Column:
        next_rise = get(times, count_at_most(times, expiry - 1, block_ms))
        return coalesce(next_rise + hold_ms, expiry)

    def compute_outcome(start_time: Column) -> Column:
        steps = sequence(lit(1), least(size(times), lit(block_ms // hold_ms + 1)))
        expiry = aggregate(steps, start_time, advance_timer)
        return struct(start_time.alias("taken_first"), expiry.alias("free_from"))

    crosses_block_end = last_rise + hold_ms > col("block_ms") + block_ms
    carryover_end = col("block_ms") + hold_ms
    candidate_starts = F.slice(
        times, 1, count_at_most(times, carryover_end, block_ms) + 1
    )
    boundary_blocks = blocks.filter(
        (first_rise < carryover_end) | crosses_block_end
    ).select(
        *_BLOCK,
        when(crosses_block_end, transform(candidate_starts, compute_outcome)).alias(
            "outcomes"
        ),
    )

    def propagate_expiries(batches):
        sensor_id = expiry = None
        for batch in batches:
            inherited_expiries = []
            for block in batch.to_pylist():
                if block["sensor_id"] != sensor_id:
                    sensor_id, expiry = block["sensor_id"], block["block_ms"]
                inherited_expiries.append(expiry)
                eligible = [
                    o for o in block["outcomes"] or () if o["taken_first"] >= expiry
                ]
                expiry = eligible[0]["free_from"] if eligible else expiry
            yield batch.set_column(
                2, "free_from_ms", pa.array(inherited_expiries, pa.int64())
            )

    sorted_blocks = boundary_blocks.repartition("sensor_id").sortWithinPartitions(
        *_BLOCK
    )
    return sorted_blocks.mapInArrow(
        propagate_expiries, "sensor_id string, block_ms long, free_from_ms long"
    )
