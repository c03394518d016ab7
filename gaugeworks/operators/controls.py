"""Operators that apply a control stream to readings: smoke levels, switches and thresholds."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from gaugeworks.functions.numbers import LONG_MAX, is_finite
from gaugeworks.operators.event_time import Spans, TimeRule, as_of
from gaugeworks.operators.jumps import DEFAULT_THRESHOLD, step_ratio
from gaugeworks.operators.ordered import Aggregation, previous
from gaugeworks.operators.readings import (
    READING_COLUMNS,
    SMOKE_LEVELS,
    classify_smoke_level,
)


def level_controls(smoke_samples: DataFrame) -> DataFrame:
    """Convert valid smoke samples to control events that set the site-wide smoke level."""
    valid_df = smoke_samples.filter(col("ts_ms").isNotNull() & is_finite("density"))
    return valid_df.select("seq", "ts_ms", classify_smoke_level().alias("level"))


def switch_controls(commands: DataFrame) -> DataFrame:
    """Return switch commands that enable a sensor's readings, each with its inclusive end time."""
    last_open_ms = coalesce(expr("try_add(ts_ms, duration_ms - 1)"), lit(LONG_MAX))
    switches = _filter_by_kind(commands, "switch").filter("duration_ms > 0")
    return switches.select(
        "seq", "sensor_id", "ts_ms", last_open_ms.alias("last_open_ms")
    )


def threshold_controls(commands: DataFrame) -> DataFrame:
    """Return the commands that set a sensor's jump threshold."""
    rules = _filter_by_kind(commands, "threshold").filter(is_finite("threshold"))
    return rules.select("seq", "sensor_id", "ts_ms", "threshold")


def fire_risks(
    readings: DataFrame, levels: DataFrame, above: float = 100.0, level: str = "Low"
) -> DataFrame:
    """Return readings whose temperature exceeds ``above`` while the smoke level is ``level``.

    The smoke level defaults to Low before the first sample.
    """
    if level not in SMOKE_LEVELS:
        raise ValueError(f"the smoke levels are {list(SMOKE_LEVELS)}, not {level!r}")
    hot_readings = readings.filter(col("temperature") > above)
    joined = as_of(hot_readings, levels, [], {"level": Aggregation("last", "level")})
    return joined.filter(coalesce("level", lit("Low")) == level).select(
        *READING_COLUMNS, lit("Risk of fire!").alias("message")
    )


def gated(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Return readings taken while a switch was active for their sensor."""
    joined = as_of(
        readings,
        switches,
        ["sensor_id"],
        {"last_open_ms": Aggregation("max", "last_open_ms")},
    )
    return joined.filter("ts_ms <= last_open_ms").drop("last_open_ms")


def jumps_by_rule(
    readings: DataFrame, rules: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return readings whose ratio to the previous reading exceeds the threshold then in effect."""
    aggregations = {
        "previous_temperature": previous("temperature"),
        "threshold": previous("threshold"),
    }
    joined = as_of(readings, rules, ["sensor_id"], aggregations)
    joined = joined.withColumn("threshold", coalesce("threshold", lit(float(default))))
    return joined.filter(step_ratio() > col("threshold"))


def fire_rule(above: float, level: str) -> TimeRule:
    """Build a ``fire_risks`` rule for a union of readings and smoke levels.

    Each level applies until the next one.
    """
    compute_results = _adapt_to_union_feed(
        partial(fire_risks, above=above, level=level)
    )
    summary_aggs = {"level": _last_non_null("level")}
    return TimeRule(
        [],
        compute_results,
        summary_aggs,
        lambda spans: _until_next_control(spans, "level"),
        ["level"],
    )


def gate_rule() -> TimeRule:
    """Build a ``gated`` rule for a union of readings and switches.

    Each switch applies until it expires.
    """

    def is_affected(spans: Spans) -> Column:
        return F.max("new.switch.last_open_ms").over(spans.so_far) >= col("ts_ms")

    switch_by_expiry = when(
        isnotnull("last_open_ms"), struct("last_open_ms", "ts_ms", "seq")
    )
    summary_aggs = {"switch": Aggregation("max", switch_by_expiry)}
    return TimeRule(
        ["sensor_id"],
        _adapt_to_union_feed(gated),
        summary_aggs,
        is_affected,
        ["switch"],
    )


def threshold_rule(default: float) -> TimeRule:
    """Build a ``jumps_by_rule`` rule for a union of readings and threshold rules.

    Each reading or threshold affects results until the next event of the same kind.
    """

    def is_affected(spans: Spans) -> Column:
        return _until_next_control(spans, "threshold") | _until_next_control(
            spans, "temperature"
        )

    compute_results = _adapt_to_union_feed(partial(jumps_by_rule, default=default))
    summary_aggs = {name: _last_non_null(name) for name in ("threshold", "temperature")}
    return TimeRule(
        ["sensor_id"], compute_results, summary_aggs, is_affected, list(summary_aggs)
    )


def _adapt_to_union_feed(
    operator: Callable[..., DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Adapt a two-input operator to accept a union of valid readings and control events.

    The union is split on ``temperature``, which is non-null only for readings.
    """

    def apply_operator(events: DataFrame) -> DataFrame:
        readings = events.filter("temperature IS NOT NULL").select(*READING_COLUMNS)
        return operator(
            readings, events.filter("temperature IS NULL").drop("temperature")
        )

    return apply_operator


def _last_non_null(name: str) -> Aggregation:
    """Build an aggregation that selects the latest event where column ``name`` is not null."""
    return Aggregation("max", when(isnotnull(name), struct("ts_ms", "seq", name)))


def _until_next_control(spans: Spans, field_name: str) -> Column:
    return spans.after(isnotnull(f"new.{field_name}"), isnotnull(f"old.{field_name}"))


def _filter_by_kind(commands: DataFrame, kind: str) -> DataFrame:
    valid_df = commands.filter("sensor_id IS NOT NULL AND ts_ms IS NOT NULL")
    return valid_df.filter(col("kind") == kind)
