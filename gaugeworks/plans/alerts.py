"""Alerting jobs on the temperature stream, optionally driven by a control stream.

Jump detection uses arrival order. Event-time rules give the exact result for all input so far,
even with out-of-order or arbitrarily late readings and control events. Their output tables are
changelogs: a row with ``change`` 1 inserts a result, and a row with -1 retracts it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from gaugeworks.functions.numbers import LONG_MIN, long
from gaugeworks.functions.times import HOUR_MS, window_start
from gaugeworks.microbatch.corrections import append_corrected
from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.sinks import append_results
from gaugeworks.microbatch.steps import Outputs, Step, run_micro_batches
from gaugeworks.operators import controls, jumps, rising
from gaugeworks.operators.event_time import TimeRule
from gaugeworks.operators.merges import last_by_key, union_all
from gaugeworks.operators.ordered import with_row_number
from gaugeworks.operators.readings import FREEZING_THRESHOLD, filter_valid_readings
from gaugeworks.operators.sensors import format_sensor_ids, get_latest_sensors
from gaugeworks.plans.feeds import stream_valid_readings
from gaugeworks.sources.inputs import (
    Source,
    literal_table,
    read_table,
    stream_table,
    with_heartbeat,
)
from gaugeworks.sources.schemas import SENSOR_CONTROLS
from gaugeworks.sources.workspace import Output, Workspace


def jump_alerts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    ratio: float = jumps.JUMP_RATIO,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Alert when a temperature exceeds ``ratio`` times the sensor's previous temperature."""
    readings = stream_valid_readings(spark, source, pace)
    detect_jumps = partial(jumps.jumps, ratio=ratio)
    workspace = Workspace.of(spark, output)
    return append_results(
        readings.drop("ts_ms"), workspace, "jump_alerts", pace, detect_jumps
    )


def jump_alerts_expiring(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    ratio: float = jumps.JUMP_RATIO,
    forget_after_ms: int = HOUR_MS,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Alert on temperature jumps, expiring the state of idle sensors after an event-time TTL."""
    detect_jumps = partial(
        jumps.recent_jumps, ratio=ratio, forget_after_ms=forget_after_ms
    )
    readings = stream_valid_readings(spark, source, pace)
    return append_results(
        readings, Workspace.of(spark, output), "recent_jump_alerts", pace, detect_jumps
    )


def rising_alerts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    hold_ms: int = 1_000,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Alert when a sensor's temperature rises and does not drop for ``hold_ms`` of event time.

    A pending timer is emitted with its scheduled firing time, and is retracted if the
    temperature drops before then.
    """
    readings = stream_valid_readings(spark, source, pace.in_any_order())
    workspace = Workspace.of(spark, output)
    return append_corrected(
        readings, workspace, "rising_alerts", pace, rising.rising_rule(hold_ms)
    )


def rising_alerts_wall_clock(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    hold_ms: int = 1_000,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Alert on rising temperatures using processing time, even when event time stalls.

    A heartbeat makes the job check its timers on every trigger, even when no readings arrive.
    ``alert_ms`` is the wall-clock time at which a timer expired. A backlog shares one processing
    time, so it produces alerts for the sensors whose last change was an increase.
    """
    workspace = Workspace.of(spark, output)
    table = workspace.table("wall_clock_alerts")

    def check_timers(batch_df: DataFrame, step: Step) -> Outputs:
        readings = batch_df.filter("seq IS NOT NULL")
        alerts = rising.wall_clock_alerts(readings, step.time_ms, hold_ms, step)
        return {} if table.exists() and alerts.isEmpty() else {table: alerts}

    readings = stream_valid_readings(spark, source, pace).drop("ts_ms")
    run_micro_batches(
        with_heartbeat(readings), workspace, "wall_clock_alerts", pace, check_timers
    )
    return table.read()


def fire_alerts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    above: float = 100.0,
    level: str = "Low",
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Raise a fire alert for each hot reading taken while the site's smoke was at ``level``."""
    smoke_samples = stream_table(spark, source, "smoke_samples", pace.in_any_order())
    hot_readings = stream_valid_readings(spark, source, pace.in_any_order()).filter(
        col("temperature") > above
    )
    events = union_all(hot_readings, controls.level_controls(smoke_samples))
    workspace = Workspace.of(spark, output)
    return append_corrected(
        events, workspace, "fire_alerts", pace, controls.fire_rule(above, level)
    )


def switch_gated_readings(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    switches: Sequence[tuple[str, int, int]] | None = None,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Forward a sensor's readings only while a switch command is active for that sensor.

    ``switches`` replaces the control stream with static ``(sensor_id, ts_ms, duration_ms)``
    tuples.
    """
    commands = switches and [
        (sensor_id, ts_ms, "switch", duration_ms, None)
        for sensor_id, ts_ms, duration_ms in switches
    ]
    workspace = Workspace.of(spark, output)
    rule = controls.gate_rule()
    return _apply_control_commands(
        source,
        commands,
        controls.switch_controls,
        workspace,
        "gated_readings",
        pace,
        rule,
    )


def dynamic_threshold_alerts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: Sequence[tuple[str, float]] | None = None,
    default: float = jumps.DEFAULT_THRESHOLD,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Alert on temperature jumps using per-sensor thresholds updated by the control stream.

    ``rules`` replaces the stream with static ``(sensor_id, threshold)`` pairs that always apply.
    """
    commands = rules and [
        (sensor_id, LONG_MIN, "threshold", None, threshold)
        for sensor_id, threshold in rules
    ]
    workspace = Workspace.of(spark, output)
    rule = controls.threshold_rule(default)
    return _apply_control_commands(
        source,
        commands,
        controls.threshold_controls,
        workspace,
        "threshold_alerts",
        pace,
        rule,
    )


def threshold_calibration(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    alert_share: float = 0.01,
    min_steps: int = 100,
    effective_ms: int = LONG_MIN,
) -> DataFrame:
    """Fit each sensor's jump threshold to its history, targeting an alert rate of ``alert_share``.

    New or changed thresholds are appended to the ``sensor_controls`` table as rules effective
    from ``effective_ms``, for use by ``dynamic_threshold_alerts``.
    """
    workspace = Workspace.of(spark, output)
    readings = filter_valid_readings(read_table(spark, source, "sensor_readings"))
    thresholds = workspace.save(
        "fitted_thresholds", jumps.fitted_thresholds(readings, alert_share, min_steps)
    )
    table = workspace.files("sensor_controls")
    rules = thresholds.filter("fitted").select(
        "sensor_id", long(effective_ms).alias("ts_ms"), "threshold"
    )
    last_seq = 0
    if table.exists():
        active_rules = last_by_key(table.read(), ["sensor_id", "ts_ms"], ["seq"])
        rules = rules.join(active_rules, rules.columns, "left_anti")
        if rules.isEmpty():
            return thresholds
        # Continue the sequence so new rules override earlier ones with the same effective time.
        last_seq = table.read().agg(F.max("seq")).collect()[0][0] or 0
    table.write(
        with_row_number(rules, [], ["sensor_id"], "number").select(
            (col("number") + last_seq).alias("seq"),
            "sensor_id",
            "ts_ms",
            lit("threshold").alias("kind"),
            long(None).alias("duration_ms"),
            "threshold",
        )
    )
    return thresholds


def alert_digest(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Count freezing, jump and fire alerts per sensor and hour, enriched with sensor metadata.

    Model and manager come from the sensor dimension. The result is saved as ``alert_digest``.
    """
    readings = filter_valid_readings(read_table(spark, source, "sensor_readings"))
    smoke_levels = controls.level_controls(read_table(spark, source, "smoke_samples"))
    flags = {
        "freezing": col("temperature") < FREEZING_THRESHOLD,
        "jump": jumps.step_ratio() > jumps.JUMP_RATIO,
    }
    alerts = union_all(
        jumps.with_previous_temperature(readings)
        .withColumns(flags)
        .filter("freezing OR jump"),
        controls.fire_risks(readings, smoke_levels).withColumn("fire", lit(True)),
    )
    hour_start = window_start("ts_ms", HOUR_MS).alias("hour_start_ms")
    counts = [
        count_if(kind).alias(f"{kind}_count") for kind in ("freezing", "jump", "fire")
    ]
    sensors = format_sensor_ids(
        get_latest_sensors(read_table(spark, source, "sensor_info_feed"))
    )
    digest = (
        alerts.groupBy("sensor_id", hour_start)
        .agg(*counts)
        .join(sensors, "sensor_id", "left")
    )
    return Workspace.of(spark, output).save("alert_digest", digest)


def _apply_control_commands(
    source: Source,
    static_commands: Sequence[tuple] | None,
    select_controls: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    name: str,
    pace: Pace,
    rule: TimeRule,
) -> DataFrame:
    """Apply the control stream, or ``static_commands`` (tuples without ``seq``), to readings."""
    readings = stream_valid_readings(workspace.spark, source, pace.in_any_order())
    if static_commands is None:
        # Union the two streams so they share micro-batches and a checkpoint.
        control_stream = select_controls(
            stream_table(
                workspace.spark, source, "sensor_controls", pace.in_any_order()
            )
        )
        return append_corrected(
            union_all(readings, control_stream), workspace, name, pace, rule
        )

    def with_commands(batch_df: DataFrame, step: Step) -> DataFrame:
        # Commands are persisted, so emit the list only when it differs from the previous one.
        commands_json = json.dumps(static_commands)
        new_commands = (
            [] if step.value("literal_commands") == commands_json else static_commands
        )
        step.note("literal_commands", commands_json)
        commands = [
            (seq, *command)
            for seq, command in enumerate(new_commands, step.batch.number << 32)
        ]
        return union_all(
            batch_df,
            select_controls(
                literal_table(batch_df.sparkSession, commands, SENSOR_CONTROLS)
            ),
        )

    return append_corrected(readings, workspace, name, pace, rule, with_commands)
