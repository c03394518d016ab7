"""Reference SQL for the ``alerts`` jobs with their default settings."""

from gaugeworks.plans.common_sql import (
    PRECEDING_ROWS_WINDOW,
    READINGS_CTE,
    SENSORS_CTE,
    floor_to,
)

_JUMP_CONDITION = (
    "previous_temperature > 0 AND temperature / previous_temperature > 1.1"
)

_STEPS_CTE = """
steps AS (
    SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous_temperature
    FROM readings)"""

_SMOKE_CTE = """
smoke AS (
    SELECT ts_ms, arg_max(density, seq) AS density FROM smoke_samples
    WHERE ts_ms IS NOT NULL AND isfinite(density) GROUP BY ts_ms)"""

_FIRE_CONDITION = "temperature > 100 AND coalesce(density <= 3, true)"

JUMP_ALERTS = f"""
WITH {READINGS_CTE}, {_STEPS_CTE}
SELECT seq, sensor_id, temperature, previous_temperature FROM steps WHERE {_JUMP_CONDITION}"""

JUMP_ALERTS_EXPIRING = f"""
WITH {READINGS_CTE},
clocked AS (SELECT *, coalesce(max(ts_ms) OVER {PRECEDING_ROWS_WINDOW}, ts_ms) AS clock FROM readings)
SELECT seq, sensor_id, temperature, lag(temperature) OVER by_sensor AS previous_temperature
FROM clocked WINDOW by_sensor AS (PARTITION BY sensor_id ORDER BY seq)
QUALIFY clock - lag(clock) OVER by_sensor < 3600000 AND {_JUMP_CONDITION}"""

FIRE_ALERTS = f"""
WITH {READINGS_CTE}, {_SMOKE_CTE}
SELECT seq, sensor_id, readings.ts_ms, temperature, 'Risk of fire!' AS message
FROM readings ASOF LEFT JOIN smoke ON readings.ts_ms >= smoke.ts_ms
WHERE {_FIRE_CONDITION}"""

SWITCH_GATED_READINGS = f"""
WITH {READINGS_CTE}
SELECT seq, sensor_id, ts_ms, temperature FROM readings
WHERE EXISTS (
    SELECT 1 FROM sensor_controls AS switch
    WHERE kind = 'switch' AND switch.sensor_id = readings.sensor_id
      AND readings.ts_ms >= switch.ts_ms
      AND readings.ts_ms < switch.ts_ms::HUGEINT + duration_ms)"""

DYNAMIC_THRESHOLD_ALERTS = f"""
WITH {READINGS_CTE},
steps AS (
    SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq)
                  AS previous_temperature
    FROM readings),
rules AS (
    SELECT sensor_id, ts_ms, arg_max(threshold, seq) AS rule FROM sensor_controls
    WHERE kind = 'threshold' AND ts_ms IS NOT NULL AND isfinite(threshold) GROUP BY ALL)
SELECT seq, steps.sensor_id, steps.ts_ms, temperature, previous_temperature,
       coalesce(rule, 4.0) AS threshold
FROM steps ASOF LEFT JOIN rules ON steps.sensor_id = rules.sensor_id AND steps.ts_ms >= rules.ts_ms
WHERE previous_temperature > 0 AND temperature / previous_temperature > coalesce(rule, 4.0)"""

ALERT_DIGEST = f"""
WITH {READINGS_CTE}, {_STEPS_CTE}, {_SMOKE_CTE}, {SENSORS_CTE},
hours AS (
    SELECT sensor_id, {floor_to("steps.ts_ms", 3600000)} AS hour_start_ms,
           count(*) FILTER (temperature < 32) AS freezing_count,
           count(*) FILTER ({_JUMP_CONDITION}) AS jump_count,
           count(*) FILTER ({_FIRE_CONDITION}) AS fire_count
    FROM steps ASOF LEFT JOIN smoke ON steps.ts_ms >= smoke.ts_ms
    GROUP BY ALL)
SELECT hours.*, sensor_model, managed_by
FROM hours LEFT JOIN sensors ON hours.sensor_id = 'sensor_' || sensors.sensor_id
WHERE freezing_count + jump_count + fire_count > 0"""
