"""Reference SQL for the ``feeds`` jobs with their default settings."""

from gaugeworks.plans.common_sql import (
    CELSIUS_EXPR,
    PRESSURES_CTE,
    READINGS_CTE,
    SENSORS_CTE,
    tokenize_expr,
)

CELSIUS_FEED = f"""
SELECT seq, sensor_id, ts_ms, if(isfinite(temperature), {CELSIUS_EXPR}, NULL) AS celsius
FROM sensor_readings"""

SENSOR_ID_TOKENS = f"""
SELECT seq, (generate_subscripts(tokens, 1) - 1)::INTEGER AS position, unnest(tokens) AS token
FROM (SELECT seq, {tokenize_expr("sensor_id", "_")} AS tokens FROM sensor_readings)"""

UNION_SITES = f"""
WITH {READINGS_CTE}
SELECT seq, 'paris_' || sensor_id AS site_sensor_id, ts_ms, {CELSIUS_EXPR} AS celsius FROM readings
UNION ALL SELECT seq, 'tokyo_' || sensor_id, ts_ms, {CELSIUS_EXPR} - 10 FROM readings
UNION ALL SELECT seq, 'rio_' || sensor_id, ts_ms, {CELSIUS_EXPR} + 10 FROM readings"""

CONNECT_SITES = f"""
WITH {READINGS_CTE}
SELECT seq, 'paris' AS location, sensor_id, ts_ms, {CELSIUS_EXPR} AS celsius FROM readings
UNION ALL SELECT seq, 'tokyo', sensor_id, ts_ms, {CELSIUS_EXPR} - 10 FROM readings"""

SPLIT_HIGH_LOW = f"""
WITH {READINGS_CTE}
SELECT seq, if(temperature < 100, 'low', 'high') AS route, sensor_id, ts_ms, temperature
FROM readings"""

FREEZING_ALARMS = f"""
WITH {READINGS_CTE}
SELECT seq, sensor_id, ts_ms, temperature,
       'detected a freezing temperature of ' || temperature || ' from sensor ' || sensor_id
           AS message
FROM readings WHERE temperature < 32"""

SMOKE_LEVELS = """
SELECT seq, sensor_id, ts_ms,
       CASE WHEN NOT isfinite(density) THEN NULL WHEN density <= 3 THEN 'Low'
            WHEN density <= 6 THEN 'Medium' WHEN density > 6 THEN 'High' END AS level
FROM smoke_samples"""

READING_DEDUPE = f"""
WITH {READINGS_CTE}
SELECT seq, sensor_id, ts_ms, temperature FROM readings
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts_ms, temperature ORDER BY seq) = 1"""

READINGS_ENRICH = f"""
WITH {READINGS_CTE}, {SENSORS_CTE}, {PRESSURES_CTE},
samples AS (
    SELECT 'sensor_' || sensor_id AS name, time_ms, exact_pressure FROM pressures
    QUALIFY seq = max(seq) OVER (PARTITION BY sensor_id, time_ms))
SELECT r.seq, r.sensor_id, ts_ms, temperature, sensor_model, managed_by,
       exact_pressure AS pressure, time_ms AS pressure_ms
FROM readings r ASOF LEFT JOIN samples ON r.sensor_id = name AND ts_ms >= time_ms
    LEFT JOIN sensors ON r.sensor_id = 'sensor_' || sensors.sensor_id"""
