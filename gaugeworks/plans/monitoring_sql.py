"""Reference SQL for the expected output of the ``monitoring`` jobs with default settings."""

from gaugeworks.plans.common_sql import PRESSURES_CTE, floor_to, epoch_millis_expr
from gaugeworks.plans.dashboard_sql import (
    AGE_MICROS_EXPR,
    ALARMS_CTE,
    POINTS_CTE,
    SERIES_CTE,
    SUSTAINED_ALERTS,
)

_NOW_MS_EXPR = "epoch_ms(TIMESTAMP '2024-03-05 02:00:00')"

SERIES_STORE_LOAD = f"WITH {SERIES_CTE} SELECT * FROM series"

SERIES_RETENTION = f"""
SELECT *, {floor_to(epoch_millis_expr("reading_timestamp"), 3600000)} AS hour_start_ms
FROM db_readings WHERE {AGE_MICROS_EXPR} < 3600000000"""

SERIES_STORE_ROLLING = f"""
WITH {POINTS_CTE}, {PRESSURES_CTE}, {ALARMS_CTE},
loaded AS (
    SELECT 'temperature_readings' AS measurement, 1 AS load_no, reading_id AS source_id,
           sensor_id AS sensor, time_ms, reading_value AS value,
           epoch_us(reading_timestamp)::HUGEINT AS micros
    FROM points
    UNION ALL SELECT 'sensor_pressure', 1, seq, sensor_id::VARCHAR, time_ms, pressure, micros
    FROM pressures
    UNION ALL SELECT 'smoke_alerts', 1, seq, sensor_id::VARCHAR, time_ms, 1, time_ms::HUGEINT * 1000
    FROM alarms
    UNION ALL SELECT DISTINCT 'temperature_readings', 2, change_seq, sensor_id,
        {epoch_millis_expr("reading_timestamp")}, reading_value, epoch_us(reading_timestamp)
    FROM db_changes WHERE sensor_id IS NOT NULL AND isfinite(reading_value))
SELECT * EXCLUDE (micros) FROM loaded WHERE micros > ({_NOW_MS_EXPR} - 1800000) * 1000"""

DASHBOARD_NOW_GRAPHS = f"""
WITH {POINTS_CTE}, {PRESSURES_CTE},
shown AS (SELECT * FROM points WHERE time_ms >= {_NOW_MS_EXPR} - 60000 AND time_ms < {_NOW_MS_EXPR}),
grid AS (
    SELECT sensor_id, seconds, unnest(range({_NOW_MS_EXPR} - 60000, {_NOW_MS_EXPR}, seconds * 1000)) AS start_ms
    FROM (SELECT DISTINCT sensor_id FROM shown), (VALUES (1), (5)) sizes(seconds))
SELECT 'mean_' || seconds || 's' AS panel, grid.sensor_id AS series, start_ms AS bucket_start_ms,
       avg(reading_value) AS value
FROM grid LEFT JOIN shown
    ON grid.sensor_id = shown.sensor_id AND time_ms - start_ms BETWEEN 0 AND seconds * 1000 - 1
GROUP BY ALL
UNION ALL
SELECT 'pressure', sensor_id::VARCHAR, {floor_to("time_ms", 5000)}, median(pressure) FROM pressures
WHERE time_ms >= {_NOW_MS_EXPR} - 60000 AND time_ms < {_NOW_MS_EXPR} GROUP BY ALL
UNION ALL
SELECT 'heat', floor(reading_value * 20)::BIGINT::VARCHAR, {floor_to("time_ms", 5000)}, count(*)
FROM shown GROUP BY ALL"""

DASHBOARD_NOW_STATUS = f"""
WITH {POINTS_CTE}, {ALARMS_CTE},
recent AS (
    SELECT sensor_id AS sensor, reading_value AS value FROM points
    WHERE {_NOW_MS_EXPR} * 1000 - epoch_us(reading_timestamp) BETWEEN 0 AND 9999999
    UNION ALL SELECT sensor_id::VARCHAR, NULL FROM alarms
    WHERE time_ms > {_NOW_MS_EXPR} - 60000 AND time_ms <= {_NOW_MS_EXPR})
SELECT sensor, count(value) AS point_count, avg(value) AS mean_value, median(value) AS median_value,
       min(value) AS min_value, max(value) AS max_value,
       list(value ORDER BY value)[(95 * count(value) + 99) // 100] AS p95_value,
       coalesce(max(value) > 0.987, false) AS critical, count(*) - count(value) AS smoke_alerts
FROM recent GROUP BY ALL"""

ALERT_RULE_MONITOR = f"""
WITH {POINTS_CTE}, states AS ({SUSTAINED_ALERTS})
SELECT now.sensor_id, now.tick_ms, coalesce(earlier.state, 'no_data') AS previous_state, now.state,
       now.avg_value
FROM states now LEFT JOIN states earlier
    ON now.sensor_id = earlier.sensor_id AND now.tick_ms = earlier.tick_ms + 60000
WHERE now.state <> previous_state AND now.tick_ms <= (SELECT max(time_ms) FROM points)"""
