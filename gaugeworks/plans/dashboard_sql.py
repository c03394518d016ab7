"""Reference SQL for the ``dashboard`` jobs with their default settings."""

from gaugeworks.plans.common_sql import (
    PRESSURES_CTE,
    SENSORS_CTE,
    floor_to,
    epoch_millis_expr,
)

POINTS_CTE = f"""
points AS (
    SELECT *, {epoch_millis_expr("reading_timestamp")} AS time_ms FROM db_readings
    WHERE sensor_id IS NOT NULL AND isfinite(reading_value))"""

ALARMS_CTE = """
alarms AS (
    SELECT seq, sensor_id, ts_ms AS time_ms FROM smoke_samples
    WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND status_code % 2 <> 0)"""

_REFRESHES_CTE = f"""{POINTS_CTE},
refreshes AS (
    SELECT sensor_id, reading_value,
           {floor_to("epoch_us(reading_timestamp) - 1", 5000000)} // 1000 + unnest([5000, 10000])
               AS refresh_ms
    FROM points)"""

_BUCKETS_CTE = f"""{POINTS_CTE},
buckets AS (
    SELECT sensor_id, {floor_to("time_ms", 5000)} AS start_ms, avg(reading_value) AS mean
    FROM points GROUP BY ALL)"""

SERIES_CTE = f"""{POINTS_CTE}, {PRESSURES_CTE}, {ALARMS_CTE},
series AS (
    SELECT 'temperature_readings' AS measurement, reading_id AS source_id, sensor_id AS sensor,
           time_ms, reading_value AS value
    FROM points
    UNION ALL SELECT 'sensor_pressure', seq, sensor_id::VARCHAR, time_ms, pressure FROM pressures
    UNION ALL SELECT 'smoke_alerts', seq, sensor_id::VARCHAR, time_ms, 1 FROM alarms)"""

AGE_MICROS_EXPR = "(SELECT max(epoch_us(reading_timestamp)) FROM db_readings) - epoch_us(reading_timestamp)"

PANEL_MEAN_FILLED = f"""
WITH {POINTS_CTE},
sized AS (SELECT *, unnest([1, 5]) AS bucket_seconds FROM points),
panels AS (
    SELECT DISTINCT sensor_id, bucket_seconds, {floor_to("time_ms", 60000)} AS start_ms FROM sized),
grid AS (
    SELECT sensor_id, bucket_seconds,
           unnest(range(start_ms, start_ms + 60000, bucket_seconds * 1000)) AS bucket_start_ms
    FROM panels),
placed AS (
    SELECT *, {floor_to("time_ms", "(bucket_seconds * 1000)")} AS bucket_start_ms FROM sized)
SELECT sensor_id, bucket_seconds, bucket_start_ms, count(reading_value) AS point_count,
       avg(reading_value) AS mean_value
FROM grid LEFT JOIN placed USING (sensor_id, bucket_seconds, bucket_start_ms)
GROUP BY ALL"""

PANEL_RECENT_MAX = f"""
WITH {_REFRESHES_CTE}
SELECT sensor_id, refresh_ms, max(reading_value) AS max_value,
       max(reading_value) > 0.987 AS critical
FROM refreshes GROUP BY ALL"""

PANEL_SENSOR_SUMMARY = f"""
WITH {_REFRESHES_CTE}
SELECT sensor_id, refresh_ms, count(*) AS point_count, avg(reading_value) AS mean_value,
       median(reading_value) AS median_value, min(reading_value) AS min_value,
       max(reading_value) AS max_value,
       list_sort(list(reading_value))[(95 * count(*) + 99) // 100] AS p95_value
FROM refreshes GROUP BY sensor_id, refresh_ms"""

PANEL_PRESSURE_MEDIAN = f"""
WITH {PRESSURES_CTE}
SELECT sensor_id, {floor_to("time_ms", 5000)} AS bucket_start_ms, count(*) AS point_count,
       median(pressure) AS median_pressure
FROM pressures GROUP BY ALL"""

PANEL_SMOKE_TOTALS = f"""
WITH {ALARMS_CTE},
refreshes AS (
    SELECT sensor_id, {floor_to("time_ms - 1", 5000)} + 5000 * unnest(range(1, 13)) AS refresh_ms
    FROM alarms)
SELECT sensor_id, refresh_ms, count(*) AS alert_count FROM refreshes GROUP BY ALL"""

PANEL_HEAT_GRID = f"""
WITH {POINTS_CTE}
SELECT {floor_to("time_ms", 5000)} AS bucket_start_ms,
       floor(reading_value * 20)::BIGINT AS value_bucket, count(*) AS point_count
FROM points GROUP BY ALL"""

PANEL_SERIES_LEGEND = f"""
WITH {_BUCKETS_CTE}
SELECT sensor_id, count(*) AS bucket_count, avg(mean) AS avg_value,
       arg_max(mean, start_ms) AS current_value, min(mean) AS min_value, max(mean) AS max_value
FROM buckets GROUP BY ALL"""

PANEL_SELECTED_SERIES = f"""
WITH {POINTS_CTE}
SELECT sensor_id,
       row_number() OVER (PARTITION BY sensor_id ORDER BY reading_timestamp, reading_id)
           AS position,
       reading_id, reading_timestamp, reading_value
FROM points WHERE sensor_id IN ('1', '2') AND {AGE_MICROS_EXPR} < 60000000"""

SUSTAINED_ALERTS = f"""
WITH {_BUCKETS_CTE},
seen AS (
    SELECT sensor_id, mean, {floor_to("start_ms", 60000)} + 60000 * unnest(range(1, 6)) AS tick_ms
    FROM buckets),
ticks AS (SELECT sensor_id, tick_ms FROM seen UNION SELECT sensor_id, tick_ms + 60000 FROM seen),
averages AS (
    SELECT sensor_id, tick_ms, avg(mean) AS avg_value, round(avg(mean), 9) > 0.57 AS breach
    FROM ticks LEFT JOIN seen USING (sensor_id, tick_ms) GROUP BY ALL)
SELECT sensor_id, tick_ms, avg_value,
       CASE WHEN avg_value IS NULL THEN 'no_data'
            WHEN NOT breach THEN 'ok'
            WHEN sum(breach::INTEGER) OVER (
                PARTITION BY sensor_id ORDER BY tick_ms ROWS 5 PRECEDING) = 6 THEN 'alerting'
            ELSE 'pending' END AS state
FROM averages"""

DASHBOARD_MINUTE_ROLLUP = f"""
WITH {SERIES_CTE}, {SENSORS_CTE}
SELECT sensor, {floor_to("time_ms", 60000)} AS minute_start_ms,
       avg(value) FILTER (measurement = 'temperature_readings') AS mean_temperature,
       max(value) FILTER (measurement = 'temperature_readings') AS max_temperature,
       median(value) FILTER (measurement = 'sensor_pressure') AS median_pressure,
       count(*) FILTER (measurement = 'smoke_alerts') AS smoke_alerts, sensor_model
FROM series LEFT JOIN sensors ON sensor = sensor_id::VARCHAR
GROUP BY ALL"""
