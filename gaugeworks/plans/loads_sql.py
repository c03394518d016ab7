"""Reference SQL for the expected output of the ``loads`` jobs with default settings."""

from gaugeworks.plans.common_sql import LAST_CHANGES_CTE, SENSORS_CTE, epoch_millis_expr

_ALARM_CONDITION = "sensor_id IS NOT NULL AND status_code % 2 <> 0"

SENSOR_INFO_UPSERT = f"WITH {SENSORS_CTE} SELECT * FROM sensors"

PRESSURE_UPSERT = """
SELECT sensor_id, pressure FROM pressure_samples WHERE isfinite(sensor_id)
QUALIFY seq = max(seq) OVER (PARTITION BY sensor_id)"""

SMOKE_ALERT_PUBLISH = f"SELECT seq, sensor_id::VARCHAR AS message FROM smoke_samples WHERE {_ALARM_CONDITION}"

READING_UPDATE_BY_KEY = f"""
WITH {LAST_CHANGES_CTE}
SELECT *, false AS updated FROM db_readings ANTI JOIN last_changes USING (reading_id)
UNION ALL
SELECT reading_id, stored.reading_guid, change.reading_timestamp, change.reading_value,
       change.reading_description, stored.sensor_id, true
FROM db_readings AS stored JOIN last_changes AS change USING (reading_id)"""

READING_MARK_UPDATED = """
SELECT * REPLACE (
    TIMESTAMPTZ '2024-03-06 00:00:00+00' AS reading_timestamp,
    '__UPDATED__' || coalesce(reading_description, '') AS reading_description)
FROM db_readings"""

READING_FEED_FAN_OUT = f"""
SELECT unnest(['table', 'topic']) AS sink, reading_guid, reading_description,
       if(isfinite(reading_value), reading_value, NULL) AS reading_value, sensor_id,
       {epoch_millis_expr("reading_timestamp")} AS reading_ms
FROM db_readings"""

RUN_ALL_FEEDS = f"""
WITH {SENSORS_CTE}
SELECT 'readings' AS load_name, count(*) AS rows_read, 0::BIGINT AS rows_skipped,
       count(*) AS target_rows
FROM db_readings
UNION ALL
SELECT 'updates', count(*),
       count(*) FILTER (reading_id NOT IN (SELECT reading_id FROM db_readings)),
       (SELECT count(*) FROM db_readings)
FROM db_changes
UNION ALL
SELECT 'smoke_alerts', count(*), count(*) - count(*) FILTER ({_ALARM_CONDITION}), count(*) FILTER ({_ALARM_CONDITION})
FROM smoke_samples
UNION ALL
SELECT 'sensor_info', count(*),
       count(*) FILTER (sensor_id IS NULL OR sensor_model IS NULL OR managed_by IS NULL),
       (SELECT count(*) FROM sensors)
FROM sensor_info_feed
UNION ALL
SELECT 'pressure', count(*), count(*) - count(*) FILTER (isfinite(sensor_id)),
       count(DISTINCT sensor_id) FILTER (isfinite(sensor_id))
FROM pressure_samples"""
