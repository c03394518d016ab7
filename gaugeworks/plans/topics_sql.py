"""Reference SQL for the expected output of the ``topics`` jobs with default settings."""

from gaugeworks.plans.common_sql import topic_records_cte, decode_utf8_expr

_TEXT_COLUMNS = f"{decode_utf8_expr('record_key')} AS key_text, {decode_utf8_expr('record_value')} AS value_text"

TOPIC_CONSUME = f"""
WITH {topic_records_cte("text_lines")}
SELECT partition_no, record_offset, record_time, {_TEXT_COLUMNS} FROM records"""

TOPIC_REPLAY = f"""
WITH {topic_records_cte("text_lines")}
SELECT partition_no, record_offset, {_TEXT_COLUMNS} FROM records
WHERE partition_no = 0 AND record_offset >= 15 ORDER BY record_offset LIMIT 5"""

TOPIC_DELIVERY_REPORT = """
SELECT topic, partition_no, count(DISTINCT record_offset) AS record_count,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       max(record_time) AS latest_time
FROM topic_records GROUP BY ALL"""

TOPIC_RETENTION = """
WITH aged AS (
    SELECT *, max(epoch_us(record_time)) OVER () - epoch_us(record_time) < 86400000000 AS kept
    FROM (SELECT DISTINCT * FROM topic_records))
SELECT topic, partition_no, count(*) FILTER (kept) AS kept_count,
       count(*) FILTER (NOT kept) AS purged_count,
       min(record_offset) FILTER (kept) AS first_kept_offset
FROM aged GROUP BY ALL"""

TOPIC_PUBLISH_PURGE_CONSUME = """
SELECT row_number() OVER (ORDER BY seq) - 1 AS record_offset, ts_ms AS record_ms,
       sensor_id::VARCHAR AS message
FROM smoke_samples WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND status_code % 2 <> 0
QUALIFY ts_ms > max(ts_ms) OVER () - 300000"""
