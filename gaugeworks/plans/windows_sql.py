"""SQL for the expected output of the ``windows`` jobs with their default settings."""

from gaugeworks.plans.common_sql import (
    CELSIUS_EXPR,
    READINGS_CTE,
    window_end_expr,
    floor_to,
    epoch_millis_expr,
    topic_records_cte,
    tokenize_expr,
    decode_utf8_expr,
)

_WHITESPACE = r"[ \t\n\x0B\f\r]"

WINDOW_AVG_CELSIUS = f"""
WITH {READINGS_CTE}
SELECT sensor_id, {window_end_expr(5000)} AS window_end_ms, count(*) AS reading_count,
       avg({CELSIUS_EXPR}) AS avg_celsius
FROM readings GROUP BY ALL"""

WINDOW_AVG_MERGEABLE = f"""
WITH {READINGS_CTE}
SELECT sensor_id, {window_end_expr(15000)} AS window_end_ms, count(*) AS reading_count,
       sum(temperature) AS temperature_sum, avg(temperature) AS avg_temperature
FROM readings GROUP BY ALL"""

WINDOW_MIN_MAX = f"""
WITH {READINGS_CTE}
SELECT sensor_id, {window_end_expr(5000)} AS window_end_ms, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM readings GROUP BY ALL"""

WINDOW_COLDEST_READING = f"""
WITH {READINGS_CTE}
SELECT sensor_id, {window_end_expr(15000)} AS window_end_ms, seq, ts_ms, temperature, location
FROM readings
QUALIFY row_number() OVER (PARTITION BY sensor_id, window_end_ms ORDER BY temperature, seq) = 1"""

EARLY_WINDOW_RESULTS = f"""
WITH {READINGS_CTE},
seen AS (
    SELECT sensor_id, temperature, {window_end_expr(30000)} AS window_end_ms,
           unnest(generate_series({window_end_expr(1000)}, {window_end_expr(30000)}, 1000)) AS tick_ms
    FROM readings)
SELECT sensor_id, window_end_ms, tick_ms, count(*) AS reading_count,
       avg(temperature) AS avg_temperature, tick_ms = window_end_ms AS is_final
FROM seen GROUP BY ALL"""

WINDOW_MAX = f"""
WITH {READINGS_CTE}
SELECT sensor_id, {window_end_expr(10000)} AS window_end_ms, max(temperature) AS max_temperature
FROM readings GROUP BY ALL"""

LATEST_WINDOW_MAX = f"""
SELECT * FROM ({WINDOW_MAX})
QUALIFY window_end_ms = max(window_end_ms) OVER (PARTITION BY sensor_id)"""

LATEST_MAX_BOARD = f"""
SELECT coalesce(COLUMNS(*), 0) FROM (
    PIVOT (SELECT sensor_id, max_temperature FROM ({LATEST_WINDOW_MAX}))
    ON sensor_id IN ('sensor_0', 'sensor_1', 'sensor_2', 'sensor_3', 'sensor_4')
    USING max(max_temperature))"""

ASSIGN_WINDOWS = f"""
WITH {READINGS_CTE}
SELECT seq, sensor_id, ts_ms, temperature, {floor_to("ts_ms", 30000)} AS window_start_ms,
       {window_end_expr(30000)} AS window_end_ms
FROM readings"""

SLIDING_WORD_COUNT = f"""
WITH {topic_records_cte("text_lines")},
lines AS (SELECT {decode_utf8_expr("record_value")} AS line, {epoch_millis_expr("record_time")} AS ts_ms FROM records),
words AS (SELECT ts_ms, unnest({tokenize_expr("line", _WHITESPACE)}) AS word FROM lines),
counted AS (
    SELECT word, {floor_to("ts_ms", 1000)} + 1000 * unnest([1, 2, 3, 4, 5]) AS window_end_ms
    FROM words)
SELECT word, window_end_ms, count(*) AS word_count FROM counted GROUP BY ALL"""
