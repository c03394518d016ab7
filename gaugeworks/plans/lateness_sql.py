"""Reference SQL for the ``lateness`` jobs with their default settings."""

from gaugeworks.plans.common_sql import (
    CELSIUS_EXPR,
    PRECEDING_ROWS_WINDOW,
    READINGS_CTE,
    window_end_expr,
)

_WATERMARK_CTE = f"""{READINGS_CTE},
marked AS (SELECT *, max(ts_ms) OVER {PRECEDING_ROWS_WINDOW} - 5000 AS watermark_ms FROM readings)"""


def _windowed_cte(size_ms: int) -> str:
    return f"""{_WATERMARK_CTE},
windowed AS (
    SELECT *, {window_end_expr(size_ms)} AS window_end_ms,
           coalesce(watermark_ms >= window_end_ms - 1, false) AS late
    FROM marked)"""


LATE_READINGS = f"""
WITH {_WATERMARK_CTE}
SELECT seq, sensor_id, ts_ms, temperature, watermark_ms, ts_ms < watermark_ms - 55000 AS late_at_60s
FROM marked WHERE ts_ms < watermark_ms"""

WINDOW_FIRST_ON_TIME = f"""
WITH {_windowed_cte(10000)}
SELECT seq, if(late, 'late', 'first') AS output, sensor_id, window_end_ms, ts_ms, temperature
FROM windowed
QUALIFY late OR seq = min(seq) OVER (PARTITION BY sensor_id, window_end_ms, late)"""

ALLOWED_LATENESS_COUNTS = f"""
WITH {_windowed_cte(10000)},
counted AS (
    SELECT sensor_id, window_end_ms,
           row_number() OVER (PARTITION BY sensor_id, window_end_ms ORDER BY seq) AS reading_count
    FROM windowed WHERE coalesce(watermark_ms < window_end_ms + 4999, true)
    QUALIFY late OR seq = max(seq) OVER (PARTITION BY sensor_id, window_end_ms, late))
SELECT *, if(reading_count = min(reading_count) OVER (PARTITION BY sensor_id, window_end_ms),
             'first', 'update') AS kind
FROM counted"""

WINDOW_AVG_ON_TIME = f"""
WITH {_windowed_cte(5000)}
SELECT sensor_id, window_end_ms, count(*) FILTER (NOT late) AS on_time_count,
       count(*) FILTER (late) AS late_count, avg({CELSIUS_EXPR}) FILTER (NOT late) AS on_time_celsius,
       avg({CELSIUS_EXPR}) AS complete_celsius
FROM windowed GROUP BY ALL"""

BOUNDED_WATERMARK = f"""
WITH {_WATERMARK_CTE}
SELECT seq, sensor_id, ts_ms, watermark_ms, coalesce(ts_ms < watermark_ms, false) AS is_late
FROM marked"""

MARKER_WATERMARK = f"""
WITH {READINGS_CTE}
SELECT seq, sensor_id, ts_ms,
       max(if(sensor_id = 'sensor_1', ts_ms, NULL)) OVER {PRECEDING_ROWS_WINDOW} - 60000 AS watermark_ms,
       coalesce(ts_ms < watermark_ms, false) AS is_late
FROM readings"""
