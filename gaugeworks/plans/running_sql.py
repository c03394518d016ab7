"""Reference SQL for the expected output of the ``running`` jobs with default settings."""

from gaugeworks.plans.common_sql import CELSIUS_EXPR, READINGS_CTE

# The last two digits are enough to compute a number modulo 4.
_SHARD_EXPR = (
    "coalesce(try_cast(regexp_extract(sensor_id, '[0-9]{1,2}$') AS INTEGER) % 4, 0)"
)

RUNNING_SUMS = f"""
WITH {READINGS_CTE}
SELECT seq, sensor_id, (sum(ts_ms) OVER so_far)::DECIMAL(38, 0) AS ts_sum,
       sum({CELSIUS_EXPR}) OVER so_far AS celsius_sum
FROM readings WINDOW so_far AS (PARTITION BY sensor_id ORDER BY seq)"""

WATCHED_SENSOR_RUNNING_MAX = f"""
WITH {READINGS_CTE},
peaks AS (
    SELECT *, max(temperature) OVER (ORDER BY seq) AS peak FROM readings
    WHERE sensor_id = 'sensor_9')
SELECT seq, sensor_id, ts_ms, (peak - 32) * (5::DOUBLE / 9) AS max_celsius,
       first_value(ts_ms) OVER (PARTITION BY peak ORDER BY seq) AS peak_ts_ms
FROM peaks"""

HIGH_COUNT_BY_SHARD = f"""
WITH {READINGS_CTE}
SELECT seq, {_SHARD_EXPR} AS shard, row_number() OVER (PARTITION BY shard ORDER BY seq) AS high_count
FROM readings WHERE temperature > 30"""

HIGH_COUNT_BY_SENSOR = f"""
WITH {READINGS_CTE}
SELECT seq, sensor_id, {_SHARD_EXPR} AS shard,
       row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS sensor_count,
       row_number() OVER (PARTITION BY shard ORDER BY seq) AS shard_count
FROM readings WHERE temperature > 60"""

LAST_TEMPERATURE_TABLE = f"""
WITH {READINGS_CTE}
SELECT sensor_id, seq, ts_ms, temperature FROM readings
QUALIFY seq = max(seq) OVER (PARTITION BY sensor_id)"""

CYCLIC_SENSOR_NUMBERS = """
SELECT reading_id, row_number() OVER (ORDER BY reading_timestamp, reading_id) AS position,
       ((position - 1) % 480 + 1)::INTEGER AS sensor_number
FROM db_readings"""

SCALE_AND_SUM = """
SELECT sensor_id, count(*) AS value_count, sum(duration_ms)::DECIMAL(38, 0) AS total_ms,
       sum(duration_ms::HUGEINT * 2)::DECIMAL(38, 0) AS scaled_total_ms
FROM sensor_controls
WHERE kind = 'switch' AND sensor_id IS NOT NULL AND duration_ms IS NOT NULL
GROUP BY ALL"""
