"""Convert the dashboard's three measurements to time series points."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, unix_millis

from gaugeworks.functions.numbers import is_finite, to_exact_long
from gaugeworks.functions.times import ceiling_millis
from gaugeworks.operators.readings import smoke_alarm_checks
from gaugeworks.operators.screening import (
    Checks,
    filter_valid_rows,
    first_failure_reason,
    required,
)


@dataclass(frozen=True)
class Measurement:
    """Mapping from the rows of one input table to time series points.

    A point has a ``source_id``, a ``sensor_id``, a ``value`` and two millisecond timestamps:
    ``time_ms`` is rounded down, for end-exclusive buckets, and ``until_ms`` is rounded up, for
    start-exclusive trailing ranges. If ``redelivered`` is set, rows with the same id are
    duplicates.
    """

    name: str
    table: str
    id_column: str
    checks: Callable[[], Checks]
    columns: Callable[[], dict[str, Column]]
    redelivered: bool = False

    def points(self, df: DataFrame) -> DataFrame:
        columns = {"source_id": col(self.id_column), **self.columns()}
        valid_rows = filter_valid_rows(df, self.checks())
        return valid_rows.select(*(expr.alias(name) for name, expr in columns.items()))

    def long_form(self, df: DataFrame) -> DataFrame:
        """Project all rows to the common measurement schema, with a ``reason`` for invalid rows."""
        columns = self.columns()
        return df.select(
            lit(self.name).alias("measurement"),
            col(self.id_column).alias("source_id"),
            columns["sensor_id"].cast("string").alias("sensor"),
            columns["time_ms"].alias("time_ms"),
            columns["until_ms"].alias("until_ms"),
            columns["value"].cast("double").alias("value"),
            first_failure_reason(self.checks()).alias("reason"),
        )


def _build_time_columns(timestamp_col: str) -> dict[str, Column]:
    return {
        "time_ms": unix_millis(timestamp_col),
        "until_ms": ceiling_millis(timestamp_col),
    }


TEMPERATURES = Measurement(
    "temperature_readings",
    "db_readings",
    "reading_id",
    lambda: {**required("sensor_id"), "no_finite_value": is_finite("reading_value")},
    lambda: {
        "sensor_id": col("sensor_id"),
        "value": col("reading_value"),
        **_build_time_columns("reading_timestamp"),
    },
)

PRESSURES = Measurement(
    "sensor_pressure",
    "pressure_samples",
    "seq",
    lambda: {
        **required("sampled_at", "pressure"),
        "no_whole_sensor_id": to_exact_long("sensor_id").isNotNull(),
    },
    lambda: {
        "sensor_id": to_exact_long("sensor_id"),
        "value": col("pressure"),
        **_build_time_columns("sampled_at"),
    },
)

SMOKE_ALERTS = Measurement(
    "smoke_alerts",
    "smoke_samples",
    "seq",
    lambda: {**smoke_alarm_checks(), **required("ts_ms")},
    lambda: {
        "sensor_id": col("sensor_id"),
        "value": lit(1),
        "time_ms": col("ts_ms"),
        "until_ms": col("ts_ms"),
    },
)

# Each subsequent change to the readings table produces an additional temperature point.
CHANGES = replace(
    TEMPERATURES, table="db_changes", id_column="change_seq", redelivered=True
)

MEASUREMENTS_BY_TABLE = {
    m.table: m for m in (TEMPERATURES, PRESSURES, SMOKE_ALERTS, CHANGES)
}


def get_max_timestamp_micros(df: DataFrame, timestamp_col: str) -> int | None:
    """Return the maximum timestamp in epoch microseconds, or None if there is none."""
    return df.agg(unix_micros(F.max(timestamp_col))).collect()[0][0]


def is_within_age(
    timestamp_col: str, age_ms: Column | int, now_micros: int | None
) -> Column:
    """Check whether a timestamp is strictly less than ``age_ms`` old as of ``now_micros``."""
    now = lit(now_micros).cast("long")
    return col(timestamp_col) > timestamp_micros(now - lit(age_ms).cast("long") * 1000)
