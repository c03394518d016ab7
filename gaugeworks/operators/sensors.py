"""Build the sensor dimension from the sensor info feed and use it to enrich readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from gaugeworks.operators.event_time import as_of
from gaugeworks.operators.merges import last_by_key
from gaugeworks.operators.ordered import Aggregation
from gaugeworks.operators.screening import Checks, filter_valid_rows, required


def sensor_checks() -> Checks:
    """Return the not-null checks for the sensor dimension."""
    return required("sensor_id", "sensor_model", "managed_by")


def get_latest_sensors(feed: DataFrame) -> DataFrame:
    """Return each sensor's model and manager from its latest valid row."""
    return last_by_key(
        filter_valid_rows(feed, sensor_checks()), ["sensor_id"], ["seq"]
    ).drop("seq")


def format_sensor_ids(df: DataFrame) -> DataFrame:
    """Convert a numeric ``sensor_id`` to the ``sensor_<id>`` format used in readings."""
    formatted_id = concat(lit("sensor_"), col("sensor_id").cast("string"))
    return df.withColumn("sensor_id", formatted_id)


def enrich_readings(
    readings: DataFrame, sensors: DataFrame, pressures: DataFrame
) -> DataFrame:
    """Add the sensor's model, manager and latest pressure as of each reading's event time."""
    samples = format_sensor_ids(pressures).selectExpr(
        "source_id AS seq", "sensor_id", "time_ms AS ts_ms", "value", "time_ms"
    )
    pressure_aggs = {
        "pressure": Aggregation("last", "value"),
        "pressure_ms": Aggregation("last", "time_ms"),
    }
    enriched = as_of(readings, samples, ["sensor_id"], pressure_aggs)
    enriched = enriched.join(format_sensor_ids(sensors), "sensor_id", "left")
    return enriched.select(
        *readings.columns, "sensor_model", "managed_by", *pressure_aggs
    )
