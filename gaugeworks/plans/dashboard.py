"""Dashboard panels and the alert rule, computed over the full history.

Trailing-window panels are computed for every refresh in the history. For point-in-time queries
over the stored series, see ``monitoring``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from gaugeworks.functions.times import MINUTE_MS, window_start
from gaugeworks.operators import panels
from gaugeworks.operators.merges import union_all
from gaugeworks.operators.ordered import Aggregation, with_row_number, row_count
from gaugeworks.operators.panels import BUCKET_MS, REFRESH_MS
from gaugeworks.operators.readings import filter_valid_readings
from gaugeworks.operators.screening import filter_valid_rows
from gaugeworks.operators.sensors import get_latest_sensors
from gaugeworks.operators.series import (
    PRESSURES,
    SMOKE_ALERTS,
    TEMPERATURES,
    Measurement,
    is_within_age,
    get_max_timestamp_micros,
)
from gaugeworks.sources.inputs import Source, read_table
from gaugeworks.sources.workspace import Output, Workspace


def panel_mean_filled(
    spark: SparkSession,
    source: Source,
    *,
    bucket_seconds: Sequence[int] = (1, 5),
    panel_seconds: int = 60,
) -> DataFrame:
    """Compute mean temperature per sensor and bucket, filling a panel's empty buckets with null."""
    return panels.compute_gap_filled_means(
        _read_points(spark, source, TEMPERATURES), bucket_seconds, panel_seconds
    )


def panel_recent_max(
    spark: SparkSession,
    source: Source,
    *,
    range_ms: int = 10_000,
    refresh_ms: int = REFRESH_MS,
    critical_above: float = 0.987,
) -> DataFrame:
    """Compute each sensor's trailing maximum temperature per refresh and flag critical values."""
    aggregations = {"max_value": Aggregation("max", "value")}
    maxima = panels.aggregate_trailing_window(
        _read_points(spark, source, TEMPERATURES), aggregations, range_ms, refresh_ms
    )
    return maxima.withColumn("critical", col("max_value") > critical_above)


def panel_sensor_summary(
    spark: SparkSession,
    source: Source,
    *,
    range_ms: int = 10_000,
    refresh_ms: int = REFRESH_MS,
) -> DataFrame:
    """Compute each sensor's trailing mean, exact median, min, max and p95 temperature."""
    return panels.summarize_trailing_window(
        _read_points(spark, source, TEMPERATURES), range_ms, refresh_ms
    )


def panel_pressure_median(
    spark: SparkSession, source: Source, *, bucket_ms: int = BUCKET_MS
) -> DataFrame:
    """Compute the exact median pressure per sensor and bucket."""
    medians = panels.compute_bucket_medians(
        _read_points(spark, source, PRESSURES), bucket_ms
    )
    return medians.withColumnRenamed("median_value", "median_pressure")


def panel_smoke_totals(
    spark: SparkSession,
    source: Source,
    *,
    range_ms: int = MINUTE_MS,
    refresh_ms: int = REFRESH_MS,
) -> DataFrame:
    """Count each sensor's smoke alerts in the trailing window at every refresh."""
    alerts = _read_points(spark, source, SMOKE_ALERTS)
    return panels.aggregate_trailing_window(
        alerts, {"alert_count": row_count()}, range_ms, refresh_ms
    )


def panel_heat_grid(
    spark: SparkSession,
    source: Source,
    *,
    bucket_ms: int = BUCKET_MS,
    per_unit: int = 20,
) -> DataFrame:
    """Count temperature points across all sensors per time and value bucket for a heatmap."""
    return panels.compute_heatmap(
        _read_points(spark, source, TEMPERATURES), bucket_ms, per_unit
    )


def panel_series_legend(
    spark: SparkSession, source: Source, *, bucket_ms: int = BUCKET_MS
) -> DataFrame:
    """Compute the average, latest, minimum and maximum of each sensor's bucket means."""
    return panels.compute_legend_stats(
        _read_points(spark, source, TEMPERATURES), bucket_ms
    )


def panel_selected_series(
    spark: SparkSession,
    source: Source,
    *,
    sensors: Sequence[str] = ("1", "2"),
    range_ms: int = MINUTE_MS,
    now_ms: int | None = None,
) -> DataFrame:
    """Return the selected sensors' raw points in a trailing window, numbered in time order.

    The window ends at ``now_ms``, which defaults to the latest stored reading's timestamp.
    """
    readings = read_table(spark, source, "db_readings")
    event_time = col("reading_timestamp")
    now_micros = (
        get_max_timestamp_micros(readings, "reading_timestamp")
        if now_ms is None
        else now_ms * 1000
    )
    selected = (
        filter_valid_rows(readings, TEMPERATURES.checks())
        .filter(
            col("sensor_id").isin(*sensors)
            & is_within_age("reading_timestamp", range_ms, now_micros)
        )
        .filter(event_time <= timestamp_micros(lit(now_micros).cast("long")))
        .withColumn("micros", unix_micros(event_time))
    )
    return with_row_number(
        selected, ["sensor_id"], ["micros", "reading_id"], "position"
    ).select(
        "sensor_id", "position", "reading_id", "reading_timestamp", "reading_value"
    )


def sustained_alerts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    above: float = 0.57,
    range_ms: int = 5 * MINUTE_MS,
    for_ms: int = 5 * MINUTE_MS,
) -> DataFrame:
    """Every minute, alert on sensors whose trailing average has exceeded ``above`` for ``for_ms``.

    Returns the ``alert_states`` table, with states 'ok', 'pending', 'alerting' or 'no_data'.
    """
    buckets = panels.bucket_means(_read_points(spark, source, TEMPERATURES))
    states = panels.evaluate_alert_rule(buckets, above, range_ms, for_ms)
    return Workspace.of(spark, output).save("alert_states", states)


def dashboard_minute_rollup(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Roll up temperature, pressure and smoke alerts per sensor and minute, with the sensor model.

    The three measurements are unioned and aggregated together to avoid outer joins. Returns the
    ``minute_rollup`` table.
    """

    def bucket_by_minute(
        points: DataFrame, time_col: str, value_col: str, output_col: str
    ) -> DataFrame:
        return points.select(
            col("sensor_id").cast("string").alias("sensor"),
            window_start(time_col, MINUTE_MS).alias("minute_start_ms"),
            col(value_col).alias(output_col),
        )

    medians = panels.compute_bucket_medians(
        _read_points(spark, source, PRESSURES), MINUTE_MS
    )
    measurements = union_all(
        bucket_by_minute(
            _read_points(spark, source, TEMPERATURES), "time_ms", "value", "temperature"
        ),
        bucket_by_minute(medians, "bucket_start_ms", "median_value", "pressure"),
        bucket_by_minute(
            _read_points(spark, source, SMOKE_ALERTS), "time_ms", "value", "alert"
        ),
    )
    rollup = measurements.groupBy("sensor", "minute_start_ms").agg(
        avg("temperature").alias("mean_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.max("pressure").alias("median_pressure"),
        count("alert").alias("smoke_alerts"),
    )
    sensor_models = get_latest_sensors(
        read_table(spark, source, "sensor_info_feed")
    ).select(col("sensor_id").cast("string").alias("sensor"), "sensor_model")
    return Workspace.of(spark, output).save(
        "minute_rollup", rollup.join(sensor_models, "sensor", "left")
    )


def sensor_summary_approx(
    spark: SparkSession, source: Source, *, accuracy: int = 1_000
) -> DataFrame:
    """Summarize each sensor's full reading history in a single pass.

    Count, mean, min and max are exact. Median and p95 use a mergeable sketch with a relative rank
    error of at most ``1 / accuracy``, so memory use stays low however many readings a sensor has.
    """
    sensor_stats = (
        filter_valid_readings(read_table(spark, source, "sensor_readings"))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("reading_count"),
            avg("temperature").alias("mean_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            percentile_approx("temperature", [0.5, 0.95], accuracy).alias("at"),
        )
    )
    percentile_columns = {
        "median_temperature": col("at")[0],
        "p95_temperature": col("at")[1],
    }
    return sensor_stats.withColumns(percentile_columns).drop("at")


def _read_points(
    spark: SparkSession, source: Source, measurement: Measurement
) -> DataFrame:
    return measurement.points(read_table(spark, source, measurement.table))
