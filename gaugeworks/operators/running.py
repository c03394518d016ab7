"""Running aggregates emitted for every reading, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, struct

from gaugeworks.functions.numbers import WIDE_INTEGER, celsius
from gaugeworks.functions.text import shard_of
from gaugeworks.operators.memory import STATELESS, StateStore
from gaugeworks.operators.ordered import Aggregation, accumulate_by_arrival, row_count


def sums(readings: DataFrame, memory: StateStore = STATELESS) -> DataFrame:
    """Compute each sensor's running sums of timestamps (exact) and Celsius temperatures."""
    aggs = {
        "ts_sum": Aggregation("sum", col("ts_ms").cast(WIDE_INTEGER)),
        "celsius_sum": Aggregation("sum", celsius("temperature")),
    }
    return accumulate_by_arrival(readings, ["sensor_id"], aggs, memory).select(
        "seq", "sensor_id", *aggs
    )


def peaks(readings: DataFrame, memory: StateStore = STATELESS) -> DataFrame:
    """Compute each sensor's running maximum in Celsius and the timestamp of its first occurrence."""
    candidate = struct("temperature", bitwise_not("seq").alias("earliness"), "ts_ms")
    return accumulate_by_arrival(
        readings, ["sensor_id"], {"peak": Aggregation("max", candidate)}, memory
    ).select(
        "seq",
        "sensor_id",
        "ts_ms",
        celsius("peak.temperature").alias("max_celsius"),
        col("peak.ts_ms").alias("peak_ts_ms"),
    )


def high_readings(readings: DataFrame, above: float, num_shards: int) -> DataFrame:
    """Return readings whose temperature exceeds ``above``, each with its sensor's ``shard``.

    The shard is derived from the sensor id alone, so counts don't depend on the number of workers.
    """
    above_threshold = readings.filter(col("temperature") > above)
    return above_threshold.select(
        "seq", "sensor_id", shard_of("sensor_id", num_shards).alias("shard")
    )


def counts(rows: DataFrame, memory: StateStore = STATELESS, **keys: str) -> DataFrame:
    """Add running row counts: ``counts(rows, n="shard")`` adds the count per shard as ``n``."""
    for output_col, key_col in keys.items():
        rows = accumulate_by_arrival(rows, [key_col], {output_col: row_count()}, memory)
    return rows
