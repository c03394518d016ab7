"""Row-by-row work on the temperature and smoke feeds. The same functions serve streams."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from gaugeworks.functions.numbers import WIDE_INTEGER, celsius, is_finite, is_odd
from gaugeworks.functions.text import split_tokens
from gaugeworks.operators.screening import Checks, filter_valid_rows, required
from gaugeworks.session import get_shuffle_parallelism

READING_COLUMNS = ("seq", "sensor_id", "ts_ms", "temperature")

FREEZING_THRESHOLD = 32.0

# The smoke levels in rising order, each with the greatest density that it covers.
SMOKE_LEVELS = {"Low": 3.0, "Medium": 6.0, "High": float("inf")}


class Site(NamedTuple):
    """A place whose readings are shifted by ``offset`` degrees Celsius."""

    name: str
    offset: float


PARIS = Site("paris", 0.0)
TOKYO = Site("tokyo", -10.0)
RIO = Site("rio", 10.0)


def reading_checks() -> Checks:
    return {
        **required("sensor_id", "ts_ms"),
        "no_finite_temperature": is_finite("temperature"),
    }


def filter_valid_readings(readings: DataFrame, *extra: str) -> DataFrame:
    """The readings with a sensor, a time and a finite temperature, in the ``READING`` columns."""
    return filter_valid_rows(readings, reading_checks()).select(
        *READING_COLUMNS, *extra
    )


def convert_to_celsius(readings: DataFrame) -> DataFrame:
    """Every reading with ``celsius`` for its temperature, null where that is not finite."""
    degrees = when(is_finite("temperature"), celsius("temperature"))
    return readings.select("seq", "sensor_id", "ts_ms", degrees.alias("celsius"))


def tokenize_sensor_ids(
    readings: DataFrame, stop_words: Collection[str] = ()
) -> DataFrame:
    """One row per underscore-separated token of each reading's sensor id."""
    pieces = posexplode(split_tokens("sensor_id", "_")).alias("position", "token")
    tokens = readings.filter("sensor_id IS NOT NULL").select("seq", pieces)
    return tokens.filter(~col("token").isin(*stop_words)) if stop_words else tokens


def explode_by_site(readings: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Each reading once per site, with the site as ``location`` and its own ``celsius``.

    This equals a union of one feed per site, but scans the readings only once.
    """
    literals = [
        struct(lit(name).alias("location"), lit(float(offset)).alias("offset"))
        for name, offset in sites
    ]
    degrees = celsius("temperature") + col("offset")
    return readings.select(*READING_COLUMNS, inline(array(*literals))).select(
        "seq", "location", "sensor_id", "ts_ms", degrees.alias("celsius")
    )


def cluster_by_sensor(readings: DataFrame) -> DataFrame:
    """Put each sensor's rows next to each other. A busy sensor spans neighbouring tasks."""
    return readings.orderBy("sensor_id", "seq")


def repartition_readings(readings: DataFrame, how: str | None) -> DataFrame:
    """Move rows between workers without changing them.

    ``how`` is 'random', 'even', 'sensor' (a sensor too large for one task is still split),
    'single' (for output that has to be one file), or None to leave them where they are.
    """
    width = get_shuffle_parallelism(readings.sparkSession)
    ways = {
        None: lambda: readings,
        # A hash, unlike rand(), sends a row to the same place when a lost task runs again.
        "random": lambda: readings.repartition(width, xxhash64(*readings.columns)),
        "even": lambda: readings.repartition(width),
        "sensor": lambda: readings.hint("rebalance", "sensor_id"),
        "single": lambda: readings.repartition(1),
    }
    if how not in ways:
        raise ValueError(f"cannot spread rows by {how!r}; choose one of {list(ways)}")
    return ways[how]()


def freezing(readings: DataFrame, below: float = FREEZING_THRESHOLD) -> DataFrame:
    """The readings colder than ``below`` degrees Fahrenheit, each with an alarm ``message``."""
    message = concat(
        lit("detected a freezing temperature of "),
        col("temperature").cast("string"),
        lit(" from sensor "),
        "sensor_id",
    )
    return readings.filter(col("temperature") < below).select(
        *READING_COLUMNS, message.alias("message")
    )


def classify_smoke_level(density: str = "density") -> Column:
    """The name of a density's level, or null if the density is not finite."""
    bands = [when(col(density) <= limit, name) for name, limit in SMOKE_LEVELS.items()]
    return when(is_finite(density), coalesce(*bands))


def smoke_alarm_checks() -> Checks:
    """A detector raises an alarm by sending an odd status code."""
    return {**required("sensor_id"), "no_alarm": is_odd("status_code")}


def compute_scaled_totals(
    rows: DataFrame, key: str, value: str, factor: int
) -> DataFrame:
    """Count, ``total`` and ``scaled_total`` of whole numbers per key, exact beyond 64 bits."""
    sums = (
        filter_valid_rows(rows, required(key, value))
        .groupBy(key)
        .agg(
            count("*").alias("value_count"),
            F.sum(col(value).cast(WIDE_INTEGER)).alias("total"),
        )
    )
    return sums.withColumn("scaled_total", (col("total") * factor).cast(WIDE_INTEGER))
