"""Row-level jobs that convert, merge, route and clean the sensor feeds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from gaugeworks.functions.times import HOUR_MS
from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.sinks import (
    append_stream,
    filter_new_rows,
    console_preview,
    write_stream,
)
from gaugeworks.microbatch.steps import Outputs, Step, run_micro_batches
from gaugeworks.operators import readings as ops
from gaugeworks.operators.merges import union_all
from gaugeworks.operators.ordered import check_arrival_order
from gaugeworks.operators.readings import PARIS, READING_COLUMNS, RIO, TOKYO, Site
from gaugeworks.operators.sensors import get_latest_sensors, enrich_readings
from gaugeworks.operators.series import PRESSURES
from gaugeworks.sources.inputs import Source, read_table, stream_table
from gaugeworks.sources.workspace import Output, Workspace


def stream_valid_readings(
    spark: SparkSession, source: Source, pace: Pace, *extra: str
) -> DataFrame:
    """Stream readings that have a sensor ID, a timestamp and a finite temperature."""
    return ops.filter_valid_readings(
        stream_table(spark, source, "sensor_readings", pace), *extra
    )


def celsius_feed(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    preview: bool = False,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Convert the temperature stream from Fahrenheit to Celsius.

    Appends every reading to the ``celsius_feed`` table, with null for missing or non-finite
    temperatures. ``preview`` also prints the first rows of each micro-batch.
    """
    workspace = Workspace.of(spark, output)
    converted = ops.convert_to_celsius(
        stream_table(spark, source, "sensor_readings", pace)
    )
    with (
        console_preview(converted, workspace, "celsius_feed", pace)
        if preview
        else nullcontext()
    ):
        return append_stream(converted, workspace, "celsius_feed", pace)


def sensor_id_tokens(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    stop_words: Sequence[str] = (),
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Split each reading's sensor ID on underscores and emit one row per token.

    Tokens in ``stop_words`` are dropped; the remaining tokens keep their original positions.
    """
    tokens = ops.tokenize_sensor_ids(
        stream_table(spark, source, "sensor_readings", pace), stop_words
    )
    return append_stream(tokens, Workspace.of(spark, output), "sensor_id_tokens", pace)


def union_sites(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sites: Sequence[Site] = (PARIS, TOKYO, RIO),
    own_feeds: Mapping[str, str] | None = None,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Union the Celsius feeds of several sites, prefixing each sensor ID with the site name.

    ``sites`` contains (name, offset in degrees) pairs. ``own_feeds`` maps site names to dedicated
    sources; all other sites share ``source``, which is read only once.
    """
    own_feeds = own_feeds or {}
    sites_by_feed = defaultdict(list)
    for name, offset in sites:
        sites_by_feed[own_feeds.get(name)].append(Site(name, offset))
    site_streams = [
        ops.explode_by_site(
            stream_valid_readings(spark, feed or source, pace), feed_sites
        )
        for feed, feed_sites in sites_by_feed.items()
    ]
    combined = union_all(*site_streams).select(
        "seq",
        concat_ws("_", "location", "sensor_id").alias("site_sensor_id"),
        "ts_ms",
        "celsius",
    )
    return append_stream(combined, Workspace.of(spark, output), "site_readings", pace)


def connect_sites(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sites: Sequence[Site] = (PARIS, TOKYO),
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Merge location-tagged Celsius feeds and cluster the output by sensor.

    Clustering lets single-sensor queries skip most files. Readings are sorted before being
    exploded by site, so each one is shuffled only once.
    """
    workspace = Workspace.of(spark, output)
    table = workspace.table("located_readings")

    def cluster_and_explode(readings: DataFrame, step: Step) -> Outputs:
        return {table: ops.explode_by_site(ops.cluster_by_sensor(readings), sites)}

    run_micro_batches(
        stream_valid_readings(spark, source, pace),
        workspace,
        "connect_sites",
        pace,
        cluster_and_explode,
    )
    return table.read()


def split_high_low(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    high_from: float = 100.0,
    spread: str | None = None,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Route each reading to the ``high_readings`` or ``low_readings`` table.

    ``spread`` optionally repartitions the rows first: 'random', 'even', 'sensor' or 'single'.
    Returns the union of both tables, distinguished by the ``route`` column.
    """
    workspace = Workspace.of(spark, output)
    high_table = workspace.table("high_readings")
    low_table = workspace.table("low_readings")
    is_high = col("temperature") >= high_from

    def route_batch(readings: DataFrame, step: Step) -> Outputs:
        readings = ops.repartition_readings(readings, spread)
        return {
            high_table: readings.filter(is_high),
            low_table: readings.filter(~is_high),
        }

    run_micro_batches(
        stream_valid_readings(spark, source, pace),
        workspace,
        "split_high_low",
        pace,
        route_batch,
    )
    combined = union_all(
        high_table.read().withColumn("route", lit("high")),
        low_table.read().withColumn("route", lit("low")),
    )
    return combined.select("seq", "route", "sensor_id", "ts_ms", "temperature")


def freezing_alarms(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    below: float = ops.FREEZING_THRESHOLD,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Emit an alarm for each freezing reading and pass all readings through unchanged.

    Writes the readings to ``checked_readings``. Returns the ``freezing_alarms`` table.
    """
    workspace = Workspace.of(spark, output)
    readings_table = workspace.table("checked_readings")
    alarms_table = workspace.table("freezing_alarms")

    def detect_freezing(readings: DataFrame, step: Step) -> Outputs:
        return {readings_table: readings, alarms_table: ops.freezing(readings, below)}

    readings_stream = stream_valid_readings(
        spark, source, pace, "location", "arrived_at"
    )
    run_micro_batches(
        readings_stream, workspace, "freezing_alarms", pace, detect_freezing
    )
    return alarms_table.read()


def smoke_levels(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = BACKLOG
) -> DataFrame:
    """Classify each smoke density as Low (up to 3), Medium (up to 6) or High."""
    samples = stream_table(spark, source, "smoke_samples", pace)
    levels = samples.select(
        "seq", "sensor_id", "ts_ms", ops.classify_smoke_level().alias("level")
    )
    return append_stream(levels, Workspace.of(spark, output), "smoke_levels", pace)


def reading_dedupe(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = BACKLOG
) -> DataFrame:
    """Deduplicate readings, keeping the first delivery no matter how late a duplicate arrives.

    The deduplication key is sensor ID, timestamp and temperature. The ``first_deliveries`` table
    records the keys already seen, so the job needs no separate state. Each micro-batch scans only
    the hours for which it has readings.
    """
    workspace = Workspace.of(spark, output)
    table = workspace.spanned_table("first_deliveries", "ts_ms", HOUR_MS)
    dedup_keys = ["ts_ms", "sensor_id", "temperature"]

    def deduplicate_batch(readings: DataFrame, step: Step) -> Outputs:
        check_arrival_order(readings, step)
        deduplicated = (
            readings.groupBy(*dedup_keys)
            .agg(F.min("seq").alias("seq"))
            .select(*READING_COLUMNS)
        )
        return {table: filter_new_rows(table, deduplicated, dedup_keys, step)}

    run_micro_batches(
        stream_valid_readings(spark, source, pace),
        workspace,
        "reading_dedupe",
        pace,
        deduplicate_batch,
    )
    return table.read()


def readings_enrich(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = BACKLOG
) -> DataFrame:
    """Enrich each reading with its sensor's model, manager and pressure as of the event time.

    Sensor metadata and pressure samples are reloaded for each micro-batch; the added columns are
    null where there is no match. Returns the ``enriched_readings`` table.
    """
    workspace = Workspace.of(spark, output)
    table_name = "enriched_readings"

    def enrich_batch(readings: DataFrame) -> DataFrame:
        sensors = get_latest_sensors(read_table(spark, source, "sensor_info_feed"))
        pressures = PRESSURES.points(read_table(spark, source, PRESSURES.table))
        return enrich_readings(readings, sensors, pressures)

    readings = stream_valid_readings(spark, source, pace.in_any_order())
    return write_stream(
        readings, workspace, table_name, pace, workspace.table(table_name), enrich_batch
    )
