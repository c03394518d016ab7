"""Jobs that parse JSON payloads: REST record batches, and readings in blocks and envelopes."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeworks.functions.avro_schema import parse_schema
from gaugeworks.functions.json_values import to_json_line
from gaugeworks.functions.text import lower_hex
from gaugeworks.functions.times import HOUR_MS
from gaugeworks.microbatch.consumer import consume
from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.sinks import filter_new_rows
from gaugeworks.microbatch.steps import Outputs, Step, run_micro_batches
from gaugeworks.operators import envelopes, requests
from gaugeworks.operators.merges import union_all
from gaugeworks.operators.panels import BUCKET_MEANS_RULE, BUCKET_MS, bucket_means
from gaugeworks.sources import record_schemas
from gaugeworks.sources.inputs import Source, stream_table
from gaugeworks.sources.tables import RangePartitionedTable
from gaugeworks.sources.workspace import Output, Workspace

_POSITION = ("partition_no", "record_offset")
_OUTCOME = ("request_id", "position", "status")


def rest_binary_unpack(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    partitions: int = 3,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Explode REST batches of base64 records and publish the decoded bytes to ``rest_binary``.

    Invalid requests and records go to ``rest_binary_rejected``. Returns accepted and rejected
    rows with their status.
    """
    workspace = Workspace.of(spark, output)
    return _unpack_and_publish(
        source, workspace, "binary", requests.binary_records, partitions, pace
    ).select(
        *_OUTCOME,
        lower_hex("record_key").alias("key_hex"),
        lower_hex("record_value").alias("value_hex"),
        "partition_no",
    )


def rest_json_unpack(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    partitions: int = 3,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Explode REST batches of schemaless JSON records and publish them to ``rest_json``.

    Invalid requests and records go to ``rest_json_rejected``. Returns accepted and rejected
    rows with their status and value type.
    """
    workspace = Workspace.of(spark, output)
    return _unpack_and_publish(
        source, workspace, "json", requests.json_records, partitions, pace
    ).select(
        *_OUTCOME,
        *(f"value_{suffix}" for suffix in ("type", "text", "number", "size")),
        "partition_no",
        col("record_key").alias("key_json"),
        col("record_value").alias("value_json"),
    )


def rest_avro_unpack(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    schema: str = record_schemas.USER,
    partitions: int = 3,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Explode REST batches of JSON-encoded Avro records and publish them to ``rest_avro``.

    Values must conform to ``schema`` and use tagged unions. Invalid requests and records go to
    ``rest_avro_rejected``. Returns accepted and rejected rows with their status and decoded fields.
    """
    workspace = Workspace.of(spark, output)
    explode_records = partial(requests.avro_records, schema_text=schema)
    field_names = [field.name for field in parse_schema(schema).fields]
    records_df = _unpack_and_publish(
        source, workspace, "avro", explode_records, partitions, pace
    )
    return records_df.select(*_OUTCOME, *field_names, "partition_no")


def reading_blocks_unpack(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "reading_blocks",
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Parse a topic of JSON blocks into the typed ``block_readings`` table.

    Invalid blocks and elements go to ``block_readings_rejected``. Returns accepted and rejected
    rows with their status.
    """
    workspace = Workspace.of(spark, output)
    outcome_cols = [*_POSITION, "position", "status"]
    accepted_table = workspace.table("block_readings")
    rejected_table = workspace.files("block_readings_rejected")

    def unpack(batch_df: DataFrame, step: Step) -> Outputs:
        parsed_df = step.cache(
            envelopes.unpack_blocks(_values(batch_df), record_schemas.BLOCK_READING)
        )
        return {
            accepted_table: parsed_df.filter("valid").select(*outcome_cols, "record.*"),
            rejected_table: _filter_invalid_elements(parsed_df),
        }

    consume(source, topic, workspace, "block_readings", pace, unpack)
    readings_df = accepted_table.read().withColumnRenamed(
        "reading_timestamp", "reading_ms"
    )
    return union_all(readings_df, rejected_table.read().select(*outcome_cols))


def reading_envelopes_unwrap(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "reading_envelopes",
    publish_wrapped: bool = False,
    partitions: int = 3,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Normalize a topic of mixed enveloped and plain JSON records to one format and republish it.

    Valid readings go to the ``unwrapped_readings`` table and the ``uniform_readings`` topic,
    where they are enveloped only if ``publish_wrapped`` is set. Other records go to
    ``unwrapped_readings_rejected``. Returns accepted and rejected rows with their status.
    """
    workspace = Workspace.of(spark, output)
    outcome_cols = [*_POSITION, "wrapped", "status"]
    accepted_table = workspace.table("unwrapped_readings")
    rejected_table = workspace.files("unwrapped_readings_rejected")
    topic_sink = workspace.topic(
        "uniform_readings", partitions, "source_offset bigint, source_partition int"
    )
    schema = record_schemas.ENVELOPE_READING
    spark_schema = parse_schema(schema).spark_type
    plain_json = to_json_line(*spark_schema.names)
    enveloped_json = envelopes.encode_envelope(spark_schema, "reading")
    record_value = enveloped_json if publish_wrapped else plain_json

    def unwrap(batch_df: DataFrame, step: Step) -> Outputs:
        parsed_df = step.cache(envelopes.unwrap_envelopes(_values(batch_df), schema))
        valid_df = parsed_df.filter("status = 'ok'").select(*outcome_cols, "record.*")
        normalized_df = valid_df.select(
            col("record_offset").alias("source_offset"),
            col("partition_no").alias("source_partition"),
            col("reading_id").cast("string").alias("record_key"),
            record_value.alias("record_value"),
        )
        rejected_df = parsed_df.filter("status != 'ok'").select(
            *outcome_cols, "errors", "record_value"
        )
        return {
            accepted_table: valid_df,
            topic_sink: normalized_df,
            rejected_table: rejected_df,
        }

    consume(source, topic, workspace, "unwrapped_readings", pace, unwrap)
    readings_df = accepted_table.read().withColumnRenamed(
        "reading_timestamp", "reading_ms"
    )
    return union_all(readings_df, rejected_table.read().select(*outcome_cols))


def topic_to_series_means(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "reading_blocks",
    bucket_ms: int = BUCKET_MS,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Aggregate a topic of JSON blocks into ``series_means``, one mean per sensor and time bucket.

    Valid readings are deduplicated against the ``series_points`` table, appended to it and merged
    into their buckets, however late they arrive. Invalid ones go to ``series_points_rejected``.
    """
    workspace = Workspace.of(spark, output)
    points_table = RangePartitionedTable(
        workspace.files("series_points").root, "reading_timestamp", HOUR_MS
    )
    rejected_table = workspace.files("series_points_rejected")
    means_table = workspace.merged_table("series_means", BUCKET_MEANS_RULE)

    def update_series(batch_df: DataFrame, step: Step) -> Outputs:
        parsed_df = step.cache(
            envelopes.unpack_blocks(_values(batch_df), record_schemas.BLOCK_POINT)
        )
        dedup_cols = ["reading_timestamp", "sensor_id", "reading_guid", "reading_value"]
        deduped_df = (
            parsed_df.filter("valid").select("record.*").dropDuplicates(dedup_cols)
        )
        new_points_df = filter_new_rows(points_table, deduped_df, dedup_cols, step)
        step.write(
            {
                points_table: new_points_df,
                rejected_table: _filter_invalid_elements(parsed_df),
            }
        )
        column_renames = {"reading_timestamp": "time_ms", "reading_value": "value"}
        return {
            means_table: bucket_means(
                points_table.read_last_write().withColumnsRenamed(column_renames),
                bucket_ms,
            )
        }

    consume(source, topic, workspace, "series_means", pace, update_series)
    return means_table.read().drop("value_sum")


def _values(records: DataFrame) -> DataFrame:
    return records.select(*_POSITION, "record_value")


def _filter_invalid_elements(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("NOT valid").drop("valid", "record")


def _unpack_and_publish(
    source: Source,
    workspace: Workspace,
    body_format: str,
    explode_records: Callable[[DataFrame], DataFrame],
    partitions: int,
    pace: Pace,
) -> DataFrame:
    """Publish the valid records of one body format and write the accepted and rejected tables."""
    name = f"rest_{body_format}"
    topic_sink = workspace.topic(name, partitions, "request_id bigint, position int")
    accepted_table = workspace.files(f"{name}_accepted")
    rejected_table = workspace.files(f"{name}_rejected")

    def publish(batch_df: DataFrame, step: Step) -> Outputs:
        records_df = step.cache(explode_records(batch_df))
        valid_df = records_df.filter("status = 'ok'").drop("evidence")
        rejected_df = records_df.filter("status != 'ok'").select(*_OUTCOME, "evidence")
        return {
            topic_sink: valid_df,
            accepted_table: valid_df,
            rejected_table: rejected_df,
        }

    requests_df = stream_table(workspace.spark, source, "rest_batches", pace)
    run_micro_batches(
        requests_df.filter(col("body_format") == body_format),
        workspace,
        name,
        pace,
        publish,
    )
    return union_all(accepted_table.read(), rejected_table.read())
