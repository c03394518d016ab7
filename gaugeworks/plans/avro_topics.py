"""Publish and consume customers and payments as Avro records framed with their schema id.

Producers register their schemas in the output's ``schema_registry`` table. Consumers look up each
record's writer schema there, and dead-letter undecodable records with their raw bytes and status.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, struct

from gaugeworks.functions.avro_schema import parse_schema
from gaugeworks.functions.numbers import is_finite, long
from gaugeworks.functions.text import lower_hex
from gaugeworks.microbatch.consumer import consume
from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.steps import Outputs, Step, run_micro_batches
from gaugeworks.operators import framing
from gaugeworks.operators.customers import profile_checks
from gaugeworks.operators.merges import union_all
from gaugeworks.operators.offsets import RECORD_ID, deduplicate_records
from gaugeworks.operators.screening import (
    filter_valid_rows,
    filter_rejected_rows,
    required,
)
from gaugeworks.session import run_concurrently
from gaugeworks.sources.folders import Folder
from gaugeworks.sources.inputs import (
    TOPIC_RECORDS_TABLE,
    Source,
    read_table,
    stream_table,
)
from gaugeworks.sources.record_schemas import CUSTOMER_V1, CUSTOMER_V2, PAYMENT
from gaugeworks.sources.registry import register_schemas
from gaugeworks.sources.workspace import Output, Workspace


def customer_avro_publish(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "customers_avro",
    partitions: int = 6,
    schemas: Mapping[int, str] | None = None,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Publish each complete customer profile once per schema version, without a key.

    ``schemas`` maps ids to schemas and defaults to the first two versions. A schema that is not
    backward and forward compatible with the topic's previous version is rejected before anything
    is published. Incomplete profiles go to ``profiles_rejected``. Returns hex-encoded values.
    """
    workspace = Workspace.of(spark, output)
    schemas = {
        int(schema_id): schema
        for schema_id, schema in (schemas or {1: CUSTOMER_V1, 2: CUSTOMER_V2}).items()
    }
    register_schemas(workspace, topic, schemas)
    topic_log = workspace.topic(
        topic, partitions, "profile_id bigint, schema_id bigint"
    )
    dead_letter_table = workspace.files("profiles_rejected")

    def publish_batch(profiles: DataFrame, step: Step) -> Outputs:
        encoded_versions = [
            struct(
                long(schema_id).alias("schema_id"),
                framing.encode_framed(schema_id, schema).alias("record_value"),
            )
            for schema_id, schema in schemas.items()
        ]
        valid_profiles = filter_valid_rows(profiles, profile_checks())
        records = step.cache(
            valid_profiles.select("profile_id", inline(array(*encoded_versions)))
        )
        return {
            topic_log: records,
            dead_letter_table: filter_rejected_rows(profiles, profile_checks()),
        }

    profiles = stream_table(spark, source, "customer_profiles", pace)
    run_micro_batches(profiles, workspace, f"publish_{topic}", pace, publish_batch)
    value_hex = lower_hex("record_value").alias("value_hex")
    return topic_log.read().select("profile_id", "schema_id", value_hex)


def payment_avro_publish(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "payments_avro",
    partitions: int = 3,
    schema_id: int = 4,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Publish each row of the ``payments`` table without a key.

    Payments without an id or a finite amount go to ``payments_rejected``. Returns the published
    payments with their hex-encoded values.
    """
    workspace = Workspace.of(spark, output)
    register_schemas(workspace, topic, {schema_id: PAYMENT})
    topic_log = workspace.topic(topic, partitions, "id string, amount double")
    dead_letter_table = workspace.files("payments_rejected")
    checks = {**required("id"), "no_finite_amount": is_finite("amount")}

    def publish_batch(payments: DataFrame, step: Step) -> Outputs:
        encoded_value = framing.encode_framed(schema_id, PAYMENT)
        records = filter_valid_rows(payments, checks).withColumn(
            "record_value", encoded_value
        )
        return {
            topic_log: records,
            dead_letter_table: filter_rejected_rows(payments, checks),
        }

    payments = stream_table(spark, source, "payments", pace)
    run_micro_batches(payments, workspace, f"publish_{topic}", pace, publish_batch)
    return topic_log.read().select(
        "id", "amount", lower_hex("record_value").alias("value_hex")
    )


def avro_consume(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str,
    reader_schema: str,
    group: str,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Decode a topic's records into ``reader_schema``, regardless of their writer schema version.

    Decoded records go to the table named after ``group``, and failures to the dead-letter table
    ``<group>_undecodable``. Returns one row per record with its ``status``.
    """
    workspace = Workspace.of(spark, output)
    table = workspace.table(group)
    dead_letter_table = workspace.files(f"{group}_undecodable")
    metadata_cols = ["partition_no", "record_offset", "status", "schema_id"]
    field_names = [field.name for field in parse_schema(reader_schema).fields]

    def decode_batch(records: DataFrame, step: Step) -> Outputs:
        # Reload the registry for each batch, since producers may add versions at any time.
        registry = read_table(records.sparkSession, source, "schema_registry")
        decoded = step.cache(framing.decode_as(records, registry, reader_schema))
        return {
            table: decoded.filter("status = 'ok'").select(*metadata_cols, *field_names),
            dead_letter_table: decoded.filter("status != 'ok'").select(
                *metadata_cols, "record_key", "record_value"
            ),
        }

    consume(source, topic, workspace, group, pace, decode_batch)
    return union_all(table.read(), dead_letter_table.read().select(*metadata_cols))


def customer_avro_consume_v2(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "customers_avro",
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Read all customer records with the v2 schema; v1 records get its default email."""
    return avro_consume(
        spark,
        source,
        output,
        topic=topic,
        reader_schema=CUSTOMER_V2,
        group="customers_v2",
        pace=pace,
    )


def customer_avro_consume_v1(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "customers_avro",
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Read all customer records with the v1 schema, for consumers that have not upgraded."""
    return avro_consume(
        spark,
        source,
        output,
        topic=topic,
        reader_schema=CUSTOMER_V1,
        group="customers_v1",
        pace=pace,
    )


def payment_avro_consume(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "payments_avro",
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Decode a payments topic into the typed ``received_payments`` table."""
    return avro_consume(
        spark,
        source,
        output,
        topic=topic,
        reader_schema=PAYMENT,
        group="received_payments",
        pace=pace,
    )


def avro_topics_to_json(
    spark: SparkSession, source: Source, output: Output = None, *, suffix: str = "_avro"
) -> DataFrame:
    """Export every topic ending in ``suffix`` as JSON, using each record's writer schema.

    The output is partitioned by topic under ``json_lines``, and undecodable records go to the
    ``avro_undecodable`` table. Returns the ``avro_dump`` table, with each record's decode result.
    """
    workspace = Workspace.of(spark, output)
    records = read_table(spark, source, TOPIC_RECORDS_TABLE).filter(
        col("topic").endswith(suffix)
    )
    registry = read_table(spark, source, "schema_registry")
    deduplicated = deduplicate_records(records.select(*RECORD_ID, "record_value"))
    failed_payload = expr("if(status = 'ok', NULL, record_value)")
    results = workspace.save(
        "avro_dump",
        framing.decode_to_json(deduplicated, registry).withColumn(
            "record_value", failed_payload
        ),
    )

    def write_json_lines(folder: Folder) -> None:
        lines = results.filter("status = 'ok'").select("topic", "json_text")
        lines.write.partitionBy("topic").text(folder.path)

    undecodable = results.filter("status != 'ok'").drop("json_text")
    run_concurrently(
        spark,
        [
            lambda: workspace.export("json_lines", write_json_lines),
            lambda: workspace.save("avro_undecodable", undecodable),
        ],
    )
    return results.drop("record_value")
