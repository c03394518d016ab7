"""Customer record jobs: JSON schema validation and Avro serialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, expr, lit

from gaugeworks.functions.avro_schema import record_schema
from gaugeworks.functions.json_values import to_json_line
from gaugeworks.microbatch.consumer import consume
from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.steps import Outputs, Step
from gaugeworks.operators.customers import (
    flatten_records,
    to_nested_records,
    profile_checks,
)
from gaugeworks.operators.framing import to_record_columns
from gaugeworks.operators.json_records import check_records, with_parsed_json
from gaugeworks.operators.merges import union_all
from gaugeworks.operators.offsets import deduplicate_records
from gaugeworks.operators.screening import (
    filter_valid_rows,
    filter_rejected_rows,
    required,
)
from gaugeworks.session import allow_duplicate_json_keys, run_concurrently
from gaugeworks.sources import record_schemas
from gaugeworks.sources.avro_files import read_avro, select_fields, write_avro
from gaugeworks.sources.folders import Folder
from gaugeworks.sources.inputs import (
    Source,
    resolve_table_location,
    read_table,
    read_topic,
)
from gaugeworks.sources.workspace import Output, Workspace

_POSITION = ("partition_no", "record_offset")


def customer_validate(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "customers_json",
    schema: str = record_schemas.CUSTOMER_V2,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Validate raw JSON customer records against a schema and list all violations per record.

    Writes valid records to ``valid_customers`` and invalid ones to ``valid_customers_rejected``.
    """
    workspace = Workspace.of(spark, output)
    valid_df, rejected_df = _validate_and_route(
        source, workspace, topic, schema, "valid_customers", pace
    )
    return union_all(
        valid_df.select(*_POSITION, lit(True).alias("valid"), lit("").alias("errors")),
        rejected_df.select(*_POSITION, lit(False).alias("valid"), "errors"),
    )


def customer_apply_defaults(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "customers_json",
    schema: str = record_schemas.CUSTOMER_WITH_DEFAULTS,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Fill missing JSON customer fields with schema defaults and count the defaulted fields.

    Returns the ``completed_customers`` table. Records with a type mismatch are written to
    ``completed_customers_rejected``.
    """
    workspace = Workspace.of(spark, output)
    return _validate_and_route(
        source, workspace, topic, schema, "completed_customers", pace
    )[0]


def customer_avro_files(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "customers_json",
    schema: str = record_schemas.CUSTOMER_V1,
    also_read: Sequence[str] = ("not_here",),
) -> DataFrame:
    """Write JSON customer records that match a runtime schema to Avro and read them back.

    Writes the files to ``customer_files`` and invalid records to ``customer_files_rejected``.
    ``also_read`` lists additional fields to select; fields missing from the files are null.
    """
    workspace = Workspace.of(spark, output)
    allow_duplicate_json_keys(spark)
    validated = _validate_records(
        deduplicate_records(read_topic(spark, source, topic)), schema
    ).persist()
    try:
        valid_df = validated.filter("valid").select("record.*")
        avro_folder, _ = run_concurrently(
            spark,
            [
                lambda: workspace.export(
                    "customer_files",
                    lambda folder: write_avro(valid_df, folder, schema),
                ),
                lambda: workspace.save(
                    "customer_files_rejected", _filter_invalid_records(validated)
                ),
            ],
        )
    finally:
        validated.unpersist()
    records = read_avro(avro_folder)
    return select_fields(records, list(dict.fromkeys([*records.columns, *also_read])))


def customer_name_files(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    deflate_level: int = 9,
) -> DataFrame:
    """Write customer names to compressed Avro files and read them back with ``full_name`` added.

    The schema is derived from the columns. Writes the files to ``name_files`` and profiles missing
    a first or last name to ``name_files_rejected``. A missing nickname is rendered as 'null'.
    """
    workspace = Workspace.of(spark, output)
    checks = required("first_name", "last_name")
    profiles = read_table(spark, source, "customer_profiles").select(
        "profile_id", "first_name", "last_name", "nick_name"
    )
    names = filter_valid_rows(profiles, checks).drop("profile_id")
    schema = record_schema("CustomerName", names.schema, nullable=["nick_name"])
    workspace.save("name_files_rejected", filter_rejected_rows(profiles, checks))
    avro_folder = workspace.export(
        "name_files", lambda folder: write_avro(names, folder, schema, deflate_level)
    )
    full_name = concat_ws(
        " ", "first_name", "last_name", coalesce("nick_name", lit("null"))
    )
    return read_avro(avro_folder).withColumn("full_name", full_name)


def customer_files_evolve(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write profiles to one folder in two schema versions and read it with each reader schema.

    Only profiles with a phone number or email address are written as version 2. Writes the Avro
    files to ``profile_files`` and each reader schema's view to ``profile_lines`` as JSON.
    """
    workspace = Workspace.of(spark, output)
    profiles = filter_valid_rows(
        read_table(spark, source, "customer_profiles"), profile_checks()
    )
    schemas_by_version = {1: record_schemas.PROFILE_V1, 2: record_schemas.PROFILE_V2}
    writer_version = expr("if(phone_number IS NULL AND email IS NULL, 1, 2)")

    def write_files(folder: Folder) -> None:
        for version, schema in schemas_by_version.items():
            records = profiles.filter(writer_version == version).select(
                *to_record_columns(schema)
            )
            write_avro(records, folder, schema)

    avro_folder = workspace.export("profile_files", write_files)
    reader_views = [
        read_avro(avro_folder, schema).select(
            "*", lit(version).alias("reader_version"), to_json_line("*").alias("line")
        )
        for version, schema in schemas_by_version.items()
    ]
    combined = union_all(*reader_views)
    writer = combined.select("reader_version", "line").write.partitionBy(
        "reader_version"
    )
    workspace.export("profile_lines", lambda folder: writer.text(folder.path))
    data_columns = [
        name
        for name in combined.columns
        if name not in ("profile_id", "reader_version", "line")
    ]
    return combined.select("profile_id", "reader_version", *data_columns)


def customer_flatten_nested(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Round-trip nested profiles through Avro and flatten them to one row per email.

    Writes files containing a nested record, an array, a union, an enum and a timestamp to
    ``nested_profile_files``. Returns the ``flat_profiles`` table.
    """
    workspace = Workspace.of(spark, output)
    schema = record_schemas.NESTED_PROFILE
    records = to_nested_records(read_table(spark, source, "customer_profiles"))
    avro_folder = workspace.export(
        "nested_profile_files", lambda folder: write_avro(records, folder, schema)
    )
    return workspace.save("flat_profiles", flatten_records(read_avro(avro_folder)))


def avro_files_to_json(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    reader_schema: str | None = None,
) -> DataFrame:
    """Export a folder of Avro files to ``avro_lines`` as JSON Lines, preserving null fields.

    ``source`` is the input folder. Mixed schema versions require a ``reader_schema``.
    """
    records = read_avro(
        Folder(spark, resolve_table_location(source, "avro_files")), reader_schema
    )
    writer = records.select(to_json_line("*")).write
    Workspace.of(spark, output).export(
        "avro_lines", lambda folder: writer.text(folder.path)
    )
    return records


def _validate_records(records: DataFrame, schema: str) -> DataFrame:
    documents = with_parsed_json(
        records.select(*_POSITION, "record_value"), "record_value"
    )
    return check_records(documents, "document", schema).drop("document")


def _filter_invalid_records(validated: DataFrame) -> DataFrame:
    return validated.filter("NOT valid").select(*_POSITION, "errors", "record_value")


def _validate_and_route(
    source: Source, workspace: Workspace, topic: str, schema: str, name: str, pace: Pace
) -> tuple[DataFrame, DataFrame]:
    """Consume a JSON topic and route typed valid records and rejected ones to separate tables."""
    valid_table = workspace.table(name)
    rejected_table = workspace.files(f"{name}_rejected")

    def validate_batch(records: DataFrame, step: Step) -> Outputs:
        validated = step.cache(_validate_records(records, schema))
        valid_df = validated.filter("valid").select(
            *_POSITION, "record.*", "defaulted_count"
        )
        return {
            valid_table: valid_df,
            rejected_table: _filter_invalid_records(validated),
        }

    consume(source, topic, workspace, name, pace, validate_batch)
    return valid_table.read(), rejected_table.read()
