"""Encoding, decoding and validation of the two JSON message formats used on topics.

A block is ``{"data": [row, ...]}``. An envelope is ``{"schema": ..., "payload": row}``.
Topics that carry envelopes may also contain unwrapped rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    forall,
    from_json,
    is_variant_null,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    try_element_at,
    try_to_binary,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from gaugeworks.functions.json_values import (
    LOSSLESS_JSON,
    array_elements,
    to_json_line,
    member,
    members,
    strict_cast,
)
from gaugeworks.operators.json_records import check_records, with_parsed_json
from gaugeworks.operators.screening import first_failure_reason

# Maps Spark type names to envelope type names. Other types are serialized as strings.
_ENVELOPE_TYPES = {
    "boolean": "boolean",
    "byte": "int8",
    "short": "int16",
    "integer": "int32",
    "long": "int64",
    "float": "float",
    "decimal": "double",
    "double": "double",
    "binary": "bytes",
    "string": "string",
}
_SPARK_TYPES = {
    envelope_type: spark_type for spark_type, envelope_type in _ENVELOPE_TYPES.items()
}


def encode_block(*columns: Column | str) -> Column:
    """Encode the columns as a single-row JSON block."""
    return to_json_line(array(struct(*columns)).alias("data"))


def decode_block(value_col: str, schema: StructType) -> Column:
    """Decode the rows of a block written by ``encode_block``. Other input fails the query."""
    return _parse_field_strict(value_col, "data", ArrayType(schema))


def explode_json_array(df: DataFrame, json_col: str, array_field: str) -> DataFrame:
    """Explode ``array_field`` of the JSON object in ``json_col`` into one row per ``element``.

    ``position`` is zero-based. A document without that array yields one row with position -1.
    Only that row retains ``json_col``, to avoid copying a large document for every element.
    """
    parsed_df = with_parsed_json(df, json_col).withColumn(
        "_all", array_elements(member("document", array_field))
    )
    placeholder = expr("array(cast(NULL AS variant))")
    exploded_df = parsed_df.withColumn("_broken", col("_all").isNull()).select(
        *(name for name in df.columns if name != json_col),
        when(col("_broken"), col(json_col)).alias(json_col),
        "_broken",
        posexplode(coalesce("_all", placeholder)).alias("position", "element"),
    )
    return exploded_df.withColumn("position", expr("if(_broken, -1, position)")).drop(
        "_broken"
    )


def unpack_blocks(records: DataFrame, schema_text: str) -> DataFrame:
    """Explode each block into one row per element and validate it with ``check_records``.

    ``status`` is 'ok', 'bad_record', or 'bad_block' if the value is not a block. Rows that are
    not 'ok' retain the invalid input in ``record_value``.
    """
    validated_df = check_records(
        explode_json_array(records, "record_value", "data"), "element", schema_text
    )
    status_sql = "CASE WHEN position < 0 THEN 'bad_block' WHEN valid THEN 'ok' ELSE 'bad_record' END"
    invalid_value_sql = (
        "if(valid, NULL, coalesce(record_value, binary(to_json(element))))"
    )
    status_df = validated_df.withColumns(
        {"status": expr(status_sql), "record_value": expr(invalid_value_sql)}
    )
    return status_df.drop("element", "defaulted_count")


def encode_envelope(schema: StructType, name: str) -> Column:
    """Encode the columns of ``schema`` as a JSON envelope with an embedded schema."""
    fields = [
        {
            "field": field.name,
            "type": _ENVELOPE_TYPES.get(field.dataType.typeName(), "string"),
            "optional": field.nullable,
        }
        for field in schema
    ]
    envelope_schema = {
        "type": "struct",
        "name": name,
        "optional": False,
        "fields": fields,
    }
    prefix = (
        f'{{"schema":{json.dumps(envelope_schema, separators=(",", ":"))},"payload":'
    )
    return concat(lit(prefix), to_json_line(*schema.names), lit("}"))


def decode_payload(value_col: str, schema: StructType) -> Column:
    """Decode the payload written by ``encode_envelope``. Other input fails the query."""
    return _parse_field_strict(value_col, "payload", schema)


def extract_payload_json(value_col: str) -> Column:
    """Extract the raw JSON payload from an envelope written by ``encode_envelope``."""
    return regexp_extract(
        col(value_col).cast("string"), r'(?s)\]\},"payload":(.*)\}', 1
    )


def validate_envelopes(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validate each payload against its envelope's schema, without type coercion.

    Adds ``fields`` (the declared names and types), ``payload`` (a map of names to JSON values)
    and a failure ``reason``, which is null if the payload is valid and contains all ``keys``.
    """

    def parse_field_schema(field: Column) -> Column:
        return struct(
            strict_cast(member(field, "field"), "string").alias("name"),
            strict_cast(member(field, "type"), "string").alias("type"),
            strict_cast(member(field, "optional"), "boolean")
            .eqNullSafe(True)
            .alias("optional"),
        )

    def is_field_valid(field: Column) -> Column:
        value = try_element_at("payload", field["name"])
        is_null = value.isNull() | is_variant_null(value)
        type_checks = [
            when(
                field["type"] == envelope_type,
                _cast_to_declared_type(value, envelope_type).isNotNull(),
            )
            for envelope_type in _SPARK_TYPES
        ]
        is_known_type = field["type"].isin(*_SPARK_TYPES)
        is_nullable = is_known_type & field["optional"] & ~field["name"].isin(*keys)
        return (
            when(is_null, is_nullable)
            .otherwise(coalesce(*type_checks))
            .eqNullSafe(True)
        )

    names = col("fields.name")
    checks = {
        "tombstone": isnotnull("record_value"),
        "bad_json": isnotnull("document"),
        "no_schema": size(array_distinct(array_compact(names))) == array_size(names),
        "no_payload": isnotnull("payload"),
        "no_key": size(array_except(lit(list(keys)), names)) == 0,
        "bad_record": forall("fields", is_field_valid),
    }
    envelope_cols = {
        "fields": transform(
            array_elements(member("document", "schema.fields")), parse_field_schema
        ),
        "payload": try_variant_get("document", "$.payload", "map<string, variant>"),
    }
    parsed_df = with_parsed_json(records, "record_value").withColumns(envelope_cols)
    fields = transform("fields", lambda field: field.dropFields("optional"))
    return parsed_df.withColumns(
        {"reason": first_failure_reason(checks), "fields": fields}
    ).drop("document")


def declared_columns(fields: Sequence[Sequence[str]]) -> list[Column]:
    """Return a typed column from the validated ``payload`` for each (name, type) pair."""
    return [
        _cast_to_declared_type(
            try_element_at("payload", lit(name)), envelope_type
        ).alias(name)
        for name, envelope_type in fields
    ]


def _cast_to_declared_type(value: Column, envelope_type: str) -> Column:
    """Cast a JSON value to an envelope type. Mismatched or out-of-range values become null."""
    if envelope_type == "bytes":
        return try_to_binary(strict_cast(value, "string"), lit("base64"))
    return strict_cast(
        value, "long" if envelope_type.startswith("int") else envelope_type
    ).try_cast(_SPARK_TYPES[envelope_type])


def unwrap_envelopes(records: DataFrame, schema_text: str) -> DataFrame:
    """Unwrap any envelopes and validate each row with ``check_records``.

    ``wrapped`` flags enveloped rows. ``status`` is 'tombstone' (null row), 'bad_json',
    'bad_record' or 'ok'.
    """
    envelope_fields = members("document", ["schema", "payload"])
    is_wrapped = expr("_parts.schema IS NOT NULL AND _parts.payload IS NOT NULL")
    unwrapped_df = (
        with_parsed_json(records, "record_value")
        .withColumn("_parts", envelope_fields)
        .withColumn("wrapped", is_wrapped)
        .withColumn("_row", expr("if(wrapped, _parts.payload, document)"))
    )
    status_sql = """
        CASE WHEN record_value IS NULL OR is_variant_null(_row) THEN 'tombstone'
             WHEN _row IS NULL THEN 'bad_json'
             WHEN valid THEN 'ok'
             ELSE 'bad_record' END"""
    return check_records(unwrapped_df, "_row", schema_text).select(
        *records.columns,
        "wrapped",
        expr(status_sql).alias("status"),
        "errors",
        "record",
    )


def _parse_field_strict(value_col: str, field_name: str, data_type: DataType) -> Column:
    wrapper_schema = StructType().add(field_name, data_type)
    options = {**LOSSLESS_JSON, "mode": "FAILFAST"}
    return from_json(col(value_col).cast("string"), wrapper_schema, options)[field_name]
