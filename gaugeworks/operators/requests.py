"""Parsers for request bodies: ``{"records": [{"key": ..., "value": ..., "partition": ...}]}``.

Each parser returns one row per record, with its ``position`` and a ``status``: 'ok',
'bad_record', or 'bad_request' if the body has no ``records`` array. Valid records include
the ``record_key``, ``record_value`` and ``partition_no`` to publish; invalid ones include the
offending JSON as ``evidence``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    length,
    to_json,
    unbase64,
    when,
)

from gaugeworks.functions.avro_schema import avro_json, parse_schema
from gaugeworks.functions.json_values import (
    array_elements,
    json_type_of,
    member_count,
    members,
    strict_cast,
)
from gaugeworks.operators.envelopes import explode_json_array
from gaugeworks.operators.json_records import check_records


def binary_records(requests: DataFrame) -> DataFrame:
    """Decode records whose key and value must each be null or standard, padded base64."""

    def decode_base64(col_name: str) -> Column:
        text = strict_cast(col_name, "string")
        is_base64 = (length(text) % 4 == 0) & text.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z")
        return when(is_base64, unbase64(text))

    records = _explode_records(requests).withColumns(
        {"_key": decode_base64("key"), "_value": decode_base64("value")}
    )
    is_valid = expr(
        "(_value IS NOT NULL OR is_variant_null(value))"
        " AND (_key IS NOT NULL OR key IS NULL OR is_variant_null(key))"
    )
    return _with_status(
        records, is_valid, {"record_key": col("_key"), "record_value": col("_value")}
    )


def json_records(requests: DataFrame) -> DataFrame:
    """Parse records with any JSON value, extracting its type and its text, number or size."""
    columns = {
        "record_key": to_json("key"),
        "record_value": to_json("value"),
        "value_type": json_type_of("value"),
        "value_text": strict_cast("value", "string"),
        "value_number": strict_cast("value", "double"),
        "value_size": coalesce(
            array_size(array_elements("value")), member_count("value")
        ),
    }
    return _with_status(_explode_records(requests), col("value").isNotNull(), columns)


def avro_records(requests: DataFrame, schema_text: str) -> DataFrame:
    """Validate Avro JSON-encoded record values against a schema and extract their typed fields."""
    schema = parse_schema(schema_text)
    validated = check_records(
        _explode_records(requests), "value", schema_text, tagged_unions=True
    )
    columns = {
        "record_key": to_json("key"),
        "record_value": avro_json(col("record"), schema),
        **{field.name: col("record")[field.name] for field in schema.fields},
    }
    return _with_status(validated, col("valid"), columns)


def _explode_records(requests: DataFrame) -> DataFrame:
    exploded = explode_json_array(
        requests.select("request_id", "received_at", "body"), "body", "records"
    )
    fields = members("element", ["key", "value", "partition"])
    return exploded.withColumn("_parts", fields).select(*exploded.columns, "_parts.*")


def _with_status(
    records: DataFrame, is_valid: Column, columns: Mapping[str, Column]
) -> DataFrame:
    status = "CASE WHEN position < 0 THEN 'bad_request' WHEN _ok THEN 'ok' ELSE 'bad_record' END"
    columns = {**columns, "partition_no": strict_cast("partition", "int")}
    return records.withColumn("_ok", is_valid).select(
        "request_id",
        "position",
        expr(status).alias("status"),
        col("received_at").alias("record_time"),
        expr("if(_ok, NULL, coalesce(body, to_json(element))) AS evidence"),
        *(when(col("_ok"), value).alias(name) for name, value in columns.items()),
    )
