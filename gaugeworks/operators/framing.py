"""Avro wire format: a zero magic byte, a four-byte writer schema ID, then the encoded body.

Decoding assigns each record the first ``status`` that applies: 'tombstone' (null value),
'bad_frame', 'unknown_schema', 'incompatible' (with the reader schema), 'bad_body' or 'ok'.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct, when

from gaugeworks.functions import avro_binary
from gaugeworks.functions.avro_schema import default_value, logical_value, parse_schema
from gaugeworks.functions.json_values import prevent_recomputation

_SCHEMA_ID_EXPR = """
    if(length(record_value) >= 5 AND substring(record_value, 1, 1) = X'00',
       bigint(conv(hex(substring(record_value, 2, 4)), 16, 10)), NULL)"""


def to_record_columns(schema_text: str) -> list[Column]:
    """Return a column per schema field, filling nulls in non-nullable fields with any default."""

    def get_field_value(field) -> Column:
        if field.has_default and not field.schema.nullable:
            return coalesce(field.name, default_value(field))
        return col(field.name)

    return [
        get_field_value(field).alias(field.name)
        for field in parse_schema(schema_text).fields
    ]


def encode_framed(schema_id: int, schema_text: str) -> Column:
    """Encode the row as a framed Avro record. Timestamps must already be in numeric form."""
    body = avro_binary.encode(
        struct(*to_record_columns(schema_text)), parse_schema(schema_text)
    )
    return concat(lit(b"\0" + schema_id.to_bytes(4, "big")), body)


def decode_as(
    records: DataFrame, registry: DataFrame, reader_schema_text: str
) -> DataFrame:
    """Add ``status``, ``schema_id`` and the reader schema's fields (null unless status is 'ok')."""
    reader_schema = parse_schema(reader_schema_text)
    decoded_df = _decode(
        records, registry, lambda *args: avro_binary.decode(*args, reader_schema)
    )
    value = col("_value")
    fields = [
        logical_value(value[f.name], f.schema).alias(f.name)
        for f in reader_schema.fields
    ]
    return decoded_df.select("*", *fields).drop("_value")


def decode_to_json(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``status``, ``schema_id`` and ``json_text``, the value decoded with its writer schema."""
    decoded_df = _decode(records, registry, avro_binary.decode_to_json)
    return decoded_df.withColumnRenamed("_value", "json_text")


def _decode(
    records: DataFrame, registry: DataFrame, decoder: Callable[[Column, Column], Column]
) -> DataFrame:
    """Decode records, looking up writer schemas with a join to support a registry of any size."""
    schemas_df = registry.select("schema_id", "schema_text")
    keyed_df = records.withColumn("schema_id", expr(_SCHEMA_ID_EXPR))
    joined_df = keyed_df.join(schemas_df, "schema_id", "left")
    decode_result = decoder(expr("substring(record_value, 6)"), col("schema_text"))
    status = (
        when(col("record_value").isNull(), "tombstone")
        .when(col("schema_id").isNull(), "bad_frame")
        .otherwise(col("_found.status"))
    )
    return joined_df.withColumn("_found", prevent_recomputation(decode_result)).select(
        *records.columns,
        status.alias("status"),
        "schema_id",
        col("_found.value").alias("_value"),
    )
