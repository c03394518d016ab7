"""Avro schema parsing, Spark type mapping and compatibility checks."""

from __future__ import annotations

import json
import sys
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    decode,
    greatest,
    lit,
    map_from_arrays,
    map_values,
    struct,
    timestamp_micros,
    timestamp_millis,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

# Pickle this module by value: UDFs capture schemas, and executors may not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRIMITIVES = {
    "null": NullType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}
# Type promotions allowed by Avro schema resolution, keyed by writer type.
_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}
_TIMESTAMPS = {
    "timestamp-millis": timestamp_millis,
    "timestamp-micros": timestamp_micros,
}


class SchemaError(ValueError):
    """Raised when a schema is malformed or incompatible with another."""


@dataclass(frozen=True)
class Field:
    name: str
    schema: Schema
    has_default: bool = False
    default: Any = None
    aliases: tuple[str, ...] = ()


@dataclass(eq=False)
class Schema:
    """An Avro type. ``members`` holds a union's branches, or the item type of an array or map.

    Values are represented as in Spark's Avro source: a union of null and one type maps to that
    type, and a union of several non-null types to a struct of ``member0``, ``member1`` and so on.
    """

    kind: str
    name: str = ""
    fields: tuple[Field, ...] = ()
    members: tuple[Schema, ...] = ()
    symbols: tuple[str, ...] = ()
    default_symbol: str | None = None
    size: int = 0
    logical_type: str | None = None
    aliases: tuple[str, ...] = ()

    @property
    def choices(self) -> tuple[Schema, ...]:
        """The non-null types that a value can have."""
        members = self.members if self.kind == "union" else (self,)
        return tuple(member for member in members if member.kind != "null")

    @property
    def nullable(self) -> bool:
        return len(self.choices) < (len(self.members) if self.kind == "union" else 1)

    @property
    def tag(self) -> str:
        """The type name that identifies this union branch in Avro's JSON encoding."""
        return self.name or self.kind

    @property
    def spark_type(self) -> DataType:
        """The equivalent Spark type. Logical types map to their underlying type."""
        if self.kind == "record":
            return StructType(
                [StructField(f.name, f.schema.spark_type) for f in self.fields]
            )
        if self.kind == "array":
            return ArrayType(self.members[0].spark_type)
        if self.kind == "map":
            return MapType(StringType(), self.members[0].spark_type)
        if self.kind == "union":
            types = [branch.spark_type for branch in self.choices] or [NullType()]
            fields = [
                StructField(f"member{i}", member) for i, member in enumerate(types)
            ]
            return StructType(fields) if len(types) > 1 else types[0]
        return _PRIMITIVES[
            {"enum": "string", "fixed": "bytes"}.get(self.kind, self.kind)
        ]

    def place_in(self, reader: Schema) -> Schema:
        """Resolve this writer type to the matching reader type or union branch."""
        members = reader.members if reader.kind == "union" else (reader,)
        short_name = self.name.rpartition(".")[2]
        for member in members:
            same_name = (
                member.name.rpartition(".")[2] == short_name
                or self.name in member.aliases
            )
            if member.kind == self.kind and member.size == self.size and same_name:
                return member
        for member in members:
            if member.kind in _PROMOTIONS.get(self.kind, ()):
                return member
        raise SchemaError(f"{self.tag} cannot be read as {reader.tag}")

    def branches(self, value: Column) -> list[tuple[Schema, Column]]:
        """Pair each non-null branch with its column in ``value``. At most one is set per row."""
        if len(self.choices) == 1:
            return [(self.choices[0], value)]
        return [(branch, value[f"member{i}"]) for i, branch in enumerate(self.choices)]


def parse_schema(schema_json: str, recursive: bool = False) -> Schema:
    """Parse Avro schema JSON. ``recursive`` allows self-references, which Spark can't represent."""
    named_types: dict[str, Schema] = {}

    def qualify_name(name: str, namespace: str) -> str:
        return name if "." in name or not namespace else f"{namespace}.{name}"

    def parse_field(spec: dict, namespace: str) -> Field:
        schema = parse_type(spec["type"], namespace)
        aliases = tuple(spec.get("aliases", ()))
        return Field(
            spec["name"], schema, "default" in spec, spec.get("default"), aliases
        )

    def parse_type(spec: Any, namespace: str) -> Schema:
        if isinstance(spec, list):
            return Schema(
                "union", members=tuple(parse_type(member, namespace) for member in spec)
            )
        spec = {"type": spec} if isinstance(spec, str) else spec
        kind = spec["type"]
        if kind in _PRIMITIVES:
            return Schema(kind, logical_type=spec.get("logicalType"))
        if kind in ("array", "map"):
            item = spec["items" if kind == "array" else "values"]
            return Schema(kind, members=(parse_type(item, namespace),))
        if kind not in ("record", "enum", "fixed"):
            return named_types.get(qualify_name(kind, namespace)) or named_types[kind]
        name = qualify_name(spec["name"], spec.get("namespace", namespace))
        schema = Schema(
            kind,
            name,
            symbols=tuple(spec.get("symbols", ())),
            default_symbol=spec.get("default"),
            size=spec.get("size", 0),
        )
        if recursive:
            named_types[name] = schema
        namespace = name.rpartition(".")[0]
        schema.fields = tuple(
            parse_field(field, namespace) for field in spec.get("fields", ())
        )
        schema.aliases = tuple(
            qualify_name(alias, namespace) for alias in spec.get("aliases", ())
        )
        named_types[name] = schema
        return schema

    try:
        return parse_type(json.loads(schema_json), "")
    except (KeyError, TypeError, ValueError) as error:
        raise SchemaError(
            f"not a usable Avro schema ({error!r}): {schema_json}"
        ) from error


def record_schema(
    name: str, spark_schema: StructType, nullable: Collection[str] = ()
) -> str:
    """Build Avro record schema JSON from a Spark schema of primitive columns."""
    avro_types = {data_type: kind for kind, data_type in _PRIMITIVES.items()}
    fields = [
        (
            {
                "name": field.name,
                "type": ["null", avro_types[field.dataType]],
                "default": None,
            }
            if field.name in nullable
            else {"name": field.name, "type": avro_types[field.dataType]}
        )
        for field in spark_schema
    ]
    return json.dumps({"type": "record", "name": name, "fields": fields})


def can_read(spark: SparkSession, reader: str, writer: str) -> bool:
    """Check that the reader schema can read all writer data, using Avro's SchemaCompatibility."""
    jvm = spark._jvm
    parser = getattr(jvm, "org.apache.avro.Schema$Parser")
    result = getattr(
        jvm, "org.apache.avro.SchemaCompatibility"
    ).checkReaderWriterCompatibility(
        parser().parse(reader), parser().setValidateDefaults(False).parse(writer)
    )
    return result.getType().name() == "COMPATIBLE"


def default_value(field: Field) -> Column:
    """Return the field's default as a literal column of the field's type."""
    return _build_literal(field.default, field.schema)


def logical_value(value: Column, schema: Schema) -> Column:
    """Convert a number to a date or timestamp if the schema declares that logical type."""
    logical_type = schema.choices[0].logical_type if len(schema.choices) == 1 else None
    if logical_type == "date":
        return date_from_unix_date(value)
    return _TIMESTAMPS[logical_type](value) if logical_type in _TIMESTAMPS else value


def avro_json(value: Column, schema: Schema) -> Column:
    """Encode a value as Avro JSON, tagging each union branch with its type."""

    def join_and_wrap(prefix: str, parts: list[Column], suffix: str) -> Column:
        return concat(lit(prefix), concat_ws(",", *parts), lit(suffix))

    def encode_field(name: str, column: Column, field_schema: Schema) -> Column:
        return concat(lit(json.dumps(name) + ":"), avro_json(column, field_schema))

    if not schema.choices:
        return lit("null")
    if schema.kind == "union":
        tagged = [
            when(
                column.isNotNull(),
                join_and_wrap("{", [encode_field(branch.tag, column, branch)], "}"),
            )
            for branch, column in schema.branches(value)
        ]
        return coalesce(*tagged, lit("null"))
    if schema.kind == "record":
        return join_and_wrap(
            "{",
            [encode_field(f.name, value[f.name], f.schema) for f in schema.fields],
            "}",
        )
    if schema.kind == "array":
        return join_and_wrap(
            "[", [transform(value, lambda x: avro_json(x, *schema.members))], "]"
        )
    if schema.kind == "map":

        def encode_entry(key: Column, item: Column) -> Column:
            key_json = avro_json(key, Schema("string"))
            return concat(key_json, lit(":"), avro_json(item, *schema.members))

        return join_and_wrap(
            "{", [map_values(transform_values(value, encode_entry))], "}"
        )
    if schema.kind in ("bytes", "fixed"):
        value = decode(value, "ISO-8859-1")
    return btrim(to_json(array(value)), lit("[]"))


def _build_union(branch_candidates: list[list[Column]], schema: Schema) -> Column:
    """Build a union value by coalescing the candidate columns for each non-null branch."""
    members = [
        coalesce(*candidates, lit(None).cast(branch.spark_type))
        for branch, candidates in zip(schema.choices, branch_candidates)
    ]
    if len(members) < 2:
        return members[0] if members else lit(None)
    is_set = greatest(*(member.isNotNull() for member in members))
    return when(is_set, struct(*(m.alias(f"member{i}") for i, m in enumerate(members))))


def _build_literal(value: Any, schema: Schema) -> Column:
    if value is None:
        literal = lit(None)
    elif schema.kind == "union":
        first, *others = schema.choices
        literal = _build_union(
            [[_build_literal(value, first)], *([] for _ in others)], schema
        )
    elif schema.kind == "record":
        fields = [
            (value.get(field.name, field.default), field.schema)
            for field in schema.fields
        ]
        literal = struct(*(_build_literal(*pair) for pair in fields))
    elif schema.kind == "array":
        literal = array(*(_build_literal(item, *schema.members) for item in value))
    elif schema.kind == "map":
        items = array(
            *(_build_literal(item, *schema.members) for item in value.values())
        )
        literal = map_from_arrays(lit(list(value)).cast("array<string>"), items)
    elif schema.kind in ("bytes", "fixed"):
        literal = lit(value.encode("latin-1"))
    else:
        literal = lit(value)
    return literal.cast(schema.spark_type)
