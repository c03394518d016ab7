"""Strictly typed access to JSON stored in VARIANT columns.

Unlike Spark's JSON functions, these don't coerce types, so the string ``"41"`` is not read as a
number. A missing field is SQL null, which is distinct from an explicit JSON ``null``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    explode,
    expr,
    lit,
    map_keys,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

from gaugeworks.functions.numbers import to_column

# Options for round-tripping rows through JSON without data loss.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def prevent_recomputation(value: Column) -> Column:
    """Stop Spark from inlining and re-evaluating an expensive expression in downstream filters."""
    return explode(array(value))


def member(value: Column | str, path: str) -> Column:
    """Return the field at a dotted path, or null if it is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def members(value: Column | str, names: Iterable[str]) -> Column:
    """Return the named fields of a JSON object as a struct, or null for non-objects."""
    fields = ", ".join(f"`{name}`: variant" for name in names)
    return try_variant_get(value, "$", f"struct<{fields}>")


def array_elements(value: Column | str) -> Column:
    """Return the elements of a JSON array, or null for non-arrays."""
    return try_variant_get(value, "$", "array<variant>")


def member_count(value: Column | str) -> Column:
    """Return the number of top-level fields in a JSON object, or null for non-objects."""
    return array_size(map_keys(try_variant_get(value, "$", "map<string, variant>")))


def json_type_of(value: Column | str) -> Column:
    """Return 'object', 'array', 'string', 'boolean', 'null' or 'number', or SQL null if missing."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    json_types = expr(
        "map('OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string',"
        " 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    return when(
        to_column(value).isNotNull(),
        coalesce(try_element_at(json_types, variant_type), lit("number")),
    )


def strict_cast(value: Column | str, data_type: str) -> Column:
    """Cast the value to ``data_type`` if its JSON type matches, otherwise return null.

    ``data_type`` is string, boolean, int, long, float or double. An int or long requires an
    in-range integer literal; a float or double accepts any number.
    """
    variant_type = schema_of_variant(value)
    if data_type in ("float", "double"):
        type_matches = substring_index(variant_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    elif data_type in ("int", "long"):
        type_matches = variant_type == "BIGINT"
    elif data_type in ("string", "boolean"):
        type_matches = variant_type == data_type.upper()
    else:
        raise ValueError(f"JSON has no scalar of type {data_type}")
    return when(type_matches, try_variant_get(value, "$", data_type))


def to_json_line(*columns: Column | str) -> Column:
    """Serialise the columns as one JSON line, preserving nulls and microsecond precision."""
    return to_json(struct(*columns), LOSSLESS_JSON)
