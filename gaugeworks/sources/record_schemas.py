"""Default Avro schemas for the jobs."""

from __future__ import annotations

import json
from typing import Any

from gaugeworks.operators.customers import ADDRESS_TYPES


def _record(name: str, *fields: dict[str, Any]) -> dict[str, Any]:
    return {"type": "record", "name": name, "fields": list(fields)}


def _field(name: str, avro_type: Any, **default: Any) -> dict[str, Any]:
    return {"name": name, "type": avro_type, **default}


def _optional_field(name: str, *avro_types: Any) -> dict[str, Any]:
    return _field(name, ["null", *avro_types], default=None)


def _schema(name: str, *fields: dict[str, Any]) -> str:
    return json.dumps(_record(name, *fields))


_PERSON_FIELDS = (
    _field("first_name", "string"),
    _field("last_name", "string"),
    _field("age", "int"),
    _field("height", "float"),
    _field("weight", "float"),
)
_V1_ONLY_FIELDS = (_field("automated_email", "boolean", default=True),)
_V2_ONLY_FIELDS = (
    _optional_field("phone_number", "string"),
    _field("email", "string", default="missing@example.com"),
)
_PROFILE_ID_FIELD = _field("profile_id", "long")

CUSTOMER_V1 = _schema("Customer", *_PERSON_FIELDS, *_V1_ONLY_FIELDS)
CUSTOMER_V2 = _schema("Customer", *_PERSON_FIELDS, *_V2_ONLY_FIELDS)
CUSTOMER_WITH_DEFAULTS = _schema(
    "Customer",
    _field("first_name", "string", default="unknown"),
    _field("last_name", "string", default="unknown"),
    _field("age", "int", default=0),
    _field("height", "float", default=0),
    _field("weight", "float", default=0),
    *_V2_ONLY_FIELDS,
)

PROFILE_V1 = _schema("Profile", _PROFILE_ID_FIELD, *_PERSON_FIELDS, *_V1_ONLY_FIELDS)
PROFILE_V2 = _schema("Profile", _PROFILE_ID_FIELD, *_PERSON_FIELDS, *_V2_ONLY_FIELDS)

_ADDRESS = _record(
    "Address",
    _optional_field("address", "string"),
    _optional_field("city", "string"),
    _optional_field("postcode", "string", "int"),
    _optional_field(
        "type", {"type": "enum", "name": "AddressType", "symbols": ADDRESS_TYPES}
    ),
)
NESTED_PROFILE = _schema(
    "NestedProfile",
    _PROFILE_ID_FIELD,
    _optional_field("customer_emails", {"type": "array", "items": ["null", "string"]}),
    _optional_field("customer_address", _ADDRESS),
    _optional_field("signup_ts", {"type": "long", "logicalType": "timestamp-millis"}),
)

PAYMENT = _schema("Payment", _field("id", "string"), _field("amount", "double"))

USER = _schema("User", _field("name", "string"), _field("age", ["null", "int"]))

# A row of the readings table, as published by change data capture (CDC).
CAPTURED_READING = _schema(
    "Reading",
    _field("reading_id", "long"),
    _optional_field("reading_guid", "string"),
    _field("reading_timestamp", {"type": "long", "logicalType": "timestamp-millis"}),
    _optional_field("reading_value", "double"),
    _optional_field("reading_description", "string"),
    _optional_field("sensor_id", "string"),
)

# A reading inside a JSON block.
BLOCK_READING = _schema(
    "BlockReading",
    _optional_field("reading_guid", "string"),
    _optional_field("reading_description", "string"),
    _optional_field("reading_value", "double"),
    _optional_field("sensor_id", "long"),
    _optional_field("reading_timestamp", "long"),
)

# Fields required to convert a reading in a JSON block to a time series point.
BLOCK_POINT = _schema(
    "BlockPoint",
    _field("reading_guid", "string"),
    _field("reading_value", "double"),
    _field("sensor_id", "long"),
    _field("reading_timestamp", "long"),
)

# A reading payload, with or without a message envelope.
ENVELOPE_READING = _schema(
    "EnvelopeReading",
    _field("reading_id", "long"),
    _optional_field("reading_guid", "string"),
    _optional_field("reading_timestamp", "long"),
    _optional_field("reading_value", "double"),
    _optional_field("reading_description", "string"),
    _optional_field("sensor_id", "string"),
)
