"""Tests for strict JSON parsing and validation. The malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import to_json

from gaugeworks.functions.avro_schema import SchemaError
from gaugeworks.operators.json_records import check_records, with_parsed_json
from gaugeworks.plans import customers, payloads
from gaugeworks.session import allow_duplicate_json_keys
from gaugeworks.sources.inputs import literal_table, read_topic
from tests.support.comparing import assert_same_rows, to_sorted_rows
from tests.support.feeding import load

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def documents(spark, *texts):
    allow_duplicate_json_keys(spark)
    return with_parsed_json(
        literal_table(spark, [(text,) for text in texts], "text string"), "text"
    )


def test_parsing_requires_exactly_one_well_formed_json_value(spark):
    malformed = [
        "",
        " ",
        "{}x",
        "{} {}",
        "1,2",
        "{}]",
        '{},0]"',
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
    ]
    df = documents(spark, *malformed, ' {"a":1,"a":2}\n', "null").select(
        to_json("document")
    )
    assert [row[0] for row in df.collect()] == [None] * len(malformed) + [
        '{"a":2}',
        "null",
    ]


def test_validates_records_against_runtime_schema(spark, feed, work):
    size_enum = {"type": "enum", "name": "Size", "symbols": ["S", "L"]}
    fields = [
        {"name": "n", "type": "long"},
        {"name": "size", "type": size_enum, "default": "S"},
        {"name": "note", "type": ["string", "null"], "default": "none"},
    ]
    schema = json.dumps({"type": "record", "name": "Order", "fields": fields})
    feed.add_values(
        "orders", '{"n": 1}', '{"n": 2, "size": "L", "note": null}', '{"size": "M"}'
    )
    result_df = customers.customer_validate(
        spark, feed.path, work, topic="orders", schema=schema
    )
    assert_same_rows(
        result_df.select("errors"), [("",), ("",), ("n:missing,size:type",)]
    )
    valid_df = work.read("valid_customers").select(
        "n", "size", "note", "defaulted_count"
    )
    assert_same_rows(valid_df, [(1, "S", "none", 2), (2, "L", None, 0)])


def test_rejects_nested_schema(spark):
    field = {"name": "tags", "type": {"type": "array", "items": "string"}}
    schema = json.dumps({"type": "record", "name": "Tagged", "fields": [field]})
    with pytest.raises(SchemaError):
        check_records(documents(spark, "{}"), "document", schema)


def reference_parse_batch(body):
    try:
        records = json.loads(body)["records"]
    except (TypeError, ValueError, KeyError):
        records = None
    if not isinstance(records, list):
        yield -1, "bad_request", *[None] * 7
        return
    for position, record in enumerate(records):
        if not isinstance(record, dict) or "value" not in record:
            yield position, "bad_record", *[None] * 7
            continue
        value = record["value"]
        partition = record.get("partition")
        json_type = JSON_TYPE_NAMES.get(type(value), "number")
        yield (
            position,
            "ok",
            json_type,
            value if json_type == "string" else None,
            float(value) if json_type == "number" else None,
            len(value) if json_type in ("object", "array") else None,
            (
                partition
                if type(partition) is int and -(2**31) <= partition < 2**31
                else None
            ),
            [record["key"]] if "key" in record else None,
            [value],
        )


def test_schemaless_records_preserve_types_and_values(spark, tables, work):
    requests = to_sorted_rows(
        load(tables, "rest_batches").select(["request_id", "body_format", "body"])
    )
    expected = {
        (request_id, row[0]): row[1:]
        for request_id, body_format, body in requests
        if body_format == "json"
        for row in reference_parse_batch(body)
    }
    rows = to_sorted_rows(payloads.rest_json_unpack(spark, tables, work))
    actual = {
        r[:2]: (*r[2:8], *(text and [json.loads(text)] for text in r[8:])) for r in rows
    }
    assert actual == expected and len(rows) == len(expected)

    topic_df = read_topic(spark, work.folder.path, "rest_json").selectExpr(
        "string(record_value)"
    )
    assert_same_rows(topic_df, [row[-1:] for row in rows if row[2] == "ok"])
