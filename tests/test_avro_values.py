"""Tests for the batch Avro codec and schema resolution, checked against the Avro Java library."""

import json
import math
import random
import struct

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, isnotnull, lit, unhex, when

from gaugeworks.functions.avro_binary import decode, decode_to_json, encode
from gaugeworks.functions.avro_schema import (
    SchemaError,
    avro_json,
    can_read,
    parse_schema,
)
from gaugeworks.sources.inputs import literal_table
from tests.support.plain_avro import ReferenceAvroCodec


def record(name, **fields):
    specs = [
        spec if isinstance(spec, tuple) else (spec, {}) for spec in fields.values()
    ]
    field_defs = [
        {"name": n, "type": avro_type, **attrs}
        for n, (avro_type, attrs) in zip(fields, specs)
    ]
    return {"type": "record", "name": name, "namespace": "test", "fields": field_defs}


def array_of(items):
    return {"type": "array", "items": items}


ALL_TYPES_SCHEMA = json.dumps(
    record(
        "Everything",
        flag="boolean",
        small="int",
        large="long",
        single="float",
        double="double",
        text="string",
        raw="bytes",
        nothing="null",
        pair={"type": "fixed", "name": "Pair", "size": 2},
        colour={"type": "enum", "name": "Colour", "symbols": ["RED", "BLUE"]},
        maybe=["string", "null"],
        either=["null", "int", "Colour", record("Inner", deep=array_of("long"))],
        names=array_of(["null", "string"]),
        scores={"type": "map", "values": array_of("double")},
    )
)


def generate_all_types_record(rng):
    pick = rng.choice
    strings = ["", "a", "[é😀]", 'q"\\\n', "x" * 200]
    longs = [0, -1, 63, 64, -65, 2**35, 2**63 - 1, -(2**63)]
    inner = {"test.Inner": {"deep": rng.sample(longs, pick([0, 3]))}}
    return {
        "flag": pick([True, False]),
        "small": pick([0, -64, 8192, 2**31 - 1, -(2**31)]),
        "large": pick(longs),
        "single": pick([0.0, -1.5, 185.25]),
        "double": pick([0.1, -5e-324, 1.7e308]),
        "text": pick(strings),
        "raw": pick(["", "\x00\xff"]),
        "nothing": None,
        "pair": "\x80a",
        "colour": pick(["RED", "BLUE"]),
        "maybe": pick([None, {"string": pick(strings)}]),
        "either": pick([None, {"int": 5}, {"test.Colour": "BLUE"}, inner]),
        "names": [
            pick([None, {"string": pick(strings)}]) for _ in range(pick([0, 1, 70]))
        ],
        "scores": {
            key: [0.5] * pick([0, 2]) for key in rng.sample(strings, pick([0, 1]))
        },
    }


def create_bodies_df(spark, bodies):
    rows = [
        (index, None if body is None else body.hex())
        for index, body in enumerate(bodies)
    ]
    return literal_table(spark, rows, "n int, hex string").select(
        "n", unhex("hex").alias("body")
    )


def decode_bodies(spark, bodies, schema_text, reader_text=None):
    decoded = decode(
        col("body"), lit(schema_text), parse_schema(reader_text or schema_text)
    )
    return create_bodies_df(spark, bodies).select(
        when(decoded["status"] == "ok", decoded).alias("found")
    )


def decode_bodies_as_json(spark, bodies, schema_text):
    decoded = decode_to_json(col("body"), lit(schema_text))
    rows = create_bodies_df(spark, bodies).select(decoded).collect()
    return [
        json.loads(text) if status == "ok" else status for ((status, text),) in rows
    ]


def test_all_types_match_reference_codec(spark):
    rng = random.Random(7)
    schema = parse_schema(ALL_TYPES_SCHEMA)
    values = [generate_all_types_record(rng) for _ in range(60)]
    bodies = list(map(ReferenceAvroCodec(spark, ALL_TYPES_SCHEMA).encode, values))
    value = col("found.value")
    trailing_byte_df = decode_bodies(
        spark, [body + b"\xff" for body in bodies], ALL_TYPES_SCHEMA
    )
    rows = trailing_byte_df.select(
        avro_json(value, schema), encode(value, schema)
    ).collect()
    assert [json.loads(text) for text, _ in rows] == values
    assert [bytes(body) for _, body in rows] == bodies
    assert decode_bodies_as_json(spark, bodies, ALL_TYPES_SCHEMA) == values


def test_rejects_truncated_bodies_without_affecting_other_rows(spark):
    rng = random.Random(11)
    codec = ReferenceAvroCodec(spark, ALL_TYPES_SCHEMA)
    valid_bodies = [codec.encode(generate_all_types_record(rng)) for _ in range(4)]
    bodies = [None] + [
        body[:length] for body in valid_bodies for length in range(len(body), -1, -1)
    ]
    valid_flags = (
        decode_bodies(spark, bodies, ALL_TYPES_SCHEMA)
        .select(isnotnull("found"))
        .collect()
    )
    assert [row[0] for row in valid_flags] == [body in valid_bodies for body in bodies]
    assert [
        v != "bad_body" for v in decode_bodies_as_json(spark, bodies, ALL_TYPES_SCHEMA)
    ] == [row[0] for row in valid_flags]


# Each case has intentionally corrupt bodies followed by a valid one.
@pytest.mark.parametrize(
    "schema, bad, good, value",
    [
        ("boolean", [b"\2"], b"\1", True),
        ("int", [b"\x80\x80\x80\x80\x10"], b"\1", -1),
        ("long", [b"\xff" * 9 + b"\2", b"\x80" * 11], b"\2", 1),
        (
            "string",
            [b"\1", b"\4\xc3(", b"\6\xed\xa0\x80", b"\xfe" * 9 + b"\1"],
            b"\4\xc3\xa9",
            "é",
        ),
        (["null", "int"], [b"\4\0", b"\1"], b"\0", None),
        ({"type": "enum", "name": "E", "symbols": ["A"]}, [b"\2"], b"\0", "A"),
        (array_of("int"), [b"\xfe\xff\xff\xff\x7f"], b"\3\4\2\4\2\6\0", [1, 2, 3]),
    ],
)
def test_decode_rejects_invalid_values(spark, schema, bad, good, value):
    *rejected, accepted = decode_bodies(
        spark, [*bad, good], json.dumps(schema)
    ).collect()
    assert [row.found for row in rejected] == [None] * len(bad)
    assert accepted.found.value == value


def test_encode_rejects_null_for_non_nullable_schema(spark):
    with pytest.raises(PythonException, match="null is not allowed"):
        spark.range(0, 1, 1, 1).select(
            encode(lit(None), parse_schema('"int"'))
        ).collect()


def test_resolves_writer_schema_to_reader_schema(spark):
    def make_level_enum(*symbols, **attrs):
        return {"type": "enum", "name": "Level", "symbols": symbols, **attrs}

    writer = record(
        "R",
        dropped="string",
        old_name="int",
        level=make_level_enum("LOW", "NEW"),
        code=["int", "string"],
        parts=array_of(record("Part", size="float")),
    )
    reader = record(
        "R",
        parts=array_of(
            record("Part", size="double", unit=("string", {"default": "cm"}))
        ),
        new_name=(["null", "long"], {"aliases": ["old_name"]}),
        level=make_level_enum("LOW", "OTHER", default="OTHER"),
        code=["string", "long"],
        tags=({"type": "map", "values": array_of("int")}, {"default": {"a": [1]}}),
    )
    writer = json.dumps(writer)
    reader = json.dumps(reader)
    assert can_read(spark, reader, writer) and not can_read(spark, writer, reader)

    datum = {"dropped": "x", "old_name": 4, "level": "NEW", "code": {"int": 9}}
    datum["parts"] = [{"size": 1.5}]
    decoded_df = decode_bodies(
        spark, [ReferenceAvroCodec(spark, writer).encode(datum)], writer, reader
    )
    value = col("found.value")
    assert json.loads(
        decoded_df.select(avro_json(value, parse_schema(reader))).first()[0]
    ) == {
        "parts": [{"size": 1.5, "unit": "cm"}],
        "new_name": {"long": 4},
        "level": "OTHER",
        "code": {"long": 9},
        "tags": {"a": [1]},
    }


@pytest.mark.parametrize(
    "text", ["{", '"integer"', json.dumps(record("Node", next=["null", "Node"]))]
)
def test_parse_rejects_malformed_and_recursive_schemas(text):
    with pytest.raises(SchemaError):
        parse_schema(text)


def test_recursive_field_can_be_decoded_to_json_or_skipped(spark):
    node_schema = json.dumps(record("Node", next=["null", "Node"], size="int"))
    linked_list = {"next": {"test.Node": {"next": None, "size": 2}}, "size": 1}
    # The second body intentionally has unterminated nesting.
    bodies = [ReferenceAvroCodec(spark, node_schema).encode(linked_list), b"\2" * 5_000]
    assert decode_bodies_as_json(spark, bodies, node_schema) == [
        linked_list,
        "bad_body",
    ]
    projected_df = decode_bodies(
        spark, bodies[:1], node_schema, json.dumps(record("Node", size="long"))
    )
    assert projected_df.first().found.value.size == 1


def test_decodes_zero_byte_array_items(spark):
    bodies = [b"\6\0", b"\0", b"\xfe\xff\xff\xff\x7f\0"]
    assert decode_bodies_as_json(spark, bodies, json.dumps(array_of("null"))) == [
        [None] * 3,
        [],
        "bad_body",
    ]


def test_decode_to_json_preserves_special_doubles(spark):
    bodies = [struct.pack("<d", number) for number in (-0.0, math.nan, -math.inf, 1e22)]
    assert list(map(str, decode_bodies_as_json(spark, bodies, '"double"'))) == [
        "-0.0",
        "NaN",
        "-Infinity",
        "1e+22",
    ]


def test_decoder_schema_compatibility_matches_avro_library(spark):
    def make_fixed(name, size):
        return {"type": "fixed", "name": name, "size": size}

    schemas = [
        *(
            "int",
            "double",
            "bytes",
            ["null", "long"],
            ["string", "float"],
            array_of("long"),
        ),
        *(
            make_fixed("F", 2),
            make_fixed("F", 3),
            make_fixed("other.F", 2),
            record("A", x="int"),
        ),
        record("A", x="long", y=("int", {"default": 0})),
        {**record("B", x="int"), "aliases": ["A"]},
        *(
            {"type": "enum", "name": "E", "symbols": symbols}
            for symbols in (["P"], ["P", "Q"])
        ),
    ]
    schema_texts = [json.dumps(schema) for schema in schemas]
    status_cols = [
        decode(lit(b""), col("text"), parse_schema(t))["status"] for t in schema_texts
    ]
    writers_df = literal_table(spark, [(text,) for text in schema_texts], "text string")
    for writer, *statuses in writers_df.select("text", *status_cols).collect():
        expected = [can_read(spark, reader, writer) for reader in schema_texts]
        assert [status != "incompatible" for status in statuses] == expected, writer
