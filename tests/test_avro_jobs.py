"""Tests for the Avro topic and file jobs, checked per record against the Avro Java library."""

import json
import math
import struct
from pathlib import Path

import pytest

from gaugeworks.functions.avro_schema import SchemaError
from gaugeworks.plans import avro_topics, customers
from gaugeworks.sources.avro_files import read_avro
from gaugeworks.sources.folders import CommitLog
from gaugeworks.sources.inputs import read_topic
from gaugeworks.sources.record_schemas import (
    CUSTOMER_V1,
    CUSTOMER_V2,
    PAYMENT,
    PROFILE_V2,
)
from tests.support.comparing import assert_same_rows, to_sorted_rows
from tests.support.feeding import load
from tests.support.plain_avro import (
    ReferenceAvroCodec,
    AvroDecodeError,
    encode_wire_format,
)

PERSON_FIELDS = ("first_name", "last_name", "age", "height", "weight")
UNUSABLE_SCHEMA_ID = 99


@pytest.fixture(scope="module")
def registry(tables):
    schema_texts = dict(
        to_sorted_rows(
            load(tables, "schema_registry").select(["schema_id", "schema_text"])
        )
    )
    del schema_texts[UNUSABLE_SCHEMA_ID]
    return schema_texts


@pytest.fixture(scope="module")
def codecs(spark, registry):
    return {
        schema_id: ReferenceAvroCodec(spark, text)
        for schema_id, text in registry.items()
    }


@pytest.fixture(scope="module")
def outcomes(tables, codecs):
    """Map each Avro record's (topic, partition, offset) to its expected status, schema ID and value."""

    def decode_record(value):
        if value is None:
            return "tombstone", None, None
        if len(value) < 5 or value[0]:
            return "bad_frame", None, None
        schema_id = int.from_bytes(value[1:5], "big")
        if schema_id not in codecs:
            return "unknown_schema", schema_id, None
        try:
            return "ok", schema_id, codecs[schema_id].decode(value[5:])
        except AvroDecodeError:
            return "bad_body", schema_id, None

    columns = ["topic", "partition_no", "record_offset", "record_value"]
    records = to_sorted_rows(load(tables, "topic_records").select(columns))
    return {
        row[:3]: decode_record(row[3]) for row in records if row[0].endswith("_avro")
    }


def normalize_avro_value(value, avro_type):
    if isinstance(value, dict):
        return next(iter(value.values()))
    return (
        struct.unpack("f", struct.pack("f", value))[0]
        if avro_type == "float"
        else value
    )


@pytest.mark.parametrize(
    "job, topic, reader_text",
    [
        (avro_topics.customer_avro_consume_v1, "customers_avro", CUSTOMER_V1),
        (avro_topics.customer_avro_consume_v2, "customers_avro", CUSTOMER_V2),
        (avro_topics.payment_avro_consume, "payments_avro", PAYMENT),
    ],
    ids=["older", "newer", "payments"],
)
def test_consumers_read_all_schema_versions(
    spark, tables, registry, outcomes, job, topic, reader_text
):
    reader_schema = json.loads(reader_text)
    expected = []
    for (record_topic, *partition_and_offset), (
        status,
        schema_id,
        value,
    ) in outcomes.items():
        if (
            schema_id in registry
            and json.loads(registry[schema_id]).get("name") != reader_schema["name"]
        ):
            status = "incompatible"
        fields = [
            (
                normalize_avro_value(
                    value.get(field["name"], field.get("default")), field["type"]
                )
                if status == "ok"
                else None
            )
            for field in reader_schema["fields"]
        ]
        if record_topic == topic:
            expected.append((*partition_and_offset, status, schema_id, *fields))
    assert_same_rows(job(spark, tables), expected)


def test_dumps_all_topics_using_writer_schemas(spark, tables, work, codecs, outcomes):
    def round_trip(schema_id, text):
        return text and codecs[schema_id].decode(
            codecs[schema_id].encode(json.loads(text))
        )

    dumped = {
        row[:3]: (*row[3:5], round_trip(*row[4:]))
        for row in to_sorted_rows(avro_topics.avro_topics_to_json(spark, tables, work))
    }
    assert dumped == outcomes
    assert len({status for status, _, _ in dumped.values()}) == 5

    notes_dir = Path(
        CommitLog(work.folder / "json_lines").latest().folder.path, "topic=notes_avro"
    )
    lines = [
        line
        for part in notes_dir.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert len(lines) == sum(
        k[0] == "notes_avro" and v[0] == "ok" for k, v in outcomes.items()
    )
    dead_letter_df = work.read("avro_undecodable")
    assert dead_letter_df.filter(
        "(status = 'tombstone') != (record_value IS NULL)"
    ).isEmpty()
    assert dead_letter_df.count() == sum(
        status != "ok" for status, _, _ in outcomes.values()
    )


def test_publishes_profiles_in_both_schema_versions(spark, tables, registry, work):
    v1_codec = ReferenceAvroCodec(spark, registry[1])
    v2_codec = ReferenceAvroCodec(spark, registry[2])
    profiles = load(tables, "customer_profiles").to_pylist()
    expected = []
    for profile in profiles:
        person = {name: profile[name] for name in PERSON_FIELDS}
        if None in person.values() or not math.isfinite(
            person["height"] + person["weight"]
        ):
            continue
        phone = profile["phone_number"]
        email = profile["email"]
        v1_record = {
            **person,
            "automated_email": profile["automated_email"] is not False,
        }
        v2_record = {
            **person,
            "phone_number": None if phone is None else {"string": phone},
            "email": "missing@example.com" if email is None else email,
        }
        expected.append(
            (
                profile["profile_id"],
                1,
                encode_wire_format(1, v1_codec.encode(v1_record)).hex(),
            )
        )
        expected.append(
            (
                profile["profile_id"],
                2,
                encode_wire_format(2, v2_codec.encode(v2_record)).hex(),
            )
        )

    for _ in range(2):
        assert_same_rows(
            avro_topics.customer_avro_publish(spark, tables, work), expected
        )
    assert work.read("profiles_rejected").count() == len(profiles) - len(expected) / 2
    topic_df = read_topic(spark, work.folder.path, "customers_avro")
    assert topic_df.filter("record_key IS NOT NULL").isEmpty()


def test_publish_rejects_breaking_schema_changes(spark, feed, work):
    feed.add("customer_profiles", [])
    avro_topics.customer_avro_publish(spark, feed.path, work, schemas={1: CUSTOMER_V1})
    schema_without_default = CUSTOMER_V2.replace(
        ', "default": "missing@example.com"', ""
    )
    with pytest.raises(SchemaError, match="not compatible"):
        avro_topics.customer_avro_publish(
            spark, feed.path, work, schemas={2: schema_without_default}
        )
    with pytest.raises(SchemaError, match="already names"):
        avro_topics.customer_avro_publish(
            spark, feed.path, work, schemas={1: CUSTOMER_V2}
        )


def test_payments_round_trip_through_topic(spark, feed, work):
    valid_rows = [("1", 0.0), ("", -0.1), ("é" * 100, 1e308), ("1", 0.0)]
    feed.add("payments", [*valid_rows, ("2", None), ("3", math.nan), (None, 1.0)])
    codec = ReferenceAvroCodec(spark, PAYMENT)
    encoded = [
        encode_wire_format(4, codec.encode({"id": key, "amount": amount})).hex()
        for key, amount in valid_rows
    ]
    published_df = avro_topics.payment_avro_publish(spark, feed.path, work)
    assert_same_rows(
        published_df, [(*payment, value) for payment, value in zip(valid_rows, encoded)]
    )
    assert work.read("payments_rejected").count() == 3
    consumed_df = avro_topics.payment_avro_consume(spark, work.folder.path)
    assert_same_rows(consumed_df.select("id", "amount"), valid_rows)


def test_loads_only_referenced_schemas_from_large_registry(spark, feed):
    feed.add("schema_registry", [(n, "payments", n, PAYMENT) for n in range(5_000)])
    feed.add_values(
        "payments_avro",
        encode_wire_format(4_999, bytes(9)),
        encode_wire_format(5_000, bytes(9)),
    )
    consumed_df = avro_topics.payment_avro_consume(spark, feed.path).select(
        "status", "amount"
    )
    assert_same_rows(consumed_df, [("ok", 0.0), ("unknown_schema", None)])


def test_name_files_use_deflate_and_embed_derived_schema(spark, tables, work):
    customers.customer_name_files(spark, tables, work)
    header = next(Path(work.folder.path, "name_files").rglob("*.avro")).read_bytes()[
        :600
    ]
    assert header.startswith(b"Obj\1") and b"deflate" in header
    assert b'{"name":"last_name","type":"string"}' in header
    assert b'{"name":"nick_name","type":["null","string"]' in header


def test_evolved_files_export_nulls_and_reject_incompatible_reader_schema(
    spark, feed, work
):
    feed.add("customer_profiles", [(1, "A", "B", None, 3, 1.5, 2.5, False)])
    customers.customer_files_evolve(spark, feed.path, work)
    part_files = Path(work.folder.path, "profile_lines").glob(
        "*/reader_version=2/part-*"
    )
    assert [
        json.loads(line)
        for part in part_files
        for line in part.read_text().splitlines()
    ] == [
        dict(zip(("profile_id", *PERSON_FIELDS), (1, "A", "B", 3, 1.5, 2.5)))
        | {"phone_number": None, "email": "missing@example.com"}
    ]
    avro_dir = CommitLog(work.folder / "profile_files").latest().folder
    customers.avro_files_to_json(spark, avro_dir.path, work, reader_schema=PROFILE_V2)
    exported_df = spark.read.json(
        CommitLog(work.folder / "avro_lines").latest().folder.path
    )
    assert_same_rows(exported_df.select("profile_id", "phone_number"), [(1, None)])
    with pytest.raises(SchemaError):
        read_avro(
            avro_dir, PROFILE_V2.replace(', "default": "missing@example.com"', "")
        )
