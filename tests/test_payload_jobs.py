"""Tests for post, REST batch and replication jobs on synthetic data with hand-computed results."""

import json

import pytest

from gaugeworks.functions.times import HOUR_MS
from gaugeworks.plans import alerts, avro_topics, payloads, posts, replication
from gaugeworks.sources.record_schemas import CAPTURED_READING
from tests.support.comparing import assert_same_rows
from tests.support.feeding import InputFeeder
from tests.support.plain_avro import ReferenceAvroCodec, encode_wire_format


@pytest.fixture
def post_feed(feed):
    messages = [
        {"id": 1, "text": "#Sport and sport_club", "timestamp_ms": "12"},
        {"id": 1, "text": "USA, sports", "created_at": "today"},
        {"delete": {"status": {"id": 2}}},
        {"id": 2, "text": "usa bitcoin", "timestamp_ms": 1.5},
        {"id": 3, "text": "usa"},
        {"delete": {"status": {"id": 3}}},
        {"id": "4", "text": "usa"},
    ]
    rows = [
        (seq, seq * HOUR_MS * 500, json.dumps(message))
        for seq, message in enumerate(messages)
    ]
    return feed.add("post_feed", rows)


def test_terms_match_whole_words_and_routing_requires_integer_ids(spark, post_feed):
    matches_df = posts.post_keyword_feed(spark, post_feed).select("seq", "terms")
    assert_same_rows(
        matches_df, [(0, "sport"), (1, "usa"), (3, "bitcoin,usa"), (4, "usa")]
    )
    routed_df = (
        posts.post_route_deletes(spark, post_feed)
        .filter("route != 'statuses'")
        .drop("payload")
    )
    assert_same_rows(
        routed_df, [(2, "deletes", 2), (5, "deletes", 3), (6, "other", None)]
    )


def test_table_keeps_first_version_and_index_keeps_latest(spark, post_feed):
    originals = [(1, "#Sport and sport_club", None, 12), (2, "usa bitcoin", None, None)]
    assert_same_rows(
        posts.post_table_load(spark, post_feed), [*originals, (3, "usa", None, None)]
    )
    assert_same_rows(
        posts.post_index_sync(spark, post_feed).drop("document"), [(1, 1), (2, 3)]
    )
    expected_counts = [("usa", 0, 1), ("usa", HOUR_MS, 1), ("bitcoin", HOUR_MS, 1)]
    assert_same_rows(posts.post_term_counts(spark, post_feed), expected_counts)


def test_bad_record_does_not_affect_other_records_in_batch(spark, feed):
    binary = [
        {"key": "", "value": "/w==", "partition": 1},
        {"value": "/w"},
        {"value": None},
        {},
    ]
    avro = [
        {"value": {"name": "n", "age": age}}
        for age in ({"int": 3}, 3, None, {"int": 2**31})
    ]
    bodies = [
        ("binary", {"records": binary}),
        ("binary", {}),
        ("avro", {"records": avro}),
    ]
    feed.add(
        "rest_batches",
        [(n, 0, fmt, json.dumps(body)) for n, (fmt, body) in enumerate(bodies)],
    )
    bad = ("bad_record", None, None, None)
    expected = [
        (0, 0, "ok", "", "ff", 1),
        (0, 1, *bad),
        (0, 2, "ok", *bad[1:]),
        (0, 3, *bad),
    ]
    expected.append((1, -1, "bad_request", *bad[1:]))
    assert_same_rows(payloads.rest_binary_unpack(spark, feed.path), expected)
    expected = [
        (0, "ok", "n", 3, None),
        (1, *bad),
        (2, "ok", "n", None, None),
        (3, *bad),
    ]
    assert_same_rows(
        payloads.rest_avro_unpack(spark, feed.path).drop("request_id"), expected
    )


def test_digest_counts_each_alert_type_using_exclusive_thresholds(spark, feed):
    temperatures = [31.9, 32.0, 100.0, 101.0, 102.0]
    feed.add_readings(*(("sensor_1", *reading) for reading in enumerate(temperatures)))
    feed.add("smoke_samples", [(1, 9, 3, 3.0), (2, 9, 4, 3.1)])
    feed.add(
        "sensor_info_feed",
        [(1, 1, "old", "Kim"), (2, 1, "new", "Kim"), (3, 1, None, "Ash")],
    )
    digest_df = alerts.alert_digest(spark, feed.path)
    assert_same_rows(digest_df, [("sensor_1", 0, 1, 1, 1, "new", "Kim")])


def test_decodes_topic_with_many_schemas(spark, feed):
    def make_schema(schema_id):
        return {
            "type": "record",
            "name": "R",
            "fields": [{"name": f"f{schema_id}", "type": "int"}],
        }

    schema_ids = range(1_500)
    feed.add(
        "schema_registry", [(n, "s", n, json.dumps(make_schema(n))) for n in schema_ids]
    )
    feed.add_values("many_avro", *(encode_wire_format(n, b"\2") for n in schema_ids))
    decoded_df = avro_topics.avro_topics_to_json(spark, feed.path).select(
        "schema_id", "json_text"
    )
    assert_same_rows(decoded_df, [(n, f'{{"f{n}":1}}') for n in schema_ids])


def test_update_retracts_old_value_from_bucket(spark, work, tmp_path):
    def run_pipeline(name, *rows):
        source = InputFeeder(tmp_path / name)
        source.add(
            "db_readings", [(key, None, ms * 1000, x, None, "s") for key, ms, x in rows]
        )
        return replication.database_to_dashboard(spark, source.path, work).drop(
            "sensor_id"
        )

    run_pipeline(
        "before", (1, 0, 1e300), (2, 1, 0.5), (3, 5_000, 0.1), (4, 10_000, 0.2)
    )
    for name in ("after", "again"):
        means_df = run_pipeline(
            name, (1, 15_000, 0.3), (2, 1, 0.5), (3, 15_000, None), (4, 10_000, 0.2)
        )
        assert_same_rows(means_df, [(0, 1, 0.5), (10_000, 1, 0.2), (15_000, 1, 0.3)])
    last_commit_df = spark.read.parquet(f"{work.folder.path}/bucket_means/commit_no=1")
    assert_same_rows(
        last_commit_df.select("bucket_start_ms"), [(0,), (5_000,), (15_000,)]
    )


def test_means_use_highest_offset_per_key_and_exclude_invalid_records(
    spark, feed, work
):
    codec = ReferenceAvroCodec(spark, CAPTURED_READING)

    def encode_reading(reading_id, ts_ms, value, sensor="s"):
        fields = {
            "reading_id": reading_id,
            "reading_guid": None,
            "reading_timestamp": ts_ms,
            "reading_value": value and {"double": value},
            "reading_description": None,
            "sensor_id": sensor and {"string": sensor},
        }
        return encode_wire_format(8, codec.encode(fields))

    def run_pipeline(*values, offset):
        feed.add_values("db_readings_avro", *values, first_offset=offset)
        return replication.topic_to_current_means(spark, feed.path, work).drop(
            "sensor_id"
        )

    feed.add("schema_registry", [(8, "db_readings_avro-value", 1, CAPTURED_READING)])
    valid = [
        encode_reading(1, 5_000, 9.0),
        encode_reading(1, 0, 1.0),
        encode_reading(2, 0, 3.0),
    ]
    incomplete = [
        encode_reading(3, 0, 9.0, sensor=None),
        encode_reading(4, 10_000, None),
    ]
    # The corrupt value is synthetic.
    assert_same_rows(
        run_pipeline(*valid, *incomplete, None, b"junk", offset=10), [(0, 2, 2.0)]
    )
    assert_same_rows(
        work.read("bucket_means_undecodable").drop("topic"),
        [(0, 15, 0, None, None, "tombstone"), (0, 16, 0, None, b"junk", "bad_frame")],
    )

    stale = [encode_reading(1, 15_000, 9.0), encode_reading(3, 0, 9.0)]
    assert_same_rows(
        run_pipeline(*stale, encode_reading(5, 0, 5.0), offset=0), [(0, 3, 3.0)]
    )
    assert_same_rows(run_pipeline(offset=3), [(0, 3, 3.0)])
    # When two versions share an offset, the later arrival takes precedence.
    updated_df = run_pipeline(
        encode_reading(2, 0, 3.0, sensor=None), encode_reading(3, 5_000, 7.0), offset=12
    )
    assert_same_rows(updated_df, [(0, 2, 3.0), (5_000, 1, 7.0)])


def test_captures_all_tables_and_rebuilds_replica_from_topic(spark, feed, work):
    feed.add("sensor_info_feed", [(1, 7, 'a "model"', None)])
    feed.add("post_feed", [(1, 1_999, "{}")])
    replication.capture_tables_to_topics(spark, feed.path, work, prefix="db_")
    feed.add("sensor_info_feed", [(2, 7, "newer", "Kim")])
    captured_df = replication.capture_tables_to_topics(
        spark, feed.path, work, prefix="db_"
    )
    assert_same_rows(
        captured_df.filter("topic = 'db_post_feed'").drop("topic"),
        [(1, 1, '{"seq":1,"received_at":1,"payload":"{}"}')],
    )
    replica_options = {"topic": "db_sensor_info_feed", "keys": ["seq"]}
    replica_df = replication.replica_from_topic(
        spark, work.folder.path, **replica_options
    )
    assert_same_rows(replica_df, [(1, 7, 'a "model"', None), (2, 7, "newer", "Kim")])
    with pytest.raises(ValueError, match="lacks the cursor columns"):
        replication.capture_tables_to_topics(spark, feed.path, default_cursor=["id"])


def test_replica_validates_records_against_embedded_schema(spark, feed, work):
    def make_envelope(payload, **extra_fields):
        types = {"id": "int64", "size": "double", **extra_fields}
        fields = [
            {"field": name, "type": dtype, "optional": True}
            for name, dtype in types.items()
        ]
        return json.dumps({"schema": {"fields": fields}, "payload": payload})

    valid = [{"id": 1, "size": 1.5}, {"id": 1, "undeclared": 0}, {"id": 2, "size": 2}]
    invalid = [{"id": 2, "size": "3"}, {"id": 2.0}, {"size": 1}, None]
    invalid_envelopes = [
        None,
        "{",
        '{"id": 2}',
        make_envelope({"id": 2}, colour="string"),
    ]
    feed.add_values("things", *map(make_envelope, valid + invalid), *invalid_envelopes)
    replica_df = replication.replica_from_topic(
        spark, feed.path, work, topic="things", keys=["id"]
    )
    assert replica_df.dtypes == [("id", "bigint"), ("size", "double")]
    assert_same_rows(replica_df, [(1, None), (2, 2.0)])
    rejected = work.read("things_rejected").orderBy("record_offset").collect()
    reasons = ["no_payload", "tombstone", "bad_json", "no_schema", "other_schema"]
    assert [row.reason for row in rejected] == [*3 * ["bad_record"], *reasons]
