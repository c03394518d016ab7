"""Tests for publishing to and consuming from topics."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, spark_partition_id
from pyspark.sql.types import StructType

from gaugeworks.functions.times import HOUR_MS
from gaugeworks.plans import payloads, posts, topics
from gaugeworks.session import settings
from gaugeworks.sources.folders import BatchId
from gaugeworks.sources.inputs import literal_table, read_table, read_topic
from gaugeworks.sources.kafka import (
    parse_connector_options,
    from_kafka,
    build_subscription_options,
    to_kafka,
)
from tests.support.comparing import assert_same_rows, assert_same_table, to_sorted_rows
from tests.support.feeding import load, pieces


def test_publish_partitions_by_sensor_and_preserves_order(
    spark, tables, feed, work, cut_small_keys
):
    readings = load(tables, "sensor_readings")
    for batch in pieces(readings, 2, "seq"):
        published_df = topics.topic_publish(
            spark, feed.add("sensor_readings", batch), work
        )

    expected = to_sorted_rows(readings.select(["seq", "sensor_id", "ts_ms"]))
    assert_same_rows(published_df.select("seq", "record_key", "ts_ms"), expected)
    offsets_by_partition = defaultdict(list)
    positions_by_key = defaultdict(list)
    for _, key, _, partition, offset in sorted(to_sorted_rows(published_df)):
        offsets_by_partition[partition].append(offset)
        positions_by_key[key].append((partition, offset))
    assert set(offsets_by_partition) == set(range(6))
    for offsets in offsets_by_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))
    del positions_by_key[None]
    for positions in positions_by_key.values():
        assert positions == sorted(positions) and positions[0][0] == positions[-1][0]


def test_record_can_specify_explicit_partition(spark, work):
    topic_log = work.topic("asked", 2, "n int")
    schema = "n int, partition_no int, record_value string"
    records_df = literal_table(spark, [(1, 1, "a"), (2, 1, "b")], schema)
    topic_log.write(records_df, BatchId("test", 0))
    topic_log.write(records_df, BatchId("test", 0))
    topic_log.write(records_df.limit(0), BatchId("test", 1))
    topic_log.write(records_df.filter("n = 1"), BatchId("test", 2))
    positions_df = topic_log.read().select("n", "partition_no", "record_offset")
    assert_same_rows(positions_df, [(1, 1, 0), (2, 1, 1), (1, 1, 2)])
    with pytest.raises(ValueError, match="has 2 partitions"):
        work.topic("asked", 3, "n int").write(records_df, BatchId("test", 3))


def test_consumer_groups_track_offsets_independently(spark, feed, work):
    def get_group_position(group):
        by_partition = work.read(f"consumed_by_{group}").groupBy(
            "topic", "partition_no"
        )
        return to_sorted_rows(
            by_partition.agg(F.count("*"), F.max("record_offset") + 1)
        )

    topics.topic_consume(
        spark, feed.add_values("text_lines", "a", "b"), work, group="early"
    )
    feed.add_values("text_lines", "b", first_offset=1)
    feed.add_values("text_lines", "b", first_offset=63)
    late_group_df = topics.topic_consume(spark, feed.path, work, group="late")
    topics.topic_replay(spark, feed.path, offset=0).collect()
    assert get_group_position("early") == [("text_lines", 0, 2, 2)]
    assert get_group_position("late") == [("text_lines", 0, 3, 64)]
    assert_same_table(
        topics.topic_consume(spark, feed.path, work, group="early"), late_group_df
    )


def test_replay_skips_offset_gaps_and_stops_at_partition_end(spark, feed):
    for offset in (3, 15, 15, 10**4, 10**12):
        feed.add_values("text_lines", None, first_offset=offset)
    for count, expected in [(2, [15, 10**4]), (5, [15, 10**4, 10**12])]:
        replayed = topics.topic_replay(spark, feed.path, count=count).collect()
        assert [record.record_offset for record in replayed] == expected


def test_retention_can_differ_per_topic(spark, feed, work):
    records = [
        (topic, 0, hour, hour * HOUR_MS * 1000)
        for topic in "ab"
        for hour in (6, 7, 29, 30)
    ]
    feed.add("topic_records", 2 * records)
    for _ in range(2):
        report_df = topics.topic_retention(
            spark, feed.path, work, per_topic_ms={"b": HOUR_MS}
        )
        assert_same_rows(report_df, [("a", 0, 3, 1, 7), ("b", 0, 1, 3, 30)])
        retained_df = read_table(spark, work.folder.path, "topic_records").select(
            "topic", "record_offset"
        )
        assert_same_rows(retained_df, [("a", 7), ("a", 29), ("a", 30), ("b", 30)])
    assert work.copied_records().commits.numbers() == [0]

    feed.add("topic_records", [("a", 0, 31, 31 * HOUR_MS * 1000)])
    topics.topic_retention(spark, feed.path, work, per_topic_ms={"b": HOUR_MS})
    consumed_df = topics.topic_consume(spark, work.folder.path, topic="a")
    assert_same_rows(consumed_df.select("record_offset"), [(29,), (30,), (31,)])


def test_in_place_purge_does_not_reset_offsets(spark, feed, work):
    def publish(seq, hour):
        feed.add("sensor_readings", [(seq, "a", 0, 1.0, None, hour * HOUR_MS * 1000)])
        return topics.topic_publish(spark, feed.path, work.folder.path, partitions=1)

    publish(1, hour=30)
    publish(2, hour=1)
    report_df = topics.topic_retention(spark, work.folder.path, work.folder.path)
    assert_same_rows(report_df, [("sensor_readings", 0, 1, 1, 0)])
    assert_same_rows(
        publish(3, hour=31).select("seq", "record_offset"), [(1, 0), (3, 2)]
    )
    consumed_df = topics.topic_consume(spark, work.folder.path, topic="sensor_readings")
    assert_same_rows(consumed_df.select("record_offset"), [(0,), (2,)])


def test_consumer_resumes_after_its_offset_is_purged(spark, feed, work):
    def publish_and_consume(*alarms, group):
        feed.add("smoke_samples", [(seq, 7, ts_ms, None, -1) for seq, ts_ms in alarms])
        job = topics.topic_publish_purge_consume
        return job(spark, feed.path, work, retention_ms=10, group=group).drop("message")

    assert_same_rows(
        publish_and_consume((1, 100), (2, 91), (3, 90), group="g"), [(0, 100), (1, 91)]
    )
    assert_same_rows(
        publish_and_consume((4, 5), (5, 101), group="g"), [(0, 100), (1, 91), (4, 101)]
    )
    assert_same_rows(publish_and_consume(group=None), [(0, 100), (4, 101)])


def test_post_versions_share_partition_and_rejected_payloads_have_reason(
    spark, feed, work
):
    # Synthetic posts, plus invalid payloads including deliberately truncated JSON.
    input_payloads = [f'{{"id": {n % 9}}}' for n in range(27)] + [
        None,
        '{"id": 1',
        '{"limit": {}}',
    ]
    feed.add(
        "post_feed", [(seq, 0, payload) for seq, payload in enumerate(input_payloads)]
    )
    posts.post_keyed_publish(spark, feed.path, work)
    topic_df = read_topic(spark, work.folder.path, "keyed_posts")
    assert (
        topic_df.count() == 27
        and topic_df.select("record_key", "partition_no").distinct().count() == 9
    )
    assert_same_rows(
        work.read("unkeyed_payloads").select("seq", "reason"),
        [(27, "no_payload"), (28, "malformed_json"), (29, "not_a_post")],
    )


@pytest.mark.parametrize("wrapped", [False, True])
def test_republished_readings_unwrap_to_the_same_rows(spark, tables, work, wrapped):
    original_df = payloads.reading_envelopes_unwrap(
        spark, tables, work, publish_wrapped=wrapped
    )
    round_trip_df = payloads.reading_envelopes_unwrap(
        spark, work.folder.path, topic="uniform_readings"
    )
    expected_df = original_df.filter("status = 'ok'").withColumn(
        "wrapped", lit(wrapped)
    )
    assert_same_table(
        *(
            df.drop("partition_no", "record_offset")
            for df in (round_trip_df, expected_df)
        )
    )


def test_records_round_trip_through_kafka_connector_schema(spark):
    header_schema = StructType.fromDDL("seq bigint")
    records_df = literal_table(
        spark,
        [(2, "k", "later"), (1, "k", None)],
        "seq bigint, record_key string, record_value string",
    )
    kafka_df = to_kafka(records_df, 3, header_schema)
    assert kafka_df.columns == ["partition", "key", "value", "headers"]
    broker_columns = {
        "topic": lit("t"),
        "offset": lit(0),
        "timestamp": current_timestamp(),
    }
    received = from_kafka(kafka_df.withColumns(broker_columns), header_schema).collect()
    assert [(r.seq, r.record_key, r.record_value) for r in received] == [
        (1, b"k", None),
        (2, b"k", b"later"),
    ]


def test_broker_address_and_seek_map_to_kafka_connector_options():
    assert parse_connector_options(
        "a:1,b:2?security.protocol=SSL&maxOffsetsPerTrigger=9"
    ) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "kafka.security.protocol": "SSL",
        "maxOffsetsPerTrigger": "9",
    }
    assert build_subscription_options("t", seek=(0, 15)) == {
        "assign": '{"t": [0]}',
        "startingOffsets": '{"t": {"0": 15}}',
    }


def test_kafka_publish_repartitions_by_key_not_topic_partition(spark):
    header_schema = StructType.fromDDL("seq bigint")
    records_df = spark.range(0, 1_000, 1, 5).selectExpr(
        "id AS seq", "'v' AS record_value"
    )
    keyed_df = records_df.withColumn("record_key", (col("seq") % 100).cast("string"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        key_partitions_df = (
            to_kafka(keyed_df, 1, header_schema)
            .select("key", spark_partition_id())
            .distinct()
        )
        keys, spark_partition_ids = zip(*to_sorted_rows(key_partitions_df))
    assert len(keys) == 100 and len(set(spark_partition_ids)) == 8
    assert to_kafka(records_df, 1, header_schema).rdd.getNumPartitions() == 5
