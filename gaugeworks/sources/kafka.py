"""Read and write Kafka topics. Requires Spark's Kafka connector on the classpath.

Brokers are given as ``host:port``, with optional settings in a URL query string:
``host:9093?security.protocol=SSL&maxOffsetsPerTrigger=1000000``.
"""

from __future__ import annotations

import json
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, isnull, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from gaugeworks.sources.folders import BatchId, CommitLog, Folder
from gaugeworks.sources.topics import assign_partitions

# Idempotent, batching producer: its internal retries don't lose, duplicate or reorder records.
_PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "32768",
}


class KafkaTopic:
    """An existing Kafka topic with the same input and output columns as a ``FileTopic``.

    Delivery is at-least-once: committed batches are skipped, but task retries can produce
    duplicates, which consumers can detect from the headers. The brokers assign the offsets.
    Records with the same key are sent in order by a single task; records without a key have no
    ordering guarantee.
    """

    def __init__(
        self,
        commit_folder: Folder,
        brokers: str,
        name: str,
        partitions: int,
        header_ddl: str,
    ):
        self.name = name
        self._sent = CommitLog(commit_folder)
        self._brokers = brokers
        self._partitions = partitions
        self._headers = StructType.fromDDL(header_ddl)

    def exists(self) -> bool:
        return bool(self._sent.numbers())

    def write(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        options = {
            **_PRODUCER_OPTIONS,
            **parse_connector_options(self._brokers),
            "topic": self.name,
        }
        writer = to_kafka(df, self._partitions, self._headers).write.options(**options)
        commit = self._sent.add(
            lambda folder, _: writer.format("kafka").save(), batch_id
        )
        self._sent.discard_own(keep=[commit.number])

    def read(self) -> DataFrame:
        return read_kafka(
            self._sent.root.spark, self._brokers, self.name, self._headers
        )


def to_kafka(df: DataFrame, partitions: int, header_schema: StructType) -> DataFrame:
    """Convert records to the Kafka sink schema, partitioned and sorted in send order."""
    header_structs = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in header_schema.names
    ]
    partitioned_df = assign_partitions(df, partitions, header_schema)
    if "record_key" in df.columns:
        null_key_salt = when(isnull("record_key"), xxhash64(*header_schema.names))
        partitioned_df = partitioned_df.repartition(
            "record_key", null_key_salt
        ).sortWithinPartitions(*header_schema.names)
    return partitioned_df.select(
        col("partition_no").alias("partition"),
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        array(*header_structs).alias("headers"),
    )


def from_kafka(df: DataFrame, header_schema: StructType | None = None) -> DataFrame:
    """Convert Kafka source rows to the topic record schema, extracting headers into columns."""

    def get_header_value(name: str) -> Column:
        matching_headers = F.filter("headers", lambda header: header["key"] == name)
        return get(matching_headers, 0)["value"].cast("string")

    return df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("record_time"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        *(
            get_header_value(field.name).try_cast(field.dataType).alias(field.name)
            for field in header_schema or ()
        ),
    )


def read_kafka(
    spark: SparkSession,
    brokers: str,
    topic: str | None,
    header_schema: StructType | None = None,
    as_stream: bool = False,
    seek: tuple[int, int] | None = None,
) -> DataFrame:
    """Read the records selected by ``build_subscription_options`` as a batch or a stream."""
    options = {
        **build_subscription_options(topic, seek),
        "includeHeaders": "true",
        **parse_connector_options(brokers),
    }
    reader = spark.readStream if as_stream else spark.read
    return from_kafka(reader.format("kafka").options(**options).load(), header_schema)


def build_subscription_options(
    topic: str | None, seek: tuple[int, int] | None = None
) -> dict[str, str]:
    """Build options to subscribe to ``topic`` (all topics if None) from the earliest offset.

    With ``seek``, assign a single partition and start from the given offset instead.
    """
    if seek:
        partition, offset = seek
        return {
            "assign": json.dumps({topic: [partition]}),
            "startingOffsets": json.dumps({topic: {partition: offset}}),
        }
    subscription = {"subscribe": topic} if topic else {"subscribePattern": ".*"}
    return {**subscription, "startingOffsets": "earliest"}


def parse_connector_options(brokers: str) -> dict[str, str]:
    """Parse a broker address into Spark connector options.

    Dotted names are Kafka client properties and get the ``kafka.`` prefix; others are unchanged.
    """
    servers, _, query = brokers.partition("?")
    options = {
        f"kafka.{name}" if "." in name else name: value
        for name, value in parse_qsl(query)
    }
    return {"kafka.bootstrap.servers": servers, **options}
