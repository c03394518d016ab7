"""Batch and streaming readers for job inputs.

A source is one of:

* a folder containing each table as ``<name>.parquet``, either a file or a folder of files;
* a path ending in ``.parquet``, which points directly to the table;
* a ``jdbc:`` URL, for tables that are read in full or polled;
* ``kafka://host:port``, for topics;
* a mapping from table names to DataFrames or to other sources.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    regexp_replace,
    unix_millis,
)
from pyspark.sql.types import ArrayType, StructType

from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.sources import schemas
from gaugeworks.sources.database import DatabaseTable, list_database_tables
from gaugeworks.sources.folders import Folder
from gaugeworks.sources.kafka import read_kafka
from gaugeworks.sources.tables import list_removed_files, exclude_files

Source = str | Mapping[str, str | DataFrame]

JDBC_PREFIX = "jdbc:"
KAFKA_PREFIX = "kafka://"
SOCKET_PREFIX = "socket://"
TOPIC_RECORDS_TABLE = "topic_records"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a full table with its declared schema, or its source schema if none is declared."""
    location = resolve_table_location(source, name)
    schema = schemas.SCHEMAS_BY_TABLE.get(name)
    if isinstance(location, DataFrame):
        return location
    if location.startswith(KAFKA_PREFIX) and name == TOPIC_RECORDS_TABLE:
        return read_kafka(spark, location.removeprefix(KAFKA_PREFIX), None)
    if location.startswith(JDBC_PREFIX):
        df = DatabaseTable(spark, location, name).read()
        return df.to(StructType.fromDDL(schema)) if schema else df
    if schema is None:
        return spark.read.parquet(_get_table_folder(spark, location, name).path)
    return _load_files(spark.read, _get_table_folder(spark, location, name), schema)


def list_tables(spark: SparkSession, source: Source) -> list[str]:
    """Return the names of all tables in a folder, a database or a mapping."""
    if isinstance(source, Mapping):
        return sorted(source)
    if source.startswith(JDBC_PREFIX):
        return list_database_tables(spark, source)
    files = Folder(spark, source).find_names(r"\w+\.parquet")
    return sorted(name.removesuffix(".parquet") for name in files)


def is_volatile(source: Source, name: str) -> bool:
    """Return whether the result of ``read_table`` can change between actions.

    File sources are stable because their files are listed only once.
    """
    location = resolve_table_location(source, name)
    return isinstance(location, str) and location.startswith(
        (JDBC_PREFIX, KAFKA_PREFIX)
    )


def stream_table(
    spark: SparkSession,
    source: Source,
    name: str,
    pace: Pace = BACKLOG,
    schema: str | None = None,
) -> DataFrame:
    """Read a table as a file stream, including both existing and newly added files."""
    location = resolve_table_location(source, name)
    if isinstance(location, DataFrame):
        return location
    folder = _get_table_folder(spark, location, name)
    return _load_files(
        pace.reader(spark), folder, schema or schemas.SCHEMAS_BY_TABLE[name]
    )


def read_topic(
    spark: SparkSession, source: Source, topic: str, seek: tuple[int, int] | None = None
) -> DataFrame:
    """Read a full topic, or one partition from the ``(partition, offset)`` given in ``seek``.

    Redelivered records are not deduplicated.
    """
    brokers = _get_brokers(source)
    if brokers:
        return read_kafka(spark, brokers, topic, seek=seek)
    predicate = col("topic") == topic
    if seek:
        predicate &= (col("partition_no") == seek[0]) & (
            col("record_offset") >= seek[1]
        )
    return read_table(spark, source, TOPIC_RECORDS_TABLE).filter(predicate)


def stream_topic(
    spark: SparkSession, source: Source, topic: str, pace: Pace
) -> DataFrame:
    """Stream a topic from its earliest offset."""
    brokers = _get_brokers(source)
    if brokers:
        return read_kafka(spark, brokers, topic, as_stream=True)
    return stream_table(spark, source, TOPIC_RECORDS_TABLE, pace).filter(
        col("topic") == topic
    )


def is_text_source(spark: SparkSession, source: Source) -> bool:
    """Return whether the source is a socket or a folder that contains no tables."""
    location = resolve_table_location(source, TOPIC_RECORDS_TABLE)
    if isinstance(location, DataFrame) or location.startswith(
        (JDBC_PREFIX, KAFKA_PREFIX)
    ):
        return False
    return location.startswith(SOCKET_PREFIX) or not (
        location.endswith(".parquet") or list_tables(spark, location)
    )


def stream_lines(spark: SparkSession, source: Source, pace: Pace) -> DataFrame:
    """Stream text lines as ``line``, with their processing time as ``ts_ms``.

    Lines are split on LF, and one trailing CR is stripped. The source is a folder of files or
    ``socket://host:port``. Sockets are not replayable, so a job that reads from one cannot be
    resumed.
    """
    location = resolve_table_location(source, "lines")
    if location.startswith(SOCKET_PREFIX):
        host, _, port = location.removeprefix(SOCKET_PREFIX).rpartition(":")
        lines_df = (
            spark.readStream.format("socket").options(host=host, port=port).load()
        )
    else:
        lines_df = pace.reader(spark).text(location, lineSep="\n")
    return lines_df.select(
        regexp_replace(make_valid_utf8("value"), r"\r\z", "").alias("line"),
        unix_millis(current_timestamp()).alias("ts_ms"),
    )


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add an all-null row on every trigger so that a micro-batch runs even without input."""
    rate_reader = stream_df.sparkSession.readStream.format("rate-micro-batch")
    heartbeat_df = rate_reader.options(rowsPerBatch=1, numPartitions=1).load().select()
    return stream_df.unionByName(heartbeat_df, allowMissingColumns=True)


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Build a small DataFrame as a query plan literal, which avoids starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    rows_array = from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def resolve_table_location(source: Source, name: str) -> str | DataFrame:
    """Resolve a table name to its path, URL or DataFrame in the source."""
    location = source[name] if isinstance(source, Mapping) else source
    return location if isinstance(location, DataFrame) else str(location)


def _get_table_folder(spark: SparkSession, location: str, name: str) -> Folder:
    return Folder(
        spark,
        location if location.endswith(".parquet") else f"{location}/{name}.parquet",
    )


def _get_brokers(source: Source) -> str | None:
    location = resolve_table_location(source, TOPIC_RECORDS_TABLE)
    return (
        location.removeprefix(KAFKA_PREFIX)
        if isinstance(location, str) and location.startswith(KAFKA_PREFIX)
        else None
    )


def _load_files(reader, folder: Folder, ddl: str) -> DataFrame:
    """Load Parquet files recursively, unless the folder is partitioned by a declared column."""
    schema = StructType.fromDDL(ddl)
    reader = reader.schema(schema)
    if folder.find_names(f"(?:{'|'.join(schema.names)})=[^/,]*"):
        return reader.parquet(folder.path).select(*schema.names)
    topics = folder.sub_folders() if ddl == schemas.TOPIC_RECORDS else []
    table_folders = [folder, *(folder / name for name in topics if "=" not in name)]
    removed_files = [
        name
        for table_folder in table_folders
        for name in list_removed_files(table_folder)
    ]
    return exclude_files(
        reader.parquet(folder.path, recursiveFileLookup=True), removed_files
    )
