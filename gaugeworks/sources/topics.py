"""Partitioned logs stored as Parquet files.

Records follow the ``schemas.TOPIC_RECORDS`` schema. Producers must supply ``record_value``;
``record_key``, ``partition_no`` and ``record_time`` are optional. A topic can also declare headers:
non-null columns that identify a record's origin and determine record order within a write.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from gaugeworks.operators.ordered import row_count, with_running_aggregates
from gaugeworks.sources.folders import BatchId, Commit, Folder
from gaugeworks.sources.tables import AppendTable


def assign_partitions(df: DataFrame, partitions: int, headers: StructType) -> DataFrame:
    """Assign each record its requested partition if valid, else hash its key, else its headers."""

    def column_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in df.columns else lit(None)).cast(data_type)

    key = column_or_null("record_key", "binary")
    requested = column_or_null("partition_no", "int")
    partition_hash = when(key.isNotNull(), F.hash(key)).otherwise(
        F.hash(*headers.names)
    )
    partition = when(requested.between(0, partitions - 1), requested).otherwise(
        pmod(partition_hash, lit(partitions))
    )
    return df.select(
        partition.alias("partition_no"),
        coalesce(column_or_null("record_time", "timestamp"), current_timestamp()).alias(
            "record_time"
        ),
        key.alias("record_key"),
        col("record_value").cast("binary").alias("record_value"),
        *(col(header.name).cast(header.dataType) for header in headers),
    )


class FileTopic(AppendTable):
    """A Parquet-backed topic. Offsets start at 0 in each partition and are never reused.

    The topic partition is just a column, so multiple tasks can write to the same partition.
    """

    def __init__(self, root: Folder, name: str, partitions: int, headers: str):
        super().__init__(root)
        self.name = name
        self._partitions = partitions
        self._headers = StructType.fromDDL(headers)

    def write(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        records_df = assign_partitions(df, self._partitions, self._headers)
        order_by = self._headers.names
        sort_keys_df = records_df.select("partition_no", *order_by).persist()

        def write_records(folder: Folder, previous: Commit | None) -> dict[str, Any]:
            metadata = self._carried(previous)
            offsets_sql = ", ".join(
                f"{offset}L" for offset in metadata["start_offsets"]
            )
            numbered_df = with_running_aggregates(
                records_df,
                ["partition_no"],
                order_by,
                {"_n": row_count()},
                narrow=sort_keys_df,
            )
            log_df = numbered_df.select(
                lit(self.name).alias("topic"),
                "partition_no",
                expr(f"array({offsets_sql})[partition_no] + _n - 1").alias(
                    "record_offset"
                ),
                *records_df.columns[1:],
            )
            return {**metadata, **self._save(log_df, folder)}

        try:
            self.commits.add(write_records, batch_id)
        finally:
            sort_keys_df.unpersist()

    def _carried(self, previous: Commit | None) -> dict[str, Any]:
        return {
            **super()._carried(previous),
            "start_offsets": self._end_offsets(previous),
        }

    def _end_offsets(self, commit: Commit | None) -> list[int]:
        """Return the next offset for each partition, scanning only the records in ``commit``."""
        if commit is None:
            return [0] * self._partitions
        start_offsets = commit.note["start_offsets"]
        if len(start_offsets) != self._partitions:
            raise ValueError(f"topic {self.name} has {len(start_offsets)} partitions")
        by_partition = self._scan(commit, [commit.folder]).groupBy("partition_no")
        max_offsets = dict(by_partition.max("record_offset").collect())
        return [
            max(start, max_offsets.get(partition, -1) + 1)
            for partition, start in enumerate(start_offsets)
        ]


def open_log(root: Folder, name: str) -> AppendTable:
    """Open a log for reading or purging. Topics open as ``FileTopic`` to preserve their offsets."""
    table = AppendTable(root)
    start_offsets = table.commits.latest().note.get("start_offsets")
    return (
        FileTopic(root, name, len(start_offsets), "record_offset bigint")
        if start_offsets
        else table
    )
