"""Helpers for building source tables incrementally, one Parquet file at a time."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.sources.schemas import SCHEMAS_BY_TABLE


class InputFeeder:
    def __init__(self, root: Path):
        self.path = str(root)
        self._files = 0
        self._began = time.time() - 3600

    def folder(self, table: str) -> Path:
        table_dir = Path(self.path) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        return table_dir

    def add(self, table: str, rows: Iterable[Sequence] | pa.Table) -> str:
        """Add a file with a later mtime than all previous ones. Missing trailing columns are null."""
        if not isinstance(rows, pa.Table):
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS_BY_TABLE[table]))
            rows = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
        self._files += 1
        temp_path = self.folder(table) / f".{self._files}"
        pq.write_table(rows, temp_path)
        os.utime(temp_path, (self._began + self._files,) * 2)
        temp_path.rename(temp_path.with_name(f"{self._files:04}.parquet"))
        return self.path

    def add_readings(self, *readings: tuple, first_seq: int = 1) -> str:
        """Add (sensor, time, temperature) readings, assigning sequence numbers in order."""
        rows = [
            (seq, *reading, None, 0) for seq, reading in enumerate(readings, first_seq)
        ]
        return self.add("sensor_readings", rows)

    def add_values(
        self, topic: str, *values: bytes | str | None, first_offset: int = 0
    ) -> str:
        """Add records to partition 0 of a topic."""
        rows = [
            (topic, 0, offset, 0, None, value)
            for offset, value in enumerate(values, first_offset)
        ]
        return self.add("topic_records", rows)


def load(source_dir: str | Path, table: str) -> pa.Table:
    return pq.read_table(Path(source_dir) / f"{table}.parquet")


def pieces(
    table: pa.Table, num_chunks: int, sort_column: str | None = None
) -> list[pa.Table]:
    """Split a table into contiguous, similar-sized chunks, sorting by ``sort_column`` if given."""
    table = table.sort_by(sort_column) if sort_column else table
    boundaries = [len(table) * i // num_chunks for i in range(num_chunks + 1)]
    return [
        table.slice(start, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    ]
