"""Helpers for running NumPy code in Spark tasks on size-limited Arrow slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from math import prod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import gaugeworks
from gaugeworks.llm.arrays import group_offsets
from gaugeworks.sources.scratch import new_scratch_folder

SLICE_BYTES = 1 << 20
_SUMS_PER_ROW = 16
_MIN_FILTER_BITS = 1 << 23
_MAX_FILTER_BITS = 1 << 29


def clean_text_column(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and malformed UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_slices(batches: Iterable, limit: int = SLICE_BYTES) -> Iterator:
    """Split Arrow arrays or batches into slices of at most ``limit`` bytes plus one row."""
    for batch in batches:
        for start, end in pairwise(
            group_offsets(np.cumsum(_row_bytes(batch)) // limit)
        ):
            yield batch.slice(start, end - start)
        # Workers are reused and would otherwise retain the peak memory of every operator they ran.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def with_computed_columns(
    rows: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to slices of ``input_col``.

    ``compute`` returns one array per output column. Only the input column is sent to Python.
    Existing columns with the same name as an output column are replaced.
    """
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in iter_slices(batches, slice_bytes):
            yield _build_record_batch(
                compute(batch_slice), arrow_schema
            ).to_struct_array()

    # Wrap the UDF in explode so a downstream filter on its output can't make Spark run it twice.
    result_col = unique_column_name(rows, "computed")
    rows = rows.withColumn(result_col, explode(array(compute_udf(input_col))))
    return (
        rows.drop(*spark_schema.names).select("*", f"{result_col}.*").drop(result_col)
    )


def map_slices(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each input slice to any number of rows. ``compute`` returns one array per column."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches):
        for batch_slice in iter_slices(batches, slice_bytes):
            yield _build_record_batch(compute(batch_slice), arrow_schema)

    return rows.mapInArrow(map_partition, schema_ddl)


def sum_slices(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Aggregate the rows into an array by calling ``accumulate(total, slice)`` on every slice.

    Each task builds a partial aggregate and Spark sums the non-zero chunks, so the driver collects
    only one array regardless of the number of tasks.
    """
    ship_package(rows.sparkSession)
    size = prod(shape)
    chunked_shape = (-(-size // _SUMS_PER_ROW), _SUMS_PER_ROW)
    sum_cols = [f"sum_{column}" for column in range(_SUMS_PER_ROW)]

    def sum_partition(batches):
        total = np.zeros(chunked_shape)
        for batch_slice in iter_slices(batches, slice_bytes):
            accumulate(total.ravel()[:size].reshape(shape), batch_slice)
        chunk_ids = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [chunk_ids, *total[chunk_ids].T], names=["part", *sum_cols]
        )

    schema_ddl = ", ".join(["part long", *(f"{name} double" for name in sum_cols)])
    summed = (
        rows.mapInArrow(sum_partition, schema_ddl)
        .groupBy("part")
        .sum(*sum_cols)
        .toArrow()
    )
    chunk_ids, *columns = (column.to_numpy() for column in summed.columns)
    total = np.zeros(chunked_shape)
    total[chunk_ids] = np.column_stack(columns)
    return total.ravel()[:size].reshape(shape)


def sample_by_hash(
    rows: DataFrame, limit: int, expected: int | None = None
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``limit`` distinct rows.

    The ``expected`` row count (by default ``rows.count()``) sets the prefilter's sampling rate, so
    only a small multiple of ``limit`` rows is shuffled regardless of the number of tasks.
    """
    modulus = max(1, (rows.count() if expected is None else expected) // (4 * limit))
    row_hash = xxhash64(*rows.columns)
    return (
        rows.where(pmod(row_hash, lit(modulus)) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, with up to a 6% false positive rate.

    Use before a highly selective join. It broadcasts a single-hash Bloom filter, so ``rows`` is not
    shuffled. The keys are counted first: if the bitmap would exceed 64 MB, nothing is broadcast and
    all rows are returned. The bitmap is at least 1 MB, so small key sets produce almost no false
    positives.
    """
    num_bits = max(64 * (keys_df.count() // 4 + 1), _MIN_FILTER_BITS)
    if num_bits > _MAX_FILTER_BITS:
        return rows
    bit_index = pmod(xxhash64(key), lit(num_bits))
    bits_by_word = keys_df.select(bit_index.alias("bit")).groupBy(shiftright("bit", 6))
    word_indices, masks = (
        bits_by_word.agg(expr("bit_or(shiftleft(1L, int(bit & 63)))")).toArrow().columns
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[word_indices.to_numpy()] = masks.to_numpy()
    broadcast_bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)

    def is_bit_set(batch: pa.Array) -> list[np.ndarray]:
        bit_indices = batch.to_numpy()
        return [
            (broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        ]

    match_col = unique_column_name(rows, "passes")
    return (
        with_computed_columns(rows, bit_index, is_bit_set, f"{match_col} boolean")
        .where(match_col)
        .drop(match_col)
    )


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless already shipped via ``--py-files``."""
    package_dir = Path(gaugeworks.__file__).parent
    zip_name = f"{package_dir.name}.zip"
    if not package_dir.is_dir() or any(
        path.endswith(zip_name) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = new_scratch_folder(spark, "code")
    folder.write_bytes(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / zip_name).path)


def _build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _row_bytes(rows: pa.Array | pa.RecordBatch) -> np.ndarray:
    if isinstance(rows, pa.RecordBatch):
        return sum(map(_row_bytes, rows.columns))
    if pa.types.is_struct(rows.type):
        return sum(map(_row_bytes, rows.flatten()))
    if pa.types.is_primitive(rows.type):
        return np.full(len(rows), 8)
    if pa.types.is_list(rows.type):
        return 8 + 8 * rows.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return 8 + pc.binary_length(rows).fill_null(0).to_numpy().astype(np.int64)
