"""Offset summaries and seeks for a partitioned log.

A record is identified by its topic, partition and offset, and may be delivered more than once.
Summaries count distinct offsets with bitmaps of 64 consecutive offsets to avoid shuffling records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, when

from gaugeworks.functions.text import decode_utf8

PARTITION = ["topic", "partition_no"]
RECORD_ID = [*PARTITION, "record_offset"]

_BLOCK_INDEX_SQL = "shiftright(record_offset, 6)"
_BIT_MASK_SQL = "shiftleft(1L, int(record_offset & 63))"


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by topic, partition and offset. Redeliveries are identical, so any can be kept."""
    return records.dropDuplicates(RECORD_ID)


def decode_as_text(records: DataFrame) -> DataFrame:
    """Replace each record's key and value with UTF-8 decoded ``key_text`` and ``value_text``."""
    text_cols = {
        "key_text": decode_utf8("record_key"),
        "value_text": decode_utf8("record_value"),
    }
    return records.withColumns(text_cols).drop("record_key", "record_value")


def build_offset_bitmaps(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate offsets into one bitmap (``mask``) per partition and ``block``."""
    grouped = records.groupBy(*PARTITION, expr(f"{_BLOCK_INDEX_SQL} AS block"))
    return grouped.agg(expr(f"bit_or({_BIT_MASK_SQL}) AS mask"), *extra_aggs)


def summarize_delivery(records: DataFrame) -> DataFrame:
    """Return the distinct record count, offset range and latest timestamp per partition."""
    agg_funcs = {"first_offset": F.min, "last_offset": F.max, "latest_time": F.max}
    bitmaps_df = build_offset_bitmaps(
        records,
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.max("record_time").alias("latest_time"),
    )
    return bitmaps_df.groupBy(*PARTITION).agg(
        expr("sum(bit_count(mask)) AS record_count"),
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
    )


def summarize_retention(records: DataFrame, is_retained: Column) -> DataFrame:
    """Return the retained and purged record counts and first retained offset per partition."""
    bitmaps_df = build_offset_bitmaps(
        records,
        bit_or(when(is_retained, expr(_BIT_MASK_SQL)).otherwise(0)).alias("kept_mask"),
        F.min(when(is_retained, col("record_offset"))).alias("first_kept_offset"),
    )
    return bitmaps_df.groupBy(*PARTITION).agg(
        expr("sum(bit_count(kept_mask)) AS kept_count"),
        expr("sum(bit_count(mask & ~kept_mask)) AS purged_count"),
        F.min("first_kept_offset").alias("first_kept_offset"),
    )


def take_first_records(records: DataFrame, start_offset: int, count: int) -> DataFrame:
    """Return the first ``count`` records of a partition slice that begins at ``start_offset``.

    Offsets may have gaps, so the offset range is widened until it contains enough records.
    Each attempt uses a range filter that allows data skipping instead of a full partition scan.
    """
    for range_multiplier in (2**3, 2**10, 2**20):
        candidates_df = records.filter(
            col("record_offset")
            < min(start_offset + count * range_multiplier, 2**63 - 1)
        )
        if candidates_df.select("record_offset").distinct().count() >= count:
            records = candidates_df
            break
    return deduplicate_records(records).orderBy("record_offset").limit(count)
