"""Deduplicate passages across documents by iteratively doubling the window length.

A window can only be a duplicate if every shorter window inside it is too. The first level checks
all short windows. Each later level doubles the length and checks only the remaining candidate
passages, until none are left or the target length is reached.

No level materializes one row per window. Passages are hash-partitioned into blocks of a few
megabytes. Each block sends its distinct fingerprints, packed, to the buckets (as many as there are
blocks), and each bucket responds with one bit per fingerprint. This limits skew: even a window
shared by a third of the corpus adds only one entry per block to its bucket. Prefilter levels use
32-bit fingerprints, since a false positive is only carried to the next level. Exact levels use 96
bits, for a collision probability of 1e-17 in a bucket of a million windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from gaugeworks.llm.arrays import (
    binary_column,
    group_offsets,
    list_column,
    lengths_to_offsets,
    row_indices,
    row_indices_at,
    to_ragged,
    find_true_runs,
    sort_and_group,
)
from gaugeworks.llm.tasks import (
    ship_package,
    clean_text_column,
    unique_column_name,
    with_computed_columns,
)
from gaugeworks.llm.words import split_on_whitespace, window_hashes
from gaugeworks.session import checkpoint_reliably
from gaugeworks.sources.scratch import ScratchSpace

BLOCK_BYTES = 6 << 20

_PASSAGES_SCHEMA = (
    "doc_id long, version long, first_word long, n_words long, text string"
)
_LOOKUP_REQUEST_SCHEMA = (
    "bucket long, block long, keys binary, checks binary, first_docs binary"
)
_LOOKUP_RESPONSE_SCHEMA = "block long, bucket long, bits binary"


def remove_repeats(
    docs: DataFrame,
    min_words: int = 13,
    initial_length: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and repeats within a single document are ignored. Adds ``n_words``,
    ``n_removed``, ``removed`` (the removed ranges as zero-based start and end word offsets) and
    ``kept_text`` (the remaining words, joined by single spaces), replacing any existing columns
    with those names.

    Null or empty text has no words. Rows with the same ``doc_id`` are not deduplicated against each
    other, and rows with a null ``doc_id`` are excluded from matching. Each task needs about 25
    times ``block_bytes`` of memory. Increase ``block_bytes`` as the corpus grows, so that each
    block still has several fingerprints per bucket.
    """
    if min(min_words, initial_length) < 1:
        raise ValueError("a window has at least one word")
    levels, length = [], initial_length
    while length < min_words:
        levels.append(_Level(length, keep_words=min(2 * length, min_words)))
        length *= 2
    levels.append(_Level(min_words, min_words, exact=True, earlier_only=True))

    id_col, version_col, ranges_col = (
        unique_column_name(docs, name) for name in ("id", "version", "ranges")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        *_, (_, duplicates) = _run_levels(docs, levels, scratch, block_bytes)
        duplicates = duplicates.groupBy(
            col("doc_id").alias(id_col), col("version").alias(version_col)
        )
        ranges_agg = collect_set(struct("first_word", "n_words")).alias(ranges_col)
        duplicates = checkpoint_reliably(duplicates.agg(ranges_agg))

    join_condition = (col("doc_id") == col(id_col)) & (_version() == col(version_col))
    return with_computed_columns(
        docs.join(duplicates, join_condition, "left"),
        struct(clean_text_column(), col(ranges_col).alias("ranges")),
        _remove_passages,
        "n_words long, n_removed long, removed array<struct<start: long, end: long>>,"
        "kept_text string",
    ).drop(id_col, version_col, ranges_col)


def find_longest_repeats(
    docs: DataFrame, initial_length: int = 8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (doc_id, repeat_words) for each document that shares a window with another.

    The window length doubles until no duplicates remain. ``repeat_words`` is the largest
    ``initial_length * 2 ** n`` at which the document shares a window, so its longest shared passage
    is at least that long and less than twice that long. Useful for tuning ``min_words``. Nulls,
    empty text and duplicate ids are handled as in ``remove_repeats``.
    """
    lengths = (initial_length << doublings for doublings in count())
    levels = (_Level(length, keep_words=length, exact=True) for length in lengths)
    with ScratchSpace(docs.sparkSession) as scratch:
        for level, passages in _run_levels(docs, levels, scratch, block_bytes):
            length = lit(level.length).cast("long").alias("length")
            repeat_lengths = scratch.keep(passages.select("doc_id", length), "reached")
        return checkpoint_reliably(
            repeat_lengths.groupBy("doc_id").agg(F.max("length").alias("repeat_words"))
        )


@dataclass(frozen=True)
class _Level:
    """Settings for one filtering pass.

    Keeps passages of at least ``keep_words`` words in which every ``length``-word window repeats.
    """

    length: int
    keep_words: int
    exact: bool = False
    earlier_only: bool = False


def _version() -> Column:
    """Return a content hash that distinguishes rows with the same ``doc_id``."""
    return xxhash64("text")


def _run_levels(
    docs: DataFrame, levels: Iterable[_Level], scratch: ScratchSpace, block_bytes: int
) -> Iterator[tuple[_Level, DataFrame]]:
    """Yield each level with its remaining passages, stopping after the first empty result."""
    spark = docs.sparkSession
    ship_package(spark)
    passages = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        _version().alias("version"),
        lit(0).cast("long").alias("first_word"),
        clean_text_column(),
    )
    total_bytes = _total_text_bytes(passages)
    for level in levels:
        num_blocks = max(
            spark.sparkContext.defaultParallelism, -(-total_bytes // block_bytes)
        )
        passages = scratch.keep(_find_repeated_passages(passages, level, num_blocks))
        yield level, passages
        total_bytes = _total_text_bytes(passages)
        if not total_bytes:
            return


def _total_text_bytes(passages: DataFrame) -> int:
    return passages.agg(F.sum(octet_length("text"))).first()[0] or 0


def _find_repeated_passages(
    passages: DataFrame, level: _Level, num_blocks: int
) -> DataFrame:
    """Run one level. Spark shuffles the passages once and reuses that for both cogroup sides."""

    def group_by_block() -> GroupedData:
        return passages.withColumn(
            "block", pmod(xxhash64("doc_id"), num_blocks)
        ).groupBy("block")

    def build_requests(block: pa.Table) -> pa.Table:
        return _WindowBlock(block, level, num_blocks).questions()

    def build_responses(bucket: pa.Table) -> pa.Table:
        return _look_up_fingerprints(bucket, level)

    def filter_passages(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _WindowBlock(block, level, num_blocks).survivors(responses)

    requests = group_by_block().applyInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA)
    responses = requests.groupBy("bucket").applyInArrow(
        build_responses, _LOOKUP_RESPONSE_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(responses.groupBy("block"))
        .applyInArrow(filter_passages, _PASSAGES_SCHEMA)
    )


class _WindowBlock:
    """The distinct windows in a block of passages, sorted independently of input row order.

    Each key holds the window's bucket in its upper 32 bits and a fingerprint in its lower 32 bits.
    """

    def __init__(self, passages: pa.Table, level: _Level, num_buckets: int):
        self._passages, self._level = passages, level
        self._words = words = split_on_whitespace(passages["text"])
        starts = words.window_starts(level.length)
        fingerprints = [
            window_hashes(words.hashes(), level.length)[starts]
            % np.uint64(num_buckets << 32)
        ]
        if level.exact:
            fingerprints.append(
                window_hashes(words.hashes(seed=1), level.length)[starts]
            )
        order, groups = sort_and_group(*fingerprints)
        self._places, self._groups = starts[order], groups
        self._keys, *self._checks = (
            column[order[groups[:-1]]] for column in fingerprints
        )
        self._doc_ids = np.repeat(passages["doc_id"].to_numpy(), words.counts)[
            self._places
        ]
        self._first_docs = np.minimum.reduceat(self._doc_ids, groups[:-1])
        self._by_bucket = group_offsets(self._keys >> 32)

    def questions(self) -> pa.Table:
        bounds = self._by_bucket
        buckets = (self._keys[bounds[:-1]] >> 32).view(np.int64)

        def pack_by_bucket(values: np.ndarray) -> pa.Array:
            return binary_column(values, bounds).cast(pa.binary())

        null_column = pa.nulls(len(buckets), pa.binary())
        return pa.table(
            {
                "bucket": buckets,
                "block": pa.repeat(self._passages["block"][0], len(buckets)),
                "keys": pack_by_bucket(self._keys.astype(np.uint32)),
                "checks": (
                    pack_by_bucket(*self._checks) if self._level.exact else null_column
                ),
                "first_docs": (
                    pack_by_bucket(self._first_docs)
                    if self._level.earlier_only
                    else null_column
                ),
            }
        )

    def survivors(self, responses: pa.Table) -> pa.Table:
        words, length = self._words, self._level.length
        is_repeated = np.zeros(len(words.starts), bool)
        is_repeated[self._places] = self._repeated(responses)
        first, run_ends = find_true_runs(is_repeated, words.offsets)
        last = run_ends + length - 2
        long_enough = last - first + 1 >= self._level.keep_words
        first = first[long_enough]
        last = last[long_enough]
        rows = row_indices_at(words.offsets, first)
        base_offsets = (
            self._passages["first_word"].to_numpy()[rows] - words.offsets[rows]
        )
        return pa.table(
            {
                "doc_id": self._passages["doc_id"].take(rows),
                "version": self._passages["version"].take(rows),
                "first_word": base_offsets + first,
                "n_words": last - first + 1,
                "text": words.stretches(first, last).cast(pa.string()),
            }
        )

    def _repeated(self, responses: pa.Table) -> np.ndarray:
        """Flag windows that also occur in another document, in this block or any other.

        With ``earlier_only``, only documents with a lower id are considered.
        """
        in_other_block = np.empty(len(self._keys), bool)
        bitmaps = responses.sort_by("bucket")["bits"].to_pylist()
        for bitmap, start, end in zip(bitmaps, self._by_bucket, self._by_bucket[1:]):
            in_other_block[start:end] = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=end - start
            )
        group_ids = row_indices(self._groups)
        in_later_doc = self._doc_ids > self._first_docs[group_ids]
        if self._level.earlier_only:
            return in_other_block[group_ids] | in_later_doc
        return (
            in_other_block | np.logical_or.reduceat(in_later_doc, self._groups[:-1])
        )[group_ids]


def _look_up_fingerprints(requests: pa.Table, level: _Level) -> pa.Table:
    """Flag each fingerprint in a bucket that also occurs in another block.

    With ``earlier_only``, the other occurrence must be in a document with a lower id.
    """
    keys, bounds = to_ragged(requests["keys"])
    fingerprints = [keys.view(np.uint32)]
    if level.exact:
        fingerprints.append(to_ragged(requests["checks"])[0].view(np.uint64))
    order, groups = sort_and_group(*fingerprints)
    is_repeated = np.empty(len(order), bool)
    if level.earlier_only:
        doc_ids = to_ragged(requests["first_docs"])[0].view(np.int64)[order]
        is_repeated[order] = (
            doc_ids > np.minimum.reduceat(doc_ids, groups[:-1])[row_indices(groups)]
        )
    else:
        is_repeated[order] = (np.diff(groups) > 1)[row_indices(groups)]
    bitmaps = [
        np.packbits(flags).tobytes()
        for flags in np.split(is_repeated, bounds[1:-1] // 4)
    ]
    return requests.select(["block", "bucket"]).append_column(
        "bits", pa.array(bitmaps, pa.binary())
    )


def _remove_passages(rows: pa.StructArray) -> list:
    texts, ranges = rows.flatten()
    words = split_on_whitespace(texts)
    first_words, lengths = (field.to_numpy() for field in ranges.flatten().flatten())
    range_counts = ranges.value_lengths().fill_null(0).to_numpy()
    starts = np.repeat(words.offsets[:-1], range_counts) + first_words
    num_positions = len(words.starts) + 1
    deltas = np.bincount(starts, minlength=num_positions) - np.bincount(
        starts + lengths, minlength=num_positions
    )
    is_removed = np.cumsum(deltas)[:-1] > 0

    run_starts, run_ends = find_true_runs(is_removed, words.offsets)
    row_offsets = words.offsets[row_indices_at(words.offsets, run_starts)]
    removed = pa.StructArray.from_arrays(
        [run_starts - row_offsets, run_ends - row_offsets], ["start", "end"]
    )
    kept_offsets = lengths_to_offsets(~is_removed)[words.offsets]
    kept_words = list_column(
        words.spelled(np.flatnonzero(~is_removed)).cast(pa.binary()), kept_offsets
    )
    return [
        words.counts,
        words.counts - np.diff(kept_offsets),
        list_column(removed, np.searchsorted(run_starts, words.offsets)),
        pc.binary_join(kept_words, b" "),
    ]
