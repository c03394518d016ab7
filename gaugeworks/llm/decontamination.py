"""Detect benchmark items in training documents, including edited or paraphrased copies.

Uses seed-and-extend matching, with rare word n-grams from the items as seeds. Each seed hit in a
document joins the surrounding passage to the item, and Smith-Waterman alignment scores the pair.
A seed is rare if the corpus word frequencies make it unlikely to occur by chance. The frequency of
the n-gram itself is ignored, so an item that leaked into millions of documents is still detected
in all of them, and a passage shared by many items is reported for each item.

Items are broadcast in size-limited shards. Each shard requires two corpus scans: one to count
words and one to join and align. Detection does not shuffle the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    xxhash64,
)

from gaugeworks.llm.arrays import (
    HashIndex,
    group_offsets,
    row_indices,
    row_indices_at,
    ranges,
    sort_and_group,
)
from gaugeworks.llm.tasks import (
    sum_slices,
    clean_text_column,
    unique_column_name,
    with_computed_columns,
)
from gaugeworks.llm.words import Words, split_normalised, window_hashes

MATCH, MISMATCH, GAP = 2, -1, -1
SHARD_BYTES = 16 << 20

_BLOCK_PAIRS = 1 << 18
_MATCHES = (
    "array<struct<item_id: long, score: double, points: long, start: long, end: long>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for selecting seeds and accepting alignments.

    An n-gram of ``seed_words`` words is a seed if the product of its word frequencies is at most
    ``max_chance``, or if it is expected at most once in the corpus, regardless of how many items
    contain it. Among the n-grams whose words all occur in the corpus, each item also keeps its
    ``least_seeds`` rarest, and the same number that are least frequent across the items.

    An alignment is accepted if it reaches ``min_score`` times the points of a verbatim copy, and at
    least the points of ``least_words`` matching words (shorter items must match in full). The
    threshold is capped at the points of ``enough_words`` words to detect excerpts of long items.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    least_seeds: int = 8
    min_score: float = 0.5
    least_words: int = 8
    enough_words: int = 13

    def points_needed(self, item_length: int) -> float:
        required_words = max(
            self.min_score * item_length, min(self.least_words, item_length)
        )
        return MATCH * min(required_words, self.enough_words)


class Alignment(NamedTuple):
    """The raw score of a local alignment and its word span in the passage."""

    points: int
    start: int
    end: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Search the full ``text`` of each document for the items in ``benchmark`` (item_id, text).

    Returns (doc_id, item_id, score, points, start, end) for the best alignment of each document and
    item, keeping the first on a tie. ``score`` is 1 for a verbatim copy. Case and punctuation are
    ignored, and ``start`` and ``end`` are zero-based word offsets in the normalised text.

    Null texts, empty texts and items shorter than a seed never match, and an empty input on either
    side returns no rows. Duplicate documents are each reported; duplicate items are deduplicated.
    IDs are passed through, including nulls. Other columns are ignored.
    """
    return _find_matches(
        docs, list(_broadcast_seed_indexes(docs, benchmark, config, shard_bytes))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds an item, preserving all columns."""
    indexes = list(_broadcast_seed_indexes(docs, benchmark, config, shard_bytes))
    match_col = unique_column_name(docs, "found")
    if len(indexes) == 1:
        annotated_df = _with_matches(docs, *indexes, match_col, any_item=True)
        return annotated_df.filter(size(match_col) == 0).drop(match_col)
    # Each task loads only one shard, so matches from multiple shards must be joined back to the rows.
    digest = sha2("text", 256)
    contaminated_df = _find_matches(
        docs.select(digest.alias("doc_id"), "text"), indexes, any_item=True
    )
    contaminated_df = contaminated_df.select(col("doc_id").alias(match_col)).distinct()
    return docs.join(contaminated_df, digest == col(match_col), "left_anti")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of two sequences, storing one row of the scoring matrix.

    Each cell encodes ``points * width + start``, so taking the maximum also propagates the start.
    With a linear gap penalty, gaps along a row reduce to a running maximum, so rows are vectorised.
    """
    width = len(passage) + 1
    zero_score_row = np.arange(width)
    gap_penalties = GAP * width * zero_score_row
    row = zero_score_row.copy()
    best = Alignment(0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * width, MISMATCH * width)
        row[1:] = np.maximum(diagonal, row[1:] + GAP * width)
        row = (
            np.maximum.accumulate(np.maximum(row, zero_score_row) - gap_penalties)
            + gap_penalties
        )
        end = int((row // width).argmax())
        points, start = divmod(int(row[end]), width)
        if points > best.points:
            best = Alignment(points, start, end)
    return best


class _SeedIndex:
    """Word hashes and an inverted index of seed positions for one shard of benchmark items."""

    def __init__(
        self,
        item_ids: list,
        items: Words,
        counts: np.ndarray,
        total: float,
        config: MatchConfig,
    ):
        self._item_ids, self._matching = item_ids, config
        self._words = items.hashes()
        self._offsets = items.offsets
        positions = items.window_starts(config.seed_words)
        ngrams = window_hashes(self._words, config.seed_words)[positions]
        frequencies = counts / total
        probability = np.prod(
            [frequencies[positions + i] for i in range(config.seed_words)], axis=0
        )
        _, ngram_ids, ngram_counts = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )

        item, in_vocab = row_indices_at(items.offsets, positions), probability > 0
        top_k_mask = ranges(0, np.diff(group_offsets(item))) < config.least_seeds
        is_seed = probability <= max(config.max_chance, 1 / total)
        is_seed[np.lexsort((probability, ~in_vocab, item))[top_k_mask]] = True
        is_seed[
            np.lexsort((probability, ngram_counts[ngram_ids], ~in_vocab, item))[
                top_k_mask
            ]
        ] = True
        ngrams, item, positions = (
            column[is_seed & in_vocab] for column in (ngrams, item, positions)
        )

        # Store one posting per (seed, item). The first and last positions cover any repeats.
        order, posting_offsets = sort_and_group(ngrams, item)
        first = order[posting_offsets[:-1]]
        last = order[posting_offsets[1:] - 1]
        self._use_items = item[first]
        self._words_before = positions[last] - items.offsets[self._use_items]
        self._words_after = items.offsets[self._use_items + 1] - positions[first]
        self._seed_offsets = group_offsets(ngrams[first])
        self._seeds = HashIndex(ngrams[first[self._seed_offsets[:-1]]])

    def matches(self, texts: pa.Array, any_item: bool = False) -> list[list[tuple]]:
        """Return, for each text, the items whose alignment with a passage meets the threshold.

        With ``any_item``, stop at the first match in each text.
        """
        words = split_normalised(texts)
        hashes = words.hashes()
        best: list[dict[int, Alignment]] = [{} for _ in range(len(texts))]
        for row, item, start, end in self._passages(words, hashes):
            if any_item and best[row]:
                continue
            item_words = self._words[self._offsets[item] : self._offsets[item + 1]]
            passage = hashes[start:end]
            min_points = self._matching.points_needed(len(item_words))
            passage_vocab = set(passage.tolist())
            if (
                MATCH * sum(word in passage_vocab for word in item_words.tolist())
                < min_points
            ):
                continue
            points, match_start, match_end = smith_waterman(item_words, passage)
            if (
                points >= min_points
                and points > best[row].get(item, Alignment(0, 0, 0)).points
            ):
                offset = start - int(words.offsets[row])
                best[row][item] = Alignment(
                    points, offset + match_start, offset + match_end
                )
        max_points = MATCH * np.diff(self._offsets)
        return [
            [
                (self._item_ids[item], hit.points / max_points[item], *hit)
                for item, hit in hits.items()
            ]
            for hits in best
        ]

    def _passages(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, item, start, end) for the candidate passages around seed hits.

        Beyond the seed, each matching word offsets the penalty of two insertions, which bounds the
        length of an alignment. Overlapping passages are merged.
        """
        max_expansion = 1 + MATCH // -GAP
        for positions, postings in self._joined(words, hashes):
            row, item = (
                row_indices_at(words.offsets, positions),
                self._use_items[postings],
            )
            start = np.maximum(
                positions - max_expansion * self._words_before[postings],
                words.offsets[row],
            )
            end = np.minimum(
                positions + max_expansion * self._words_after[postings],
                words.offsets[row + 1],
            )
            order = np.lexsort((start, item, row))
            row, item, start, end = (
                column[order] for column in (row, item, start, end)
            )
            group_shift = row_indices(group_offsets(row, item)) * (len(hashes) + 1)
            running_max_end = np.maximum.accumulate(end + group_shift)
            run_starts = np.flatnonzero(
                start + group_shift > np.append(-1, running_max_end)[:-1]
            )
            merged = (
                row[run_starts],
                item[run_starts],
                start[run_starts],
                np.maximum.reduceat(end, run_starts),
            )
            yield from zip(*(column.tolist() for column in merged))

    def _joined(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join seed positions in the texts to their postings, in blocks that never split an item.

        An item pairs with each position at most once, so a block exceeds ``_BLOCK_PAIRS`` by at
        most the word count of the texts, regardless of how many items share a seed.
        """
        positions = words.window_starts(self._matching.seed_words)
        seeds = self._seeds.find(
            window_hashes(hashes, self._matching.seed_words)[positions]
        )
        positions = positions[seeds >= 0]
        seeds = seeds[seeds >= 0]
        order, bounds = sort_and_group(seeds)
        positions = positions[order]
        seeds = seeds[order[bounds[:-1]]]

        posting_counts = self._seed_offsets[seeds + 1] - self._seed_offsets[seeds]
        postings = ranges(self._seed_offsets[seeds], posting_counts)
        first = np.repeat(bounds[:-1], posting_counts)
        hits = np.repeat(np.diff(bounds), posting_counts)
        order, item_offsets = sort_and_group(self._use_items[postings])
        cumulative_pairs = np.cumsum(hits[order])[item_offsets[1:] - 1]
        for start, end in pairwise(
            item_offsets[group_offsets(cumulative_pairs // _BLOCK_PAIRS)]
        ):
            block = order[start:end]
            yield positions[ranges(first[block], hits[block])], np.repeat(
                postings[block], hits[block]
            )


def _broadcast_seed_indexes(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, shard_bytes: int
) -> Iterator[Broadcast[_SeedIndex]]:
    items = benchmark.select(col("item_id").cast("long"), clean_text_column()).filter(
        "text != ''"
    )
    for shard in _iter_shards(items.distinct(), shard_bytes):
        words = split_normalised(shard["text"].combine_chunks())
        counts, total = _count_corpus_words(docs, words.hashes())
        index = _SeedIndex(shard["item_id"].to_pylist(), words, counts, total, config)
        yield docs.sparkSession.sparkContext.broadcast(index)


def _with_matches(
    docs: DataFrame, index: Broadcast[_SeedIndex], name: str, any_item: bool
) -> DataFrame:
    return with_computed_columns(
        docs,
        clean_text_column(),
        lambda texts: [index.value.matches(texts, any_item)],
        f"{name} {_MATCHES}",
    )


def _find_matches(
    docs: DataFrame, indexes: list[Broadcast[_SeedIndex]], any_item: bool = False
) -> DataFrame:
    texts = docs.select("doc_id", "text")
    empty_df = texts.limit(0).withColumn("found", array().cast(_MATCHES))
    shard_dfs = (_with_matches(texts, index, "found", any_item) for index in indexes)
    return reduce(DataFrame.union, shard_dfs, empty_df).select(
        "doc_id", inline("found")
    )


def _iter_shards(items: DataFrame, limit: int, depth: int = 0) -> Iterator[pa.Table]:
    """Yield shards of at most ``limit`` bytes (or a single item), checking size before collecting."""
    row_count, size_bytes = items.agg(
        count("*"), F.sum(octet_length("text") + 16)
    ).first()
    if row_count > 1 and size_bytes > limit:
        num_shards = min(row_count, 2 + int(1.1 * size_bytes / limit))
        shard_key = pmod(xxhash64(lit(depth), "item_id", "text"), num_shards)
        for shard_id in range(num_shards):
            yield from _iter_shards(
                items.filter(shard_key == shard_id), limit, depth + 1
            )
    elif row_count:
        yield items.toArrow()


def _count_corpus_words(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the corpus count of each given word and the total word count (at least 1)."""
    vocab, inverse = np.unique(words, return_inverse=True)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(HashIndex(vocab))

    def add_word_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(
            counts,
            broadcast_vocab.value.find(split_normalised(batch["text"]).hashes()),
            1.0,
        )

    # Out-of-vocabulary words are counted in an extra final bucket.
    counts = sum_slices(
        docs.select(clean_text_column()), add_word_counts, (len(vocab) + 1,)
    )
    broadcast_vocab.destroy()
    return counts[inverse], max(counts.sum(), 1)
