"""Exact top-k inner product search using distributed histogram selection.

Queries are processed in size-limited blocks. For each block, every task scores its candidates
against all queries and bins the scores. The merged histograms identify the bin containing each
query's kth score, and the next pass subdivides only that bin. Once the kth scores are known
exactly, a final pass keeps the candidates at or above them. Neither the full score matrix nor the
candidate vectors are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    when,
)

from gaugeworks.llm.arrays import group_offsets, row_indices, to_ragged, ranges
from gaugeworks.llm.tasks import ship_package, sum_slices
from gaugeworks.session import checkpoint_reliably
from gaugeworks.sources.scratch import ScratchSpace

# Below this squared norm, scores and their differences fit in 64 bits.
MAX_SQUARED_LENGTH = 2.0**61

_BLOCK_COMPONENTS = 1 << 22
_MAX_SCORES_PER_CHUNK = 1 << 20
_NO_SCORE = np.iinfo(np.int64).min
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embedding: Column, scale: float = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or null if null, non-finite or out of range."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < MAX_SQUARED_LENGTH, floor(scaled))

    return transform(embedding, quantise_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = 512,
    block_size: int = 2048,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``vector`` (an integer array); other columns are ignored. The
    score is the inner product, with ties broken by lower id. A query never matches its own id.
    Shorter vectors are zero-padded.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm is at
    least ``MAX_SQUARED_LENGTH``. Duplicate candidate rows can each be returned. Duplicate query ids
    are deduplicated, keeping the lexicographically smallest vector. The result is empty if either
    input is empty.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    spark = candidates.sparkSession
    ship_package(spark)
    with ScratchSpace(spark) as scratch:
        candidates = scratch.keep(_filter_valid_vectors(candidates))
        queries = scratch.keep(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        max_norm = candidates.agg(sqrt(F.max("squared_length"))).first()[0] or 0.0
        candidates = candidates.select("vec_id", "vector")

        hits = spark.createDataFrame([], _HITS_SCHEMA)
        for ids, vectors in _iter_query_blocks(queries, block_size):
            block = _QueryBlock.begin(ids, vectors, k, max_norm)
            while (block.low < block.high).any():
                block = block.narrowed(
                    _compute_score_histograms(candidates, block, bins)
                )
            hits = scratch.keep(_find_hits(candidates, block, k), "hits")

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        ranked = hits.select("query_id", rank, "vec_id", "score")
        return checkpoint_reliably(ranked.filter(col("rank") <= k))


@dataclass(frozen=True)
class _QueryBlock:
    """Search state for a block of queries.

    Each query's kth score is the ``wanted``-th highest score within [low, high].
    """

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wanted: np.ndarray

    @classmethod
    def begin(
        cls, ids: np.ndarray, vectors: np.ndarray, k: int, max_norm: float
    ) -> _QueryBlock:
        """Create the initial state, bounding scores by the product of the norms (Cauchy-Schwarz).

        Uses float64 when all bounds are below 2**53, where it represents integers exactly.
        """
        bound = np.ceil(np.linalg.norm(vectors, axis=1) * max_norm * (1 + 1e-9)).astype(
            np.int64
        )
        exact_dtype = np.float64 if bound.max() < 2**53 else np.int64
        return cls(
            ids, vectors.astype(exact_dtype), -bound, bound, np.full(len(ids), k)
        )

    def bin_widths(self, bins: int) -> np.ndarray:
        return (self.high - self.low) // bins + 1

    def scored(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate ids and a (candidates x queries) score matrix for each chunk."""
        chunk_size = max(1, _MAX_SCORES_PER_CHUNK // max(self.vectors.shape))
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            ids = chunk["vec_id"].to_numpy()
            vectors = _to_matrix(chunk["vector"], self.vectors.shape[1])
            scores = (vectors.astype(self.vectors.dtype) @ self.vectors.T).astype(
                np.int64
            )
            scores[ids[:, None] == self.ids] = _NO_SCORE
            yield ids, scores

    def narrowed(self, histograms: np.ndarray) -> _QueryBlock:
        """Narrow each range to the kth score's bin, or the lowest bin given too few candidates."""
        widths = self.bin_widths(histograms.shape[1])
        count_at_or_above = np.cumsum(histograms[:, ::-1], axis=1)[:, ::-1]
        target_bins = np.maximum(
            (count_at_or_above >= self.wanted[:, None]).sum(axis=1) - 1, 0
        )
        count_above = (count_at_or_above - histograms)[
            np.arange(len(target_bins)), target_bins
        ]
        low = self.low + target_bins * widths
        high = np.minimum(self.high, low + widths - 1)
        return replace(self, low=low, high=high, wanted=self.wanted - count_above)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.withColumn("squared_length", squared_norm).filter(
        col("vec_id").isNotNull() & (col("squared_length") < MAX_SQUARED_LENGTH)
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    values, offsets = to_ragged(vectors)
    columns = ranges(0, np.diff(offsets))
    in_bounds = columns < dim
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[row_indices(offsets)[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _iter_query_blocks(
    queries: DataFrame, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the queries in id order, in blocks of at most ``block_size`` rows and 32 MB."""
    num_queries, dim = queries.agg(count("*"), F.max(size("vector"))).first()
    block_size = max(1, min(block_size, _BLOCK_COMPONENTS // (dim or 1)))
    remaining = queries
    for _ in range(0, num_queries, block_size):
        block = remaining.orderBy("vec_id").limit(block_size).toArrow()
        ids = block["vec_id"].to_numpy()
        yield ids, _to_matrix(block["vector"], dim)
        remaining = queries.filter(col("vec_id") > int(ids.max()))


def _compute_score_histograms(
    candidates: DataFrame, block: _QueryBlock, bins: int
) -> np.ndarray:
    """Compute a histogram of candidate scores over each query's current score range."""
    broadcast_block = candidates.sparkSession.sparkContext.broadcast(block)

    def update_histograms(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        block = broadcast_block.value
        widths = block.bin_widths(bins)
        for _, scores in block.scored(batch):
            in_range = (scores >= block.low) & (scores <= block.high)
            query_idx = np.nonzero(in_range)[1]
            flat_idx = (
                query_idx * bins
                + (scores[in_range] - block.low[query_idx]) // widths[query_idx]
            )
            np.add.at(counts.reshape(-1), flat_idx, 1.0)

    histograms = sum_slices(candidates, update_histograms, (len(block.ids), bins))
    broadcast_block.destroy()
    return histograms.astype(np.int64)


def _find_hits(candidates: DataFrame, block: _QueryBlock, k: int) -> DataFrame:
    """Return the candidates at or above each query's kth score.

    Each task emits at most ``k`` rows per query, regardless of ties.
    """
    broadcast_block = candidates.sparkSession.sparkContext.broadcast(block)

    def select_partition_top_k(batches):
        block = broadcast_block.value
        hits = np.empty((3, 0), np.int64)
        for batch in batches:
            for ids, scores in block.scored(batch):
                row_idx, query_idx = np.nonzero(scores >= block.low)
                hits = np.hstack(
                    [
                        hits,
                        [
                            block.ids[query_idx],
                            ids[row_idx],
                            scores[row_idx, query_idx],
                        ],
                    ]
                )
                hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
                hits = hits[:, ranges(0, np.diff(group_offsets(hits[0]))) < k]
        yield pa.record_batch(list(hits), names=["query_id", "vec_id", "score"])

    return candidates.mapInArrow(select_partition_top_k, _HITS_SCHEMA)
