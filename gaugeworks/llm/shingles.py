"""Word shingle sets, MinHash signatures and exact set intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeworks.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    row_indices,
    ranges,
    unique_per_row,
    sort_and_group,
)
from gaugeworks.llm.words import split_on_whitespace, window_hashes

_MAX_CELLS_PER_CHUNK = 1 << 21


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's word shingles as a ragged array.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields a single shingle, and a text with no words yields the empty set.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    hashes, word_counts = words.hashes(), words.counts
    window_counts = np.maximum(word_counts - shingle_size + 1, 0)
    is_short = (word_counts > 0) & (word_counts < shingle_size)
    offsets = lengths_to_offsets(window_counts + is_short)
    shingles = np.empty(offsets[-1], np.uint64)
    full_shingles = window_hashes(hashes, shingle_size)[
        words.window_starts(shingle_size)
    ]
    shingles[ranges(offsets[:-1], window_counts)] = full_shingles
    for size in np.unique(word_counts[is_short]).tolist():
        rows = np.flatnonzero(word_counts == size)
        short_text_hashes = hashes[ranges(words.offsets[rows], word_counts[rows])]
        shingles[offsets[rows]] = window_hashes(short_text_hashes, size)[::size]
    return unique_per_row(shingles, offsets)


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute one MinHash signature per set, as a row of ``num_hashes`` 32-bit values.

    Two signatures match at a given position with probability equal to the sets' Jaccard similarity.
    """
    values = (shingles ^ (shingles >> 32)).astype(np.uint32)
    hash_params = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        .view(np.uint32)
        .reshape(-1, 2)
    )
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, num_hashes), np.uint32)
    permuted = np.empty_like(values)
    for hash_idx, (mask, multiplier) in enumerate(hash_params):
        np.bitwise_xor(values, mask, out=permuted)
        permuted *= multiplier | 1
        signatures[non_empty_rows, hash_idx] = np.minimum.reduceat(
            permuted, offsets[non_empty_rows]
        )
    return signatures


def intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the ``left`` and ``right`` sets.

    Computed as a product of binary incidence matrices over the shingles that occur in more than
    one set, so entries that pair a set with itself exclude the shingles unique to it.
    """
    order, groups = sort_and_group(shingles)
    doc_freqs = np.diff(groups)
    is_shared = doc_freqs > 1
    rows = row_indices(offsets)[order[np.repeat(is_shared, doc_freqs)]]
    bounds = lengths_to_offsets(doc_freqs[is_shared])
    columns = row_indices(bounds)
    num_sets = len(offsets) - 1

    sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // num_sets)
    for start in range(0, len(bounds) - 1, chunk_size):
        end = min(start + chunk_size, len(bounds) - 1)
        entries = slice(bounds[start], bounds[end])
        incidence = np.zeros((num_sets, end - start), np.float32)
        incidence[rows[entries], columns[entries] - start] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
