"""Vectorised tokenisation and word hashing, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeworks.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_column,
    mix64,
    lengths_to_offsets,
    to_ragged,
    ranges,
    find_true_runs,
)

_NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_NOT_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Matches a character from a script written without spaces, or a non-ASCII non-word character.
_NON_ASCII_BREAK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pM\pN\x00-\x7F]"
)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Words are byte ranges in ``data``, grouped into texts by ``offsets``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes.

        Different seeds give independent hashes.
        """
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        if max_bytes:
            sizes = np.minimum(sizes, max_bytes)
        salts = (sizes + (seed << 32)).view(np.uint64) * GOLDEN_RATIO_64
        hashes = mix64(
            (uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)])
            ^ salts
        )

        long_words = np.flatnonzero(sizes > 8)
        chunk_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        byte_offsets = 8 * ranges(1, chunk_counts)
        chunks = uint64_view[self.starts[word_indices] + byte_offsets]
        chunks &= _PREFIX_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        chunks = mix64(
            chunks
            ^ (hashes[word_indices] + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        )
        hashes[long_words] = np.add.reduceat(
            chunks, lengths_to_offsets(chunk_counts)[:-1]
        )
        return hashes

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window that fits within one text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def stretches(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the text spans from word indices ``first`` to ``last`` inclusive, as bytes."""
        sizes = self.ends[last] - self.starts[first]
        return binary_column(
            self.data[ranges(self.starts[first], sizes)], lengths_to_offsets(sizes)
        )

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as bytes."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_column(self.data, bounds).take(2 * indices)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalising them."""
    return _split(texts, _NOT_WHITESPACE)


def split_normalised(texts: pa.Array) -> Words:
    """Split into lowercase alphanumeric words, one per character in Chinese, Japanese and Thai."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_BREAK_PATTERN, r" \1 "
    )
    return _split(normalised, _NOT_PUNCTUATION)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window ``hashes[i:i + length]`` by repeatedly doubling the window size."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        window_size += step
        hashes = mix64(
            hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:] + np.uint64(window_size)
        )
    return hashes


def _split(texts: pa.Array, is_word_byte: bytes) -> Words:
    data, bounds = to_ragged(texts)
    starts, ends = find_true_runs(
        np.frombuffer(data.tobytes().translate(is_word_byte), bool), bounds
    )
    return Words(data, starts, ends, np.searchsorted(starts, bounds))
