"""Byte-level BPE encoding and lossless decoding of Arrow batches, using ``tokenizers``.

The library operates on characters, so the vocabulary maps each byte to one printable character.
Decoding inverts that mapping and concatenates the bytes before decoding them as UTF-8, which
restores characters split across tokens. Encoding and decoding each take one scan and no shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from gaugeworks.llm.arrays import (
    binary_column,
    list_column,
    lengths_to_offsets,
    row_indices,
    to_ragged,
    ranges,
)
from gaugeworks.llm.tasks import clean_text_column, with_computed_columns

# Matches contractions, words, numbers, symbols and whitespace. Merges never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Limits the broadcast size; the largest public vocabularies are about 4 MB.
MAX_VOCABULARY_BYTES = 64 << 20

OUTPUTS = {
    "ids": "array<int>",
    "starts": "array<int>",
    "ends": "array<int>",
    "packed_ids": "binary",
    "decoded_bytes": "binary",
}

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
# Covers the leading bytes of all UTF-8 whitespace characters.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_ENCODE_SLICE_BYTES = 2 << 20
_WORD_CACHE_BYTES = 4 << 20
_WORDS_PER_CALL = 1024


def byte_characters() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next unused one from U+0100."""
    fallback_code_points = count(256)
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class BytePairCodec:
    """A JSON-serialized byte-level tokenizer. Lookup tables are built once per Python worker."""

    definition: str

    @classmethod
    def from_rank_file(cls, name: str, folder: str | None = None) -> BytePairCodec:
        """Load a ``.tiktoken`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"]) / name
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        lines = map(bytes.split, path.read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> BytePairCodec:
        """Build a codec using each token's rank as both its id and its merge priority."""
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        byte_to_char = byte_characters()

        def to_printable(token: bytes) -> str:
            return token.decode("latin-1").translate(byte_to_char)

        splits = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            tuple(map(to_printable, parts)) for parts in splits if len(parts) == 2
        ]
        vocabulary = {to_printable(token): rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing U+FFFD entry for unknown ids."""
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        vocabulary = self.tokenizer.get_vocab()
        tokens = [_REPLACEMENT] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            tokens[token_id] = token.translate(char_to_byte).encode("latin-1")
        return pa.array(tokens, pa.large_binary())

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return pc.binary_length(self._token_bytes).to_numpy()

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of token ids, caching the results for common words."""
        data, text_offsets = to_ragged(texts)
        is_boundary = _word_boundary_mask(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = self._memory.ids_of(
            binary_column(data, word_offsets), self._encode_each
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def character_spans(
        self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end in its text, expanded to whole characters."""
        data, text_offsets = to_ragged(texts)
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
        byte_offsets = lengths_to_offsets(self._token_sizes[ids])
        base = char_offsets[text_offsets[row_indices(offsets)]]
        return (
            char_offsets[byte_offsets[:-1] + 1] - 1 - base,
            char_offsets[byte_offsets[1:]] - base,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._token_bytes) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, byte_offsets = to_ragged(tokens)
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return binary_column(data, byte_offsets[lengths_to_offsets(lengths)])

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as a ragged array of token ids.

        The tokenizer is faster on long strings, so words are concatenated wherever no
        ``SPLIT_PATTERN`` match can span the boundary.
        """
        data, offsets = to_ragged(words)
        is_split = ~_word_boundary_mask(data, offsets)[offsets]
        is_split[::_WORDS_PER_CALL] = True
        chunks = (
            binary_column(data, offsets[is_split]).cast(pa.large_string()).to_pylist()
        )
        id_lists = (
            self.tokenizer.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return ids, np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets)


class _WordCache:
    """Token id cache for the first few megabytes of distinct words, which cover the common ones."""

    def __init__(self):
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.int32)
        self._offsets = lengths_to_offsets([])

    def ids_of(
        self, words: pa.Array, encode_words: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token ids as a ragged array, encoding only distinct cache misses."""
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids, new_offsets = encode_words(dict_array.dictionary[num_cached:])
        ids = np.append(self._ids, new_ids)
        offsets = np.append(self._offsets[:-1], len(self._ids) + new_offsets)
        if len(to_ragged(dict_array.dictionary)[0]) <= _WORD_CACHE_BYTES:
            self._words, self._ids, self._offsets = dict_array.dictionary, ids, offsets
        word_indices = dict_array.indices.to_numpy()[num_cached:]
        token_counts = np.diff(offsets)[word_indices]
        return ids[ranges(offsets[word_indices], token_counts)], lengths_to_offsets(
            token_counts
        )


def encode(
    docs: DataFrame,
    codec: BytePairCodec,
    outputs: Sequence[str] = ("ids", "starts", "ends"),
) -> DataFrame:
    """Tokenize the full ``text`` without special tokens and add the requested ``outputs``:

    * ``ids`` or ``packed_ids``: token ids, as an array or little-endian unsigned 32-bit integers;
    * ``starts`` and ``ends``: each token's span in code points, with an exclusive end;
    * ``decoded_bytes``: the result of ``decode``, for round-trip validation in the same pass.

    Null or empty text yields no tokens. Ties between merges go to the leftmost. Duplicate rows
    produce identical results, and existing columns that share an output's name are overwritten.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        BytePairCodec(codec.definition)
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = broadcast_codec.value.encode(texts)
        columns = {"ids": list_column(ids, offsets)}
        if "packed_ids" in outputs:
            columns["packed_ids"] = binary_column(ids.astype("<u4"), offsets)
        if "starts" in outputs or "ends" in outputs:
            spans = broadcast_codec.value.character_spans(texts, ids, offsets)
            columns["starts"], columns["ends"] = (
                list_column(bounds, offsets) for bounds in spans
            )
        if "decoded_bytes" in outputs:
            columns["decoded_bytes"] = broadcast_codec.value.decode(columns["ids"])
        return [columns[name] for name in outputs]

    schema = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    return with_computed_columns(
        docs, clean_text_column(), encode_batch, schema, _ENCODE_SLICE_BYTES
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` into ``decoded_bytes`` and the corresponding UTF-8 string, ``decoded_text``.

    If the ids start or end mid-character, the bytes are still exact but the text contains U+FFFD.
    Null or unknown ids decode to U+FFFD in both columns; a null list is treated as empty. Existing
    columns with these names are overwritten.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(
        BytePairCodec(codec.definition)
    )
    df = with_computed_columns(
        df,
        col("ids"),
        lambda ids: [broadcast_codec.value.decode(ids)],
        "decoded_bytes binary",
    )
    return df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes in rank order until two parts remain or no merge applies.

    Merges within a token are independent of its context, so the token is always formed from the
    same two parts.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = (left + right for left, right in pairwise(parts))
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _word_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark positions before a space followed by non-whitespace; no pattern match crosses them."""
    is_non_whitespace = np.append(~_MAY_START_WHITESPACE[data], [False, False])
    is_non_whitespace[offsets] = False
    return np.append(data == 0x20, False) & is_non_whitespace[1:]
