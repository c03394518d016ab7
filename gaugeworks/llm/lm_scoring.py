"""Score texts with a hidden Markov language model trained on the corpus itself.

Text is split on whitespace, with A-Z lowercased and an end token appended. Tokens are identified by
64-bit hashes. The most frequent tokens each get their own HMM symbol. All others share a fallback
symbol, within which a token's probability is proportional to its smoothed count. This keeps the
matrices at a fixed size while covering the full vocabulary plus one unknown token.

The full vocabulary stays in a DataFrame and only the most frequent tokens are broadcast. This
removes nearly all rows, and all hot keys, from the join that looks up the remaining tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from gaugeworks.llm.arrays import (
    HashIndex,
    binary_column,
    group_offsets,
    list_column,
    to_ragged,
    ranges,
    row_sums,
)
from gaugeworks.llm.hmm import HiddenMarkovModel
from gaugeworks.llm.tasks import (
    sample_by_hash,
    map_slices,
    sum_slices,
    clean_text_column,
    with_computed_columns,
)
from gaugeworks.llm.words import split_on_whitespace
from gaugeworks.session import checkpoint_reliably
from gaugeworks.sources.scratch import ScratchSpace

_END_TOKEN = np.uint64(0)
_SMOOTHING = 0.5
_SYMBOL_DTYPE = np.dtype("<u2")
_COUNT_SLICE_BYTES = 4 << 20
_TRAIN_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training settings.

    ``iterations`` is the number of Baum-Welch passes over all training tokens, with texts split
    into sequences of up to ``sequence_tokens`` tokens. The model is warm-started with
    ``warm_up_iterations`` passes over at most ``warm_up_sequences`` sequences. Counts are broadcast
    for at most ``broadcast_words`` tokens, of which the top ``symbols`` (up to 65,535) get their
    own HMM symbol.
    """

    states: int = 12
    symbols: int = 32_767
    iterations: int = 3
    sequence_tokens: int = 512
    warm_up_iterations: int = 20
    warm_up_sequences: int = 256
    broadcast_words: int = 1 << 18
    seed: int = 0


def score_texts(
    docs: DataFrame, learn_from: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, then score the full ``text`` of every row.

    Returns one row per input row with ``doc_id``, ``held_out`` (excluded from training),
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (log10
    probability of the text), ``base_score`` (the same under a unigram model with add-0.5
    smoothing) and per-token ``perplexity``.

    A null or empty text is a single end token. Rows are not deduplicated for training or scoring,
    and ``doc_id`` is passed through even if null. If the training set is empty, every token is
    unknown and the scores are 0. Other columns are ignored.
    """
    if not 0 <= config.symbols <= np.iinfo(_SYMBOL_DTYPE).max:
        raise ValueError("a model has at most 65,535 symbols")
    held_out = ~coalesce(learn_from, lit(False))
    texts = docs.select("doc_id", held_out.alias("held_out"), clean_text_column())
    with ScratchSpace(docs.sparkSession) as scratch:
        token_counts = scratch.keep(_count_tokens(texts.filter("NOT held_out")))
        vocabulary = _Vocabulary.of(token_counts, config)
        # Materialise the generated row ids so they stay stable across later reads.
        encoded = scratch.keep(
            _encode_texts(texts, vocabulary).withColumn(
                "row_no", monotonically_increasing_id()
            )
        )
        model = _baum_welch(encoded.filter("NOT held_out"), vocabulary.weights, config)
        scored = _with_model_term(encoded, model, vocabulary.weights).drop(
            "symbols", "rare"
        )
        scored = scored.join(_rare_token_sums(encoded, token_counts), "row_no", "left")

        log_counts = col("log_counts") + coalesce("rare_gain", lit(0.0))
        score = col("model_term") + log_counts
        return checkpoint_reliably(
            scored.select(
                "doc_id",
                "held_out",
                "n_tokens",
                (col("n_common") + coalesce("n_rare_known", lit(0))).alias("n_known"),
                lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                (log_counts - col("n_tokens") * log10(vocabulary.mass)).alias(
                    "base_score"
                ),
                score.alias("score"),
                F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
            )
        )


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent tokens in descending count order, plus totals over all tokens.

    ``weights`` holds each symbol's smoothed count; the last entry is for the fallback symbol.
    """

    index: HashIndex
    counts: np.ndarray
    weights: np.ndarray
    tokens: int
    mass: float

    @classmethod
    def of(cls, token_counts: DataFrame, config: TrainingConfig) -> _Vocabulary:
        frequency_bin = floor(8 * log2("count"))
        histogram = (
            token_counts.groupBy(frequency_bin.alias("band"))
            .agg(count("*"), F.sum("count"))
            .collect()
        )
        vocab_size = total_tokens = 0
        should_broadcast = lit(False)
        for bin_index, bin_words, bin_tokens in sorted(histogram, reverse=True):
            vocab_size = vocab_size + bin_words
            total_tokens = total_tokens + bin_tokens
            if vocab_size <= config.broadcast_words:
                should_broadcast = frequency_bin >= bin_index
        common_tokens = token_counts.filter(should_broadcast).toArrow()
        common_tokens = common_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        common_counts = common_tokens["count"].to_numpy()
        total_weight = total_tokens + _SMOOTHING * (vocab_size + 1)
        weights = common_counts[: config.symbols] + _SMOOTHING
        index = HashIndex(common_tokens["token"].to_numpy().view(np.uint64))
        return cls(
            index,
            common_counts,
            np.append(weights, total_weight - weights.sum()),
            total_tokens,
            total_weight,
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.sort(_tokenize(batch["text"])[0])
        offsets = group_offsets(tokens)
        return tokens[offsets[:-1]].view(np.int64), np.diff(offsets)

    partial_counts = map_slices(
        texts.select("text"), count_batch, "token long, n long", _COUNT_SLICE_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("count"))


def _encode_texts(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode texts as symbols and sum their log counts, treating ``rare`` tokens as unseen."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.Array) -> list:
        vocabulary = broadcast_vocabulary.value
        tokens, offsets = _tokenize(batch)
        ranks = vocabulary.index.find(tokens)
        fallback_id = len(vocabulary.weights) - 1
        symbols = np.where(
            ranks < 0, fallback_id, np.minimum(ranks, fallback_id)
        ).astype(_SYMBOL_DTYPE)
        rare_indices = np.flatnonzero(ranks < 0)
        return [
            binary_column(symbols, offsets),
            list_column(
                tokens[rare_indices].view(np.int64),
                np.searchsorted(rare_indices, offsets),
            ),
            np.diff(offsets),
            row_sums(ranks >= 0, offsets, np.int64),
            row_sums(
                np.log10(np.append(vocabulary.counts, 0)[ranks] + _SMOOTHING), offsets
            ),
        ]

    schema = "symbols binary, rare array<long>, n_tokens long, n_common long, log_counts double"
    return with_computed_columns(texts, col("text"), encode_batch, schema).drop("text")


def _rare_token_sums(encoded: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Count each row's rare tokens seen in training and sum their log count corrections."""
    known_tokens = encoded.select("row_no", explode("rare").alias("token")).join(
        token_counts, "token"
    )
    correction = F.log10(col("count") / _SMOOTHING + 1)
    return known_tokens.groupBy("row_no").agg(
        count("*").alias("n_rare_known"), F.sum(correction).alias("rare_gain")
    )


def _split_sequences(
    column: pa.Array, max_length: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = to_ragged(column)
    symbols = data.view(_SYMBOL_DTYPE).astype(np.int64)
    offsets = byte_offsets // _SYMBOL_DTYPE.itemsize
    if max_length:
        n_chunks = -(-np.diff(offsets) // max_length)
        starts = np.repeat(offsets[:-1], n_chunks) + max_length * ranges(0, n_chunks)
        offsets = np.append(starts, offsets[-1])
    return symbols, offsets


def _baum_welch(
    encoded: DataFrame, weights: np.ndarray, config: TrainingConfig
) -> HiddenMarkovModel:
    model = _warm_start_model(encoded, weights, config)
    for _ in range(config.iterations):
        counts = _expected_counts(encoded, model, config.sequence_tokens)
        model = HiddenMarkovModel.from_counts(counts, weights)
    return model


def _expected_counts(
    encoded: DataFrame, model: HiddenMarkovModel, max_length: int
) -> np.ndarray:
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        broadcast_model.value.add_expected_counts(
            counts, *_split_sequences(batch["symbols"], max_length)
        )

    counts = sum_slices(
        encoded.select("symbols"),
        accumulate_counts,
        model.counts_shape,
        _TRAIN_SLICE_BYTES,
    )
    broadcast_model.destroy()
    return counts


def _warm_start_model(
    encoded: DataFrame, weights: np.ndarray, config: TrainingConfig
) -> HiddenMarkovModel:
    """Pretrain the model on a small sample on the driver.

    Randomly initialised states need many iterations to separate, but little data. Sequences are
    sampled from anywhere in a text to avoid bias towards the start of documents.
    """
    sequence_bytes = config.sequence_tokens * _SYMBOL_DTYPE.itemsize
    sequence_index = pmod(
        xxhash64("symbols"), ceil(octet_length("symbols") / sequence_bytes)
    )
    sequence = substring(
        "symbols", (sequence_index * sequence_bytes + 1).cast("int"), sequence_bytes
    )
    sample = sample_by_hash(
        encoded.select(sequence.alias("symbols")), config.warm_up_sequences
    )
    sequences = _split_sequences(sample.toArrow()["symbols"])
    model = HiddenMarkovModel.random(config.states, weights, config.seed)
    for _ in range(config.warm_up_iterations):
        counts = np.zeros(model.counts_shape)
        model.add_expected_counts(counts, *sequences)
        model = HiddenMarkovModel.from_counts(counts, weights)
    return model


def _with_model_term(
    encoded: DataFrame, model: HiddenMarkovModel, weights: np.ndarray
) -> DataFrame:
    """Add ``model_term``: log-likelihood minus symbol log weights. Adding log counts gives the score."""
    broadcast_params = encoded.sparkSession.sparkContext.broadcast(
        (model, np.log10(weights))
    )

    def compute_term(batch: pa.Array) -> list[np.ndarray]:
        model, log_weights = broadcast_params.value
        symbols, offsets = _split_sequences(batch)
        return [
            model.log10_likelihoods(symbols, offsets)
            - row_sums(log_weights[symbols], offsets)
        ]

    return with_computed_columns(
        encoded, col("symbols"), compute_term, "model_term double", 2 << 20
    )
