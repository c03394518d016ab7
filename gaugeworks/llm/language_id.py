"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training takes one scan, with each task accumulating counts in a fixed-size matrix. Prediction takes
one scan against the broadcast matrix of log-probabilities. No text is shuffled.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from gaugeworks.llm.arrays import lengths_to_offsets, row_sums
from gaugeworks.llm.tasks import sum_slices, clean_text_column, with_computed_columns

UNDETERMINED = "und"
# Caps the broadcast matrix at 128 MB with the default number of buckets.
MAX_LANGUAGES = 256

_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes the n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a sparse text-by-bucket matrix as a ragged array, one entry per n-gram occurrence.

        N-grams that would run past the end of a text go to an extra padding bucket at the end.
        """
        characters, offsets = _normalise_letters(texts)
        bucket_ids = np.full((len(characters), self.longest), self.buckets)
        hashes = np.zeros(len(characters), np.uint32)
        for shift in range(self.longest):
            next_chars = characters[shift:]
            hashes = (hashes[: len(next_chars)] + next_chars) * _MULTIPLIER
            bucket_ids[: len(hashes), shift] = hashes >> (32 - self.bits)
        for shift in range(1, self.longest):
            bucket_ids[np.maximum(offsets[1:] - shift, offsets[:-1]), shift:] = (
                self.buckets
            )
        return bucket_ids.ravel(), offsets * self.longest


@dataclass(frozen=True)
class LanguageClassifier:
    """Naive Bayes model. ``log_probabilities`` has a row per language and a column per bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    grams: CharNgramHasher

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        buckets, offsets = self.grams.of(texts)
        log_joint = self.log_priors + np.column_stack(
            [
                row_sums(row.take(buckets), offsets, np.float64)
                for row in self.log_probabilities
            ]
        )
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return np.where(has_letters, predictions, UNDETERMINED), np.where(
            has_letters, posterior, 0.0
        )


def train(
    docs: DataFrame, hasher: CharNgramHasher = CharNgramHasher(), smoothing: float = 0.1
) -> LanguageClassifier:
    """Train on the full ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated. If no rows are labelled, the classifier has no languages. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), clean_text_column()
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for language in batch["lang"].unique():
            buckets, _ = hasher.of(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            np.add.at(counts[languages.index(language.as_py())], buckets, 1.0)

    counts = sum_slices(
        labelled,
        accumulate_counts,
        (len(languages), hasher.buckets + 1),
        2 * _SLICE_BYTES,
    )
    # Buckets unseen in training keep a weight of 0 so they don't affect predictions.
    seen_buckets = np.flatnonzero(counts[:, :-1].any(axis=0))
    smoothed = counts[:, seen_buckets] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen_buckets] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    priors = np.array([doc_counts[language] for language in languages]) / sum(
        doc_counts.values()
    )
    return LanguageClassifier(languages, np.log(priors), log_probabilities, hasher)


def identify_language(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the classifier
    has no languages. Ties go to the language that sorts first. Duplicate rows get identical
    results, and existing ``lang_pred`` and ``score`` columns are replaced.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)
    return with_computed_columns(
        docs,
        clean_text_column(),
        lambda texts: broadcast_classifier.value.classify(texts),
        "lang_pred string, score double",
        _SLICE_BYTES,
    )


def filter_by_language_score(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, preserving the schema.

    If the classifier has no languages, only rows whose text has no letters are dropped.
    """
    if not classifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select(struct("*").alias("row"), "text"), classifier
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


def _normalise_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase, space-padded code points, collapsing each non-letter run to one space."""
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    char_map = np.empty(sys.maxunicode + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if is_word_char else _SPACE
        )
    characters = char_map.take(code_points)
    is_letter = characters != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return characters[keep_mask], lengths_to_offsets(
        row_sums(keep_mask, offsets, np.int64)
    )
