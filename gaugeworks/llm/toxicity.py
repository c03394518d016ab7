"""Toxicity scoring with positive-unlabelled (PU) learning.

Reports identify toxic text but rarely clean text, and unlabelled text is a mixture of both. Given
the class prior, the negative-class risk can be estimated as the unlabelled risk minus the positive
class's contribution. The true risk is non-negative, so a negative estimate indicates overfitting
and triggers the non-negative PU correction (Kiryo et al., 2017).

Features are hashed words and word prefixes. Spark selects those overrepresented in the positive
examples relative to the full corpus, NumPy fits their weights on a bounded sample, and scoring
is a single scan using the broadcast weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, try_divide

from gaugeworks.llm.arrays import (
    HashIndex,
    group_offsets,
    list_column,
    row_indices,
    row_indices_at,
    to_ragged,
    unique_per_row,
    row_sums,
)
from gaugeworks.llm.descent import Adam, Weights, sigmoid
from gaugeworks.llm.tasks import (
    sample_by_hash,
    map_slices,
    prefilter_by_keys,
    clean_text_column,
    with_computed_columns,
)
from gaugeworks.llm.words import split_normalised
from gaugeworks.sources.scratch import ScratchSpace

_STEM_BYTES = (None, 5, 7)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits, model size and optimiser hyperparameters.

    Feature selection uses all documents and keeps every significant feature unless ``max_features``
    is set. Weights are fitted on at most ``max_positives`` and ``max_unlabelled`` untruncated
    documents; only their counts of the selected features are collected to the driver.
    ``sparsity`` is the L1 penalty.
    """

    max_positives: int = 5_000
    max_unlabelled: int = 20_000
    max_features: int | None = None
    steps: int = 300
    rate: float = 0.2
    sparsity: float = 1e-5


@dataclass(frozen=True)
class FeatureMatrix:
    """A sparse document-feature matrix in CSR layout, with each document's word count."""

    features: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: HashIndex) -> FeatureMatrix:
        hashes, offsets = _extract_features(texts)
        feature_indices = vocabulary.find(hashes)
        matched = np.flatnonzero(feature_indices >= 0)
        packed_pairs = row_indices_at(offsets, matched) << 32 | feature_indices[matched]
        pairs, counts = np.unique(packed_pairs, return_counts=True)
        row_offsets = np.searchsorted(pairs >> 32, np.arange(len(offsets)))
        return cls(
            pairs & 0xFFFFFFFF,
            counts,
            row_offsets,
            np.diff(offsets) // len(_STEM_BYTES),
        )

    @property
    def strengths(self) -> np.ndarray:
        return np.log2(1 + self.counts)

    @property
    def lengths(self) -> np.ndarray:
        """Log-scaled document lengths, used to offset chance matches in longer documents."""
        return np.log1p(self.words / 500)

    def logits(self, weights: Weights) -> np.ndarray:
        match_scores = row_sums(
            weights["features"][self.features] * self.strengths, self.offsets
        )
        return match_scores - weights["length"] * self.lengths + weights["bias"]

    def gradients(self, weights: Weights, logit_grads: np.ndarray) -> Weights:
        entry_grads = logit_grads[row_indices(self.offsets)] * self.strengths
        return {
            "features": np.bincount(
                self.features, entry_grads, len(weights["features"])
            ),
            "length": -logit_grads @ self.lengths,
            "bias": logit_grads.sum(),
        }


@dataclass(frozen=True)
class ToxicityClassifier:
    features: HashIndex
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(FeatureMatrix.of(texts, self.features).logits(self.weights))


def train(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityClassifier:
    """Train a classifier on ``docs`` (doc_id, text), using ``confirmed`` (doc_id) as positives.

    All documents, including confirmed ones, form the unlabelled set, and ``prior`` is the fraction
    that is toxic. Duplicate ids count once; null ids and confirmed ids with no matching document
    are ignored. If no document is confirmed, the classifier scores every text as ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    with ScratchSpace(docs.sparkSession) as scratch:
        id_counts = scratch.keep(
            docs.select("doc_id").dropna().groupBy("doc_id").count()
        )
        toxic_ids = scratch.keep(
            id_counts.join(confirmed, "doc_id", "left_semi").select("doc_id")
        )
        texts = _deduplicate_by_id(docs, scratch.keep(id_counts.filter("count > 1")))
        positive_rate = toxic_ids.count() / (id_counts.count() + 1)
        selected_features = _select_features(
            texts, toxic_ids, positive_rate, config.max_features, scratch
        )
        sample = _sample_training_texts(
            texts, id_counts.select("doc_id"), toxic_ids, config
        )
        vocabulary = HashIndex(selected_features)

        def count_features(texts: pa.Array) -> list:
            batch_matrix = FeatureMatrix.of(texts, vocabulary)
            columns = (
                list_column(values, batch_matrix.offsets)
                for values in (batch_matrix.features, batch_matrix.counts)
            )
            return [*columns, batch_matrix.words]

        schema = "features array<int>, counts array<int>, words long"
        table = (
            with_computed_columns(sample, col("text"), count_features, schema)
            .drop("text")
            .toArrow()
        )

    table = table.sort_by("doc_id")
    features, offsets = to_ragged(table["features"])
    matrix = FeatureMatrix(
        features, to_ragged(table["counts"])[0], offsets, table["words"].to_numpy()
    )
    label_masks = (table[label].to_numpy() for label in ("positive", "unlabelled"))
    return ToxicityClassifier(
        vocabulary, _fit(matrix, len(selected_features), *label_masks, prior, config)
    )


def score_toxicity(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Add a ``score`` column from 0 (clean) to 1 (toxic), based only on the full ``text``.

    Null or empty text gets the baseline score (no matching features). Identical texts get identical
    scores. An existing ``score`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(classifier)
    return with_computed_columns(
        docs,
        clean_text_column(),
        lambda texts: [broadcast_model.value.scores(texts)],
        "score double",
    )


def non_negative_risk(
    logits: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under sigmoid loss and the gradient for each logit.

    If the estimated clean-class risk is negative, descending the returned gradient increases it.
    The loss is bounded, so a few examples with very high logits can't drive the estimate below zero.
    """
    toxic_weights = prior * positive / positive.sum()
    unlabelled_weights = unlabelled / unlabelled.sum()
    clean_weights = unlabelled_weights - toxic_weights
    scores = sigmoid(logits)
    toxic_risk = toxic_weights @ (1 - scores)
    clean_risk = clean_weights @ scores
    sigmoid_grads = scores * (1 - scores)
    if clean_risk < 0:
        return toxic_risk, -clean_weights * sigmoid_grads
    return toxic_risk + clean_risk, (clean_weights - toxic_weights) * sigmoid_grads


def _fit(
    matrix: FeatureMatrix,
    num_features: int,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> Weights:
    """Fit by projected gradient descent, keeping feature weights and the length penalty >= 0."""
    bias = np.log([prior / (1 - prior)])
    weights = {"features": np.zeros(num_features), "length": np.zeros(1), "bias": bias}
    if not (positive.any() and unlabelled.any()):
        return weights
    optimiser = Adam(weights)
    for step in range(config.steps):
        _, logit_grads = non_negative_risk(
            matrix.logits(weights), positive, unlabelled, prior
        )
        gradients = matrix.gradients(weights, logit_grads)
        gradients["features"] = gradients["features"] + config.sparsity
        optimiser.step(gradients, config.rate * (1 - step / config.steps))
        for name in ("features", "length"):
            np.maximum(weights[name], 0, out=weights[name])
    return weights


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_normalised(texts)
    hash_arrays = [words.hashes(seed, size) for seed, size in enumerate(_STEM_BYTES)]
    return np.column_stack(hash_arrays).ravel(), words.offsets * len(hash_arrays)


def _deduplicate_by_id(docs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Keep the lexicographically greatest text per id, aggregating only ``duplicate_ids``."""
    texts = docs.select("doc_id", clean_text_column()).dropna(subset="doc_id")
    deduplicated = (
        texts.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    return texts.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)


def _sample_training_texts(
    texts: DataFrame, ids: DataFrame, toxic_ids: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample positive and unlabelled texts by id. The sample limits bound the broadcast size."""
    labels = (
        sample_by_hash(toxic_ids, config.max_positives)
        .withColumn("positive", lit(True))
        .union(
            sample_by_hash(ids, config.max_unlabelled).withColumn(
                "positive", lit(False)
            )
        )
        .groupBy("doc_id")
        .agg(
            F.max("positive").alias("positive"),
            (~F.min("positive")).alias("unlabelled"),
        )
    )
    return texts.join(broadcast(labels), "doc_id")


def _partial_document_frequencies(texts: DataFrame) -> DataFrame:
    """Return each feature's document frequency ``n`` within each slice of the input."""

    def count_documents(batch: pa.RecordBatch) -> list:
        features = np.sort(unique_per_row(*_extract_features(batch["text"]))[0])
        offsets = group_offsets(features)
        return [features[offsets[:-1]].view(np.int64), np.diff(offsets)]

    return map_slices(
        texts.select("text"), count_documents, "feature long, n long", 2 << 20
    )


def _select_features(
    texts: DataFrame,
    toxic_ids: DataFrame,
    positive_rate: float,
    limit: int | None,
    scratch: ScratchSpace,
) -> np.ndarray:
    """Select features that are significantly overrepresented in confirmed toxic documents.

    ``positive_rate`` is the fraction of all documents that are in ``toxic_ids``.
    """
    observed = col("seen")
    expected = (col("anywhere") + 1) * positive_rate
    log_likelihood_ratio = observed * log(try_divide(observed, expected)) - (
        observed - expected
    )
    is_significant = (observed > 2 * expected) & (log_likelihood_ratio > 4)

    positive_counts = _partial_document_frequencies(
        texts.join(toxic_ids, "doc_id", "left_semi")
    )
    candidates = positive_counts.groupBy("feature").agg(F.sum("n").alias("seen"))
    # Skip the corpus-wide count for features that would fail even if they occurred only in positives.
    candidates = (
        candidates.withColumn("anywhere", observed)
        .filter(is_significant)
        .drop("anywhere")
    )
    candidates = scratch.keep(candidates)
    corpus_counts = (
        prefilter_by_keys(_partial_document_frequencies(texts), candidates, "feature")
        .groupBy("feature")
        .agg(F.sum("n").alias("anywhere"))
    )
    selected = corpus_counts.join(candidates, "feature").filter(is_significant)
    if limit is not None:
        selected = selected.orderBy(log_likelihood_ratio.desc(), "feature").limit(limit)
    return np.sort(
        selected.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )
