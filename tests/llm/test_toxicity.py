"""Tests for positive-unlabelled (PU) toxicity learning, using synthetic words as toxic terms."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gaugeworks.llm.toxicity import (
    FeatureMatrix,
    TrainingConfig,
    non_negative_risk,
    score_toxicity,
    train,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
)

PLAIN = generate_words(1, 400)
ABUSE = generate_words(2, 6)


def corpus(seed, count):
    """Generate synthetic texts in which every fifth text is toxic."""
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(PLAIN, k=40) + rng.choices(ABUSE, k=0 if i % 5 else 2))
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *enumerate(corpus(3, 900) + EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "a repeated id"),
    ]
    df = with_conflicting_columns(table(spark, rows), "positive", "words")
    positives_df = table(
        spark,
        [(doc_id,) for doc_id in [*range(0, 900, 15), 0, None, -1]],
        "doc_id long",
    )
    return train(
        df,
        with_conflicting_columns(positives_df, "text"),
        0.2,
        TrainingConfig(max_unlabelled=700),
    )


def test_detects_unseen_toxic_texts_with_one_third_of_positives_labelled(
    spark, classifier
):
    rows = score_toxicity(documents(spark, corpus(4, 300)), classifier).collect()
    flagged_ids = {row.doc_id for row in rows if row.score >= 0.3}
    toxic_ids = set(range(0, 300, 5))
    assert flagged_ids <= toxic_ids and len(flagged_ids) >= 0.95 * len(toxic_ids)


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark, classifier):
    long_text = " ".join(PLAIN * 500)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *2 * [f"{long_text} {' '.join(ABUSE * 20).upper()}!"],
    ]
    scores_df = score_toxicity(
        with_conflicting_columns(documents(spark, texts), "score"), classifier
    )
    *clean_scores, toxic_score, duplicate_score = [
        row.score for row in scores_df.collect()
    ]
    assert (
        all(0 <= score < 0.1 for score in clean_scores)
        and toxic_score == duplicate_score > 0.9
    )
    assert scores_df.columns == ["doc_id", "text", "computed", "odd.name", "score"]


def test_feature_selection_uses_all_documents_regardless_of_sampling(spark):
    texts = corpus(3, 900)
    rare_word_text = "onlyonce " + texts[0]
    df = table(
        spark,
        [*enumerate(texts), *30 * [(900, rare_word_text), (None, rare_word_text)]],
    )
    positives_df = df.filter("doc_id % 15 = 0")
    features = train(
        df, positives_df, 0.2, TrainingConfig(max_positives=2, max_unlabelled=10)
    ).features
    has_features = (
        np.diff(FeatureMatrix.of(pa.array([*ABUSE, "onlyonce"]), features).offsets) > 0
    )
    assert has_features.tolist() == [*len(ABUSE) * [True], False]


def test_learns_weight_for_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(6)
    toxic_words = generate_words(7, 600)
    toxic_texts = [
        " ".join([*rng.choices(PLAIN, k=5), word]) for word in toxic_words * 8
    ]
    clean_texts = [
        " ".join(rng.choices(PLAIN, k=6)) for _ in range(4 * len(toxic_texts))
    ]
    df = documents(spark, toxic_texts + clean_texts)
    model = train(df, df.filter(f"doc_id < {len(toxic_texts)}"), 0.2)
    assert (model.scores(pa.array(toxic_words)) >= 0.3).all()
    assert (model.scores(pa.array(clean_texts)) < 0.3).all()


def test_scores_equal_prior_without_positive_examples(spark):
    df = documents(spark, ["a", None])
    for train_df in (df, df.limit(0)):
        untrained_model = train(train_df, df.limit(0), 0.25)
        assert [
            row.score for row in score_toxicity(df, untrained_model).collect()
        ] == pytest.approx([0.25, 0.25])
    assert score_toxicity(df.limit(0), untrained_model).isEmpty()


def test_risk_gradient_matches_finite_differences_and_reverses_on_overfitting():
    positive = np.arange(10) < 2
    unlabelled = np.ones(10, bool)
    logits = np.linspace(1, -1, 10)
    risk, gradient = non_negative_risk(logits, positive, unlabelled, 0.4)
    steps = 1e-7 * np.eye(10)
    perturbed = [
        non_negative_risk(logits + step, positive, unlabelled, 0.4)[0] for step in steps
    ]
    assert gradient == pytest.approx((np.array(perturbed) - risk) / 1e-7, abs=1e-6)
    assert (gradient[positive] < 0).all()

    # Overfitting: only labelled positives score high, but the prior implies twice as many are toxic.
    risk, gradient = non_negative_risk(
        np.where(positive, 5.0, -5.0), positive, unlabelled, 0.4
    )
    assert (
        risk >= 0 and (gradient[positive] > 0).all() and (gradient[~positive] < 0).all()
    )
