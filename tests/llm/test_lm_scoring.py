"""Tests for the HMM against brute-force path enumeration, and its scores against token counts."""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gaugeworks.llm.arrays import lengths_to_offsets
from gaugeworks.llm.hmm import HiddenMarkovModel
from gaugeworks.llm.lm_scoring import TrainingConfig, score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows

SMALL_TRAINING_CONFIG = TrainingConfig(states=3, iterations=1, warm_up_iterations=3)
SEQUENCES = [[0, 2, 1, 3], [], [3], [1, 1, 0, 2, 2], [2, 0, 3, 3]]
RAGGED_SEQUENCES = np.array(sum(SEQUENCES, [])), lengths_to_offsets(
    [*map(len, SEQUENCES)]
)


def enumerate_state_paths(model, sequence):
    for path in product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(model.transition[step] for step in pairwise(path))
        yield path, model.start[path[0]] * transition_prob * model.emission[
            path, sequence
        ].prod()


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    start, *transition = rng.dirichlet(np.ones(3), 4)
    return HiddenMarkovModel(start, np.array(transition), rng.dirichlet(np.ones(4), 3))


def test_forward_algorithm_matches_sum_over_all_paths(model):
    actual = model.log10_likelihoods(*RAGGED_SEQUENCES)
    expected = [
        sum(dict(enumerate_state_paths(model, seq)).values()) if seq else 1
        for seq in SEQUENCES
    ]
    assert actual == pytest.approx(np.log10(expected))


def test_expected_counts_match_weighted_sum_over_all_paths(model):
    actual, expected = np.zeros((2, *model.counts_shape))
    model.add_expected_counts(actual, *RAGGED_SEQUENCES)
    for sequence in filter(None, SEQUENCES):
        likelihood = sum(prob for _, prob in enumerate_state_paths(model, sequence))
        for path, prob in enumerate_state_paths(model, sequence):
            indices = [(path[0], 0), *((a, 1 + b) for a, b in pairwise(path))]
            for index in indices + [
                (state, 4 + symbol) for state, symbol in zip(path, sequence)
            ]:
                expected[index] += prob / likelihood
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_words, symbols", [(1_000, 1_000), (12, 5), (0, 0)])
def test_counts_are_exact_and_single_state_matches_unigram_model(
    spark, broadcast_words, symbols
):
    rng = random.Random(2)
    vocabulary = [*generate_words(2, 60), "Same", "sAME", "É", "é"]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=size))
        for size in [*20 * [25], 30_000]
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (1, texts[1]), (None, "same unseen")]

    def tokenize(text):
        return [
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            "end",
        ]

    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id and doc_id % 3
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        token_stats = len(token_counts), sum(map(bool, token_counts)), counts.total()
        expected.append(
            (doc_id, not (doc_id and doc_id % 3), *token_stats, base_score, base_score)
        )

    df = with_conflicting_columns(table(spark, rows), "score", "held_out", "rare")
    config = replace(
        SMALL_TRAINING_CONFIG,
        states=1,
        symbols=symbols,
        broadcast_words=broadcast_words,
    )
    scores_df = score_texts(df, col("doc_id") % 3 != 0, config)
    assert_same_rows(scores_df.drop("perplexity"), expected)


def test_learned_word_order_generalises_to_held_out_texts(spark):
    rng = random.Random(3)
    topics = [generate_words(seed, 12) for seed in range(3)]
    sentences = [
        [w for topic in topics for w in rng.choices(topic, k=8)] for _ in range(80)
    ]
    shuffled_words = rng.sample(sentences[0], 24)
    df = documents(spark, map(" ".join, [shuffled_words, *sentences]))
    config = TrainingConfig(states=6, iterations=6, warm_up_iterations=0)
    scores_df = score_texts(df, col("doc_id") > 1, config).filter("held_out")
    shuffled, ordered = scores_df.orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score + 5 and shuffled.score < shuffled.base_score
    )


def test_handles_empty_training_set_and_empty_input(spark):
    df = documents(spark, ["a b", None])
    expected = [(0, True, 3, 0, 0, 0.0, 0.0, 1.0), (1, True, 1, 0, 0, 0.0, 0.0, 1.0)]
    assert_same_rows(score_texts(df, lit(False), SMALL_TRAINING_CONFIG), expected)
    assert score_texts(df.limit(0), lit(True), SMALL_TRAINING_CONFIG).isEmpty()
