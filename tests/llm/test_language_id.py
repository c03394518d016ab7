"""Tests for naive Bayes language ID: posteriors and held-out accuracy on synthetic languages."""

import math
import random
from collections import Counter

import pytest

from gaugeworks.llm import language_id
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support.comparing import assert_same_rows

SYLLABLES = {
    "aa": "ta ko mi su na",
    "bb": "ta ko mé ßu an",
    "cc": "то ка ми",
    "dd": "漢 字 の",
}


def create_labelled_df(spark, rows):
    return table(spark, rows, "lang string, text string")


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    for lang in rng.choices(list(SYLLABLES), [10, 1, 1, 1], k=count):
        words = ("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(6))
        yield lang, " ".join(words)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *generate_labelled_texts(1, 300),
        (None, "unlabelled"),
        ("aa", None),
        ("aa", ""),
    ]
    return language_id.train(
        with_conflicting_columns(create_labelled_df(spark, rows), "count")
    )


def test_identifies_language_of_held_out_texts(spark, classifier):
    result_df = language_id.identify_language(
        create_labelled_df(spark, generate_labelled_texts(2, 300)), classifier
    )
    assert (
        result_df.filter("lang = lang_pred AND score BETWEEN 0.9 AND 1").count() == 300
    )


def test_score_matches_posterior_from_ngram_counts(spark):
    def extract_ngrams(text):
        text = f" {text} "
        return [text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)]

    rows = [("x", "ab ba"), ("x", "abc"), ("y", "ab cab")]
    counts_by_lang = {
        "x": Counter(extract_ngrams("ab ba") + extract_ngrams("abc")),
        "y": Counter(extract_ngrams("ab cab")),
    }
    vocab = counts_by_lang["x"].keys() | counts_by_lang["y"].keys()
    query_ngrams = [ngram for ngram in extract_ngrams("ba z") if ngram in vocab]
    x, y = (
        prior
        * math.prod(
            (counts[g] + 2) / (counts.total() + 2 * len(vocab)) for g in query_ngrams
        )
        for prior, counts in zip((2, 1), counts_by_lang.values())
    )
    model = language_id.train(create_labelled_df(spark, rows), smoothing=2)
    result = language_id.identify_language(
        documents(spark, ["(BA, 12 z)"]), model
    ).first()
    assert (result.lang_pred, result.score) == (
        "x",
        pytest.approx(x / (x + y), rel=1e-5),
    )


def test_handles_edge_case_texts(spark, classifier):
    long_text = 500_000 * "1 " + "тока"
    df = with_conflicting_columns(
        documents(spark, [None, "", "1 ² 😀 \u0301", long_text, long_text]),
        "score",
        "row",
    )
    result_df = language_id.identify_language(df, classifier)
    assert [row.lang_pred for row in result_df.collect()] == [
        "und",
        "und",
        "und",
        "cc",
        "cc",
    ]
    assert result_df.filter("score = 0").count() == 3
    filtered_df = language_id.filter_by_language_score(df, classifier, 0.9)
    assert_same_rows(
        filtered_df, [(doc_id, long_text, *4 * ["mine"]) for doc_id in (3, 4)]
    )
    assert language_id.identify_language(df.limit(0), classifier).isEmpty()


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    df = documents(spark, ["same"])
    tied_df = create_labelled_df(spark, [("b", "same"), ("a", "same")])
    for train_df, expected in [(tied_df, ("a", 0.5)), (tied_df.limit(0), ("und", 0.0))]:
        result_df = language_id.identify_language(df, language_id.train(train_df))
        assert_same_rows(result_df.select("lang_pred", "score"), [expected])
