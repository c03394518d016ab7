"""Test seeding and alignment using a reference Smith-Waterman and synthetic contaminated text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gaugeworks.llm import decontamination
from gaugeworks.llm.decontamination import (
    MatchConfig,
    decontaminate,
    find_contamination,
    smith_waterman,
)
from gaugeworks.llm.words import split_normalised
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows

ITEM = generate_words(1, 20)
LONG_ITEM = generate_words(2, 200)


def reference_best_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            diagonal = prev_row[column] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[column + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def items(spark, *texts):
    return table(spark, enumerate(texts), "item_id long, text string")


def embed_in_random_text(words, seed=7):
    return " ".join([*generate_words(seed, 30), *words, *generate_words(seed + 1, 30)])


def test_smith_waterman_returns_optimal_score_and_span():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = (rng.integers(0, 4, rng.integers(0, 15)) for _ in range(2))
        score, start, end = smith_waterman(item, passage)
        assert (
            score
            == reference_best_score(item, passage)
            == reference_best_score(item, passage[start:end])
        )


def test_finds_verbatim_edited_and_partial_copies(spark):
    edited = [*ITEM[:5], "other", *ITEM[6:12], "inserted", *ITEM[12:17], *ITEM[18:]]
    docs_df = documents(
        spark,
        [
            embed_in_random_text(ITEM),
            ", ".join(ITEM).upper(),
            embed_in_random_text(edited),
            embed_in_random_text(LONG_ITEM[50:63]),
            embed_in_random_text(ITEM[:7]),
            embed_in_random_text(ITEM[::-1]),
            generate_text(9, 200_000) + " " + " ".join(ITEM * 2),
        ],
    )
    matches_df = find_contamination(
        docs_df, items(spark, " ".join(ITEM), " ".join(LONG_ITEM))
    )
    assert_same_rows(
        matches_df,
        [
            (0, 0, 1.0, 40, 30, 50),
            (1, 0, 1.0, 40, 0, 20),
            (2, 0, 33 / 40, 33, 30, 50),
            (3, 1, 26 / 400, 26, 30, 43),
            (6, 0, 1.0, 40, 200_000, 200_020),
        ],
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_matches_brute_force_alignment_on_random_edits(spark, shard_bytes):
    rng = random.Random(5)
    benchmark_items = [
        generate_words(seed, rng.randint(12, 40)) for seed in range(10, 15)
    ]

    def perturb(words, edit_rate):
        edit_options = ([[word], [], ["new"], [word, "extra"]] for word in words)
        return sum(
            (
                rng.choices(options, [1 - edit_rate, *3 * [edit_rate / 3]])[0]
                for options in edit_options
            ),
            [],
        )

    texts = [
        embed_in_random_text(
            perturb(rng.choice(benchmark_items), rng.choice([0.1, 0.25, 1]))
        )
        for _ in range(60)
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(benchmark_items)
        if (score := reference_best_score(item, text.split()))
        >= MatchConfig().points_needed(len(item))
    ]
    benchmark_df = items(spark, *map(" ".join, benchmark_items))
    matches_df = find_contamination(
        documents(spark, texts), benchmark_df, shard_bytes=shard_bytes
    )
    assert len(expected) > 30
    assert_same_rows(matches_df.select("doc_id", "item_id", "points"), expected)


def test_finds_item_present_in_every_document(spark):
    docs_df = documents(spark, 300 * [" ".join(ITEM)])
    assert find_contamination(docs_df, items(spark, " ".join(ITEM))).count() == 300


@pytest.mark.parametrize("questions, other_words", [(17, 0), (40, 2_000)])
def test_shared_passage_matches_every_item_containing_it(spark, questions, other_words):
    passage = generate_words(20, 100)
    benchmark_items = [passage + generate_words(100 + i, 12) for i in range(questions)]
    edited = [*passage[40:50], "other", *passage[51:60]]
    texts = [
        " ".join(passage),
        embed_in_random_text(edited),
        generate_text(21, other_words),
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(benchmark_items)
        if (score := reference_best_score(item, text.split()))
        >= MatchConfig().points_needed(len(item))
    ]
    docs_df = documents(spark, texts)
    benchmark_df = items(spark, *map(" ".join, benchmark_items))
    matches_df = find_contamination(docs_df, benchmark_df)
    assert len(expected) == 2 * questions
    assert_same_rows(matches_df.select("doc_id", "item_id", "points"), expected)
    assert_same_rows(decontaminate(docs_df, benchmark_df).select("doc_id"), [(2,)])


def test_finds_question_of_frequent_words_without_its_shared_passage(spark):
    passage = generate_words(20, 100)
    questions = [generate_words(100 + n, 14) for n in range(17)]
    docs_df = documents(spark, [" ".join(passage), *20 * [" ".join(questions[3])]])
    benchmark_df = items(
        spark, *(" ".join(passage + question) for question in questions)
    )
    matches_df = (
        find_contamination(docs_df, benchmark_df)
        .filter("doc_id > 0")
        .select("doc_id", "item_id")
    )
    assert_same_rows(matches_df, [(doc_id, 3) for doc_id in range(1, 21)])


@pytest.mark.parametrize("block_pairs", [1, 50, 1 << 18])
def test_repetitive_items_align_fully_at_any_block_size(monkeypatch, block_pairs):
    monkeypatch.setattr(decontamination, "_BLOCK_PAIRS", block_pairs)
    phrase = generate_words(22, 4)
    benchmark_items = [generate_words(100 + n, n) + phrase * (4 + n) for n in range(20)]
    texts = [
        embed_in_random_text(phrase * 30),
        "",
        embed_in_random_text(benchmark_items[9]),
        embed_in_random_text(phrase * 4),
    ]
    words = split_normalised(pa.array(map(" ".join, benchmark_items)))
    counts = np.ones(len(words.starts))
    index = decontamination._SeedIndex(
        list(range(20)), words, counts, 10_000, MatchConfig()
    )
    for text, matches in zip(texts, index.matches(pa.array(texts)), strict=True):
        expected = [
            (n, reference_best_score(item, text.split()))
            for n, item in enumerate(benchmark_items)
            if text
        ]
        assert sorted((item_id, score) for item_id, _, score, *_ in matches) == expected


def test_preserves_clean_edge_case_rows_and_all_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        *zip([50, 50, None], 3 * [embed_in_random_text(ITEM)]),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "found", "more", "item_id")
    edge_case_items = [
        *2 * [(None, " ".join(ITEM))],
        (1, None),
        (2, ""),
        (3, "x"),
        (4, "?"),
    ]
    benchmark_df = with_conflicting_columns(
        table(spark, edge_case_items, "item_id long, text string"), "doc_id"
    )
    matches_df = find_contamination(docs_df, benchmark_df).select("doc_id", "item_id")
    assert_same_rows(matches_df, [(50, None), (50, None), (None, None)])
    assert_same_rows(
        decontaminate(docs_df, benchmark_df),
        [(*row, *5 * ["mine"]) for row in rows[:-3]],
    )


def test_empty_tables(spark):
    docs_df = documents(spark, [embed_in_random_text(ITEM)])
    assert find_contamination(docs_df.limit(0), items(spark, " ".join(ITEM))).isEmpty()
    assert decontaminate(docs_df, items(spark)).count() == 1
    assert decontaminate(docs_df, items(spark, "?")).count() == 1
