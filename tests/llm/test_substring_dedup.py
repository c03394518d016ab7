"""Tests for prefix-doubling substring deduplication against a brute-force index of all windows."""

import random
import re

import pytest

from gaugeworks.llm.substring_dedup import find_longest_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows


def brute_force_substring_dedup(rows, window_size):
    docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]

    def get_windows(doc_id, words):
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        return [(start, tuple(words[start : start + window_size])) for start in starts]

    min_doc_ids = {}
    for doc_id, words in docs:
        for _, window in get_windows(doc_id, words):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, words in docs:
        repeat_starts = [
            start
            for start, window in get_windows(doc_id, words)
            if min_doc_ids[window] < doc_id
        ]
        removed = {
            start + offset for start in repeat_starts for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed), " ".join(
            w for i, w in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize("length", [1, 5, 13])
def test_matches_brute_force_on_random_repetitive_texts(spark, length):
    rng = random.Random(length)

    def make_text():
        separators = ["", " ", " ", " ", "\n ", "\xa0"]
        return "".join(rng.choice("aAa") + rng.choice(separators) for _ in range(90))

    texts = (
        [make_text() for _ in range(80)]
        + 2 * EDGE_CASE_TEXTS
        + ["a " * 50, "a " * 13, "a " * 12]
    )
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    rows += [rows[0], (rows[1][0], texts[2]), (None, texts[3]), (2**63 - 1, texts[4])]
    result_df = remove_repeats(table(spark, rows), length, block_bytes=1_500)
    actual_df = result_df.select("doc_id", "n_words", "n_removed", "kept_text")
    assert_same_rows(actual_df, brute_force_substring_dedup(rows, length))


def test_keeps_duplicate_passage_only_in_first_document(spark):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 150_000)
    texts = [
        f"{long_text} {passage} {passage}",
        *(f"own{n} {passage} end{n}" for n in range(200)),
        long_text,
    ]
    df = with_conflicting_columns(
        documents(spark, texts), "id", "version", "ranges", "block", "n_words"
    )
    result = remove_repeats(df).orderBy("doc_id").collect()
    assert [row.n_removed for row in result] == [0, *200 * [60], 150_000]
    assert (result[1].kept_text, result[1].removed) == ("own0 end0", [(1, 61)])
    assert {result[1][name] for name in ("id", "version", "ranges", "block")} == {
        "mine"
    }


def test_doubles_window_size_until_no_repeats_remain(spark):
    words = generate_words(2, 100)
    texts = [
        words,
        words[:7],
        words[10:18],
        words[20:51],
        words[30:94],
        generate_words(3, 20) * 2,
    ]
    result_df = find_longest_repeats(documents(spark, map(" ".join, texts)))
    assert_same_rows(result_df, [(0, 64), (2, 8), (3, 16), (4, 64)])


def test_handles_input_without_repeats(spark):
    df = documents(spark, [None, "a  b"])
    assert_same_rows(
        remove_repeats(df).select("n_removed", "kept_text"), [(0, ""), (0, "a b")]
    )
    assert (
        remove_repeats(df.limit(0)).isEmpty()
        and find_longest_repeats(df.limit(0)).isEmpty()
    )
