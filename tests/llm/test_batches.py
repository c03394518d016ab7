"""Test the array helpers shared by all operators against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from gaugeworks.llm.arrays import HashIndex, mix64
from gaugeworks.llm.tasks import (
    sample_by_hash,
    prefilter_by_keys,
    iter_slices,
    sum_slices,
    clean_text_column,
    with_computed_columns,
)
from gaugeworks.llm.words import split_on_whitespace, split_normalised, window_hashes

fast_settings = settings(deadline=None, database=None, max_examples=60)


def is_same_partitioning(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@fast_settings
@given(st.lists(st.text("aaaaaab\0é😀 \n\u00a0", max_size=60), max_size=6))
def test_word_hashes_match_only_for_equal_words(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^ \n]+", text) for text in texts]
    actual = [
        word.decode()
        for word in words.spelled(np.arange(len(words.starts))).to_pylist()
    ]
    assert actual == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert is_same_partitioning(words.hashes().tolist(), actual)


@fast_settings
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 13))
def test_window_hashes_match_only_for_equal_windows(values, length):
    hashes = window_hashes(mix64(np.array(values, np.uint64)), length).tolist()
    windows = [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    assert is_same_partitioning(hashes, windows)


@fast_settings
@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_hash_index_finds_only_indexed_keys(keys, other_keys):
    indices = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + other_keys, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + other_keys
    ]


def test_normalised_words_ignore_case_and_punctuation():
    words = split_normalised(pa.array(["“Été”—it's 漢字_2"]))
    actual = words.spelled(np.arange(len(words.starts))).cast(pa.string()).to_pylist()
    assert actual == ["été", "it", "s", "漢", "字", "2"]


def test_slices_are_bounded_and_preserve_all_rows():
    texts = ["a" * size for size in (10, 10, 500, 0, 30, 30, 30, 30)]
    chunks = [chunk.to_pylist() for chunk in iter_slices([pa.array(texts)], limit=64)]
    assert sum(chunks, []) == texts and all(
        len("".join(chunk[1:])) <= 64 for chunk in chunks
    )


def test_sum_slices_aggregates_across_partitions(spark):
    def accumulate(acc, batch):
        np.add.at(acc, (batch["id"].to_numpy() % 3, batch["id"].to_numpy() % 7), 1.0)

    assert (sum_slices(spark.range(0, 42, 1, 4), accumulate, (3, 7)) == 2).all()


def test_malformed_utf8_becomes_replacement_characters(spark):
    # The second byte is intentionally invalid UTF-8.
    df = spark.range(0, 1, 1, 1).select(unhex(lit("61FF")).cast("string").alias("text"))
    result_df = with_computed_columns(
        df, clean_text_column(), lambda texts: [texts.to_pylist()], "copy string"
    )
    assert result_df.select("copy").first()[0] == "a\ufffd"


def test_prefilter_has_no_false_negatives_and_is_skipped_when_too_large(
    spark, monkeypatch
):
    df = spark.range(0, 5_000, 1, 2)
    keys_df = spark.range(0, 5_000, 50, 2)
    retained_ids = {row.id for row in prefilter_by_keys(df, keys_df, "id").collect()}
    assert retained_ids >= set(range(0, 5_000, 50)) and len(retained_ids) < 600
    monkeypatch.setattr("gaugeworks.llm.tasks._MAX_FILTER_BITS", 64)
    assert prefilter_by_keys(df, keys_df, "id") is df


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        sample_by_hash(spark.range(0, 5_000, 1, partitions), 50).collect()
        for partitions in (1, 3)
    ]
    assert samples[0] == samples[1] and len(set(samples[0])) == 50
    assert sample_by_hash(spark.range(7), 50).count() == 7
