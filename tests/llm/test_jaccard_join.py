"""Tests for the Chosen Path Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from math import comb

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugeworks.llm import jaccard_join
from gaugeworks.llm.arrays import mix64, lengths_to_offsets
from gaugeworks.llm.chosen_path import PathSearch, candidate_groups
from gaugeworks.llm.components import find_component_roots
from gaugeworks.llm.dense_cores import in_core
from gaugeworks.llm.jaccard_join import keep_one_per_class, similarity_classes
from gaugeworks.sources.scratch import ScratchSpace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows


def brute_force_jaccard_join(texts, threshold):
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return zip(range(len(texts)), class_ids, link_counts)


def generate_near_duplicates(seed):
    """Generate lightly edited copies, overlapping windows, and texts sharing only a passage."""
    rng, texts = random.Random(seed), []
    for cluster_id, size in enumerate([120, 30, 8, *30 * [2]]):
        for _ in range(size):
            words = generate_words(cluster_id, 100)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                words[rng.randrange(100)] = f"edit{rng.randrange(5)}"
            texts.append(words)
    texts += [
        generate_words(50, 400)[start : start + 100] for start in range(0, 300, 9)
    ]
    texts += [generate_words(51, 60) + generate_words(100 + n, 30) for n in range(60)]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    "search, tile_side",
    [(PathSearch(), 512), (PathSearch(bucket_size=6), 16), (PathSearch(0.6), 64)],
)
def test_classes_and_link_counts_match_brute_force(spark, search, tile_side):
    texts = generate_near_duplicates(tile_side)
    result_df = similarity_classes(documents(spark, texts), search, tile_side=tile_side)
    assert_same_rows(result_df, brute_force_jaccard_join(texts, search.threshold))


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair_id in range(300):
        words = generate_words(pair_id, 54)
        texts += [" ".join(words), " ".join(words[: 44 - pair_id % 2])]
    linked_df = (
        similarity_classes(documents(spark, texts))
        .filter("n_links > 0")
        .select("doc_id")
    )
    assert_same_rows(linked_df, [(doc_id,) for doc_id in range(600) if doc_id % 4 < 2])


def test_shared_passage_alone_produces_no_candidates(spark, monkeypatch):
    def candidate_groups_spy(*args):
        groups_df = candidate_groups(*args)
        candidate_counts.append(groups_df.count())
        return groups_df

    candidate_counts = []
    monkeypatch.setattr(
        "gaugeworks.llm.jaccard_join.candidate_groups", candidate_groups_spy
    )
    texts = [
        f"{generate_text(0, 60)} {generate_text(seed, 60)}" for seed in range(1, 1_500)
    ]
    assert similarity_classes(documents(spark, texts)).filter("n_links > 0").isEmpty()
    assert candidate_counts == [0]


@pytest.mark.parametrize("outliers", [0, 5])
def test_links_dense_core_without_pairwise_comparison(spark, monkeypatch, outliers):
    def compare_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    tile_row_counts = []
    original_compare = jaccard_join._compared
    monkeypatch.setattr(jaccard_join, "_compared", compare_spy)
    words, texts = generate_words(0, 200), []
    for doc_id in range(300):
        edit_positions = range(20, 160, 40) if doc_id < outliers else [doc_id % 200]
        edits = {pos: f"edit{doc_id}" for pos in edit_positions}
        texts.append(" ".join(edits.get(pos, word) for pos, word in enumerate(words)))
    texts += texts[::7]
    result_df = similarity_classes(documents(spark, texts), tile_side=16)
    assert_same_rows(result_df, brute_force_jaccard_join(texts, 0.8))
    # Each core member pairs with the one outlier block; each outlier with it and 19 core blocks.
    assert tile_row_counts == [295 + 5 * 20 if outliers else 0]


@given(
    st.lists(st.sets(st.integers(0, 49), max_size=7)),
    st.sampled_from([0.6, 0.8, 0.9, 1.0]),
)
def test_all_core_pairs_meet_threshold(changes, threshold):
    centre = set(range(40))
    sets = [centre ^ change for change in changes]
    shingles = mix64(
        np.array([value for values in sets for value in values], np.uint64)
    )
    offsets = lengths_to_offsets([len(values) for values in sets])
    core_mask = in_core(
        shingles, offsets, mix64(np.arange(40, dtype=np.uint64)), threshold
    )
    core = [values for values, is_core in zip(sets, core_mask) if is_core]
    assert all(len(a & b) / len(a | b) >= threshold for a, b in combinations(core, 2))


def test_recall_increases_with_runs_and_decreases_with_depth():
    recall = PathSearch().recall_after
    assert recall([1]) == pytest.approx(0.84, abs=0.001)
    assert recall([8]) < recall([1]) < recall(10 * [8]) < 0.9999 < recall(40 * [8])


@pytest.mark.parametrize("slots", [0, 5, 31, 128])
def test_pruning_isolated_sets_uses_at_most_one_percent_of_false_negative_budget(slots):
    def probability_below(limit):
        return sum(comb(slots, n) * 0.8**n * 0.2 ** (slots - n) for n in range(limit))

    min_matches = PathSearch().least_among(slots)
    assert probability_below(min_matches) <= 1e-6 < probability_below(min_matches + 1)


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(1).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(201, 200)]
    with ScratchSpace(spark) as scratch:
        roots_df = find_component_roots(
            table(spark, edges, "node long, root long"), scratch
        )
        assert_same_rows(roots_df, [*((node, 0) for node in range(1, 100)), (201, 200)])


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 120_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, None),
        (11, " X\n"),
        (11, " X\n"),
        (None, "x"),
        (None, "x"),
    ]
    rows += [(-5, long_text), (12, long_text + " more"), (13, "1 2 3"), (14, "1 2 2 3")]
    df = with_conflicting_columns(table(spark, rows), "class_id", "place", "size")
    classes_df = similarity_classes(df)
    singletons = [(doc_id, doc_id, 0) for doc_id in (0, 1, 2, 4, 5, 6, 10, 13, 14)]
    assert_same_rows(
        classes_df, [*singletons, (3, 3, 1), (11, 3, 1), (-5, -5, 1), (12, -5, 1)]
    )
    expected = [(*row, *5 * ["mine"]) for row in rows if row[0] not in (11, 12)]
    assert_same_rows(
        keep_one_per_class(df.union(df.filter("doc_id = 3")), classes_df), expected
    )


def test_handles_empty_input(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()
