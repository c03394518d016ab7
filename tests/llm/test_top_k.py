"""Tests for histogram-based top-k selection against a full sort of all scores."""

import math
import random

import pytest
from pyspark.sql.functions import col

from gaugeworks.llm.top_k import quantise, top_k
from tests.llm.support import table, with_conflicting_columns
from tests.support.comparing import assert_same_rows


def vectors(spark, rows):
    return table(spark, rows, "vec_id long, vector array<long>")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    "largest, bins, block_size", [(1, 2, 100), (256, 512, 8), (2**29, 2**16, 100)]
)
def test_handles_ties_duplicates_and_scores_beyond_float_precision(
    spark, largest, bins, block_size
):
    rng = random.Random(largest)
    samples = [[rng.randint(-largest, largest) for _ in range(4)] for _ in range(200)]
    near_ties = [[largest, largest, largest - delta, delta % 2] for delta in range(3)]
    rows = list(
        zip(rng.sample(range(-500, 500), 303), samples + 100 * samples[:1] + near_ties)
    )
    queries = rows[::25]
    result_df = top_k(
        vectors(spark, queries), vectors(spark, rows), 5, bins, block_size
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 5))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [2, 3]), (2, [1]), (2, [1]), (3, []), (4, [0, -1, 9])]
    df = vectors(
        spark, [*valid_rows, (None, [1, 1]), (5, None), (6, [1, None]), (7, [2**62, 0])]
    )
    df = with_conflicting_columns(df, "score", "rank", "squared_length")
    assert_same_rows(
        top_k(df, df, 9), brute_force_top_k(dict(valid_rows).items(), valid_rows, 9)
    )
    assert top_k(df.limit(0), df, 5).isEmpty() and top_k(df, df.limit(0), 5).isEmpty()


def test_quantise_rounds_down_and_nulls_invalid_components(spark):
    components = [0.5, -0.001, 0.0039, None, math.nan, math.inf, -math.inf, 3e38]
    df = table(spark, [(components,), (None,)], "embedding array<float>")
    actual = [row[0] for row in df.select(quantise(col("embedding"))).collect()]
    assert actual == [[128, -1, 0, *5 * [None]], None]
