"""Tests running aggregates and ranks against plain Python, with half of the rows on one hot key."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from gaugeworks.operators.ordered import (
    Aggregation,
    sample_hash_buckets,
    with_row_number,
    previous,
    row_count,
    with_running_aggregates,
    compute_final_aggregates,
)
from gaugeworks.operators.quantiles import median, percentile, rank_for_quantiles
from gaugeworks.session import settings
from gaugeworks.sources.inputs import literal_table
from tests.support.comparing import assert_same_rows

ROWS_SCHEMA = "key string, time bigint, id bigint, value bigint"


def generate_skewed_rows(count, seed):
    """Generate rows where about half share one key and about half share one timestamp."""
    choice = random.Random(seed).choice
    keys = ["hot"] * 6 + ["warm"] * 3 + ["", "é", None]
    times = [7] * 20 + [-(2**62), 2**62, *range(18)]
    return [
        (choice(keys), choice(times), n, choice([None, *range(-3, 4)]))
        for n in range(count)
    ]


def folds():
    return {
        "total": Aggregation("sum", "value"),
        "least": Aggregation("min", "value"),
        "greatest_before": Aggregation("max", "value", "before"),
        "previous": previous("value"),
    }


def compute_sequentially(rows, keyed):
    values_by_key, results = defaultdict(list), []
    for key, _, row_id, value in sorted(rows, key=lambda row: row[1:3]):
        prior = list(values_by_key[key if keyed else None])
        values = values_by_key[key if keyed else None] = prior + (
            [] if value is None else [value]
        )
        total = sum(values) if values else None
        last = prior[-1] if prior else None
        results.append(
            (row_id, total, min(values, default=None), max(prior, default=None), last)
        )
    return results


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_reference(spark, cut_small_keys, keys):
    rows = generate_skewed_rows(600, seed=1)
    result_df = with_running_aggregates(
        literal_table(spark, rows, ROWS_SCHEMA), keys, ["time", "id"], folds()
    )
    assert_same_rows(
        result_df.select("id", *folds()), compute_sequentially(rows, keyed=bool(keys))
    )


def test_running_aggregates_with_many_shuffle_partitions(spark, cut_small_keys):
    rows = generate_skewed_rows(2_000, seed=2)
    with settings(spark, {"spark.sql.shuffle.partitions": "150"}):
        result_df = with_running_aggregates(
            literal_table(spark, rows, ROWS_SCHEMA), ["key"], ["time", "id"], folds()
        )
    assert_same_rows(
        result_df.select("id", *folds()), compute_sequentially(rows, keyed=True)
    )


def test_running_aggregates_resume_from_previous_state(spark, cut_small_keys):
    rows = sorted(generate_skewed_rows(600, seed=3), key=lambda row: row[1:3])
    first_df, second_df = (
        literal_table(spark, batch, ROWS_SCHEMA) for batch in (rows[:250], rows[250:])
    )
    state_df = compute_final_aggregates(first_df, ["key"], ["time", "id"], folds())
    result_df = with_running_aggregates(
        second_df, ["key"], ["time", "id"], folds(), state_df
    )
    assert_same_rows(
        result_df.select("id", *folds()), compute_sequentially(rows, keyed=True)[250:]
    )


def test_nulls_sort_first(spark):
    df = spark.range(300).selectExpr("if(id < 100, NULL, id) AS time", "id")
    result_df = with_row_number(df, [], ["time", "id"], "position").drop("time")
    assert_same_rows(result_df, [(row_id, row_id + 1) for row_id in range(300)])


@pytest.mark.parametrize("count", [0, 1])
def test_row_number_on_empty_and_single_row_inputs(spark, count):
    result_df = with_row_number(spark.range(count), [], ["id"], "position")
    assert_same_rows(result_df, [(0, 1)][:count])


@pytest.mark.parametrize("keys", [["key"], []])
def test_hot_key_is_split_across_partitions(spark, keys):
    df = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) key", "0 time", "id"
    )
    result_df = with_running_aggregates(df, keys, ["time", "id"], {"n": row_count()})
    partition_counts = (
        result_df.groupBy(spark_partition_id()).agg(count_if(col("n") > 0)).collect()
    )
    assert max(size for _, size in partition_counts) < 200_000 / 5


@pytest.mark.parametrize("rows_per_task, most", [(200_000, 40_000), (500, 1_000)])
def test_bucketing_balances_skewed_sort_key(
    spark, cut_small_keys, monkeypatch, rows_per_task, most
):
    monkeypatch.setattr(
        "gaugeworks.operators.ordered.MOST_ROWS_PER_TASK", rows_per_task
    )
    df = spark.range(200_000).selectExpr(
        "id", "if(id < 150000, id, id * id * id) AS time"
    )
    result_df = with_running_aggregates(
        df, [], ["time"], {"n": row_count()}, lots=sample_hash_buckets(df, "time")
    )
    partition_counts = (
        result_df.groupBy(spark_partition_id())
        .agg(expr("count_if(n = id + 1)"))
        .collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 200_000 and max(sizes) < most


def test_quantiles_are_exact(spark, cut_small_keys):
    rows = [row for row in generate_skewed_rows(700, seed=4) if row[3] is not None]
    rows = [(key, 0, n, value * (n % 5)) for key, _, n, value in rows] + [
        ("single", 0, -1, 4)
    ]
    grouped = rank_for_quantiles(
        literal_table(spark, rows, ROWS_SCHEMA), ["key"], "value", "id"
    ).groupBy("key")
    values_by_key = defaultdict(list)
    for key, _, _, value in sorted(rows, key=lambda row: row[3]):
        values_by_key[key].append(value)
    assert_same_rows(
        grouped.agg(median("value"), percentile("value", 95)),
        [
            (
                key,
                float(statistics.median(values)),
                values[math.ceil(95 * len(values) / 100) - 1],
            )
            for key, values in values_by_key.items()
        ],
    )
