"""Merge operations: unions, deduplication by key, updates and inserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, min_by, struct, when

from gaugeworks.functions.numbers import LONG_MIN

_FIXED_WIDTH = {"boolean", "int", "bigint", "float", "double", "date", "timestamp"}


@dataclass(frozen=True)
class MergeRule:
    """An associative rule for merging rows with the same key into one row.

    A rule is plain data, so a table can store it for its readers.

    Attributes:
        last_by: Ordering columns used to select the last full row per key.
        aggregates: The aggregate function for each column, used when ``last_by`` is empty.
        derived: Additional columns, as SQL expressions over the aggregated columns.
        shown: SQL predicate selecting the visible merged rows; the rest are tombstones.
        replacing: Whether the writer guarantees that each row is the latest for its key,
            so the table can skip comparing it with earlier writes.
    """

    keys: Sequence[str]
    last_by: Sequence[str] = ()
    aggregates: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    shown: str = "true"
    replacing: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        if self.last_by:
            return last_by_key(df, self.keys, self.last_by)
        agg_exprs = [
            expr(f"{agg_func}(`{name}`) AS `{name}`")
            for name, agg_func in self.aggregates.items()
        ]
        return self.complete(df.groupBy(*self.keys).agg(*agg_exprs))

    def complete(self, aggregated_df: DataFrame) -> DataFrame:
        """Add the derived columns."""
        return aggregated_df.selectExpr(
            "*", *(f"{sql} AS `{n}`" for n, sql in self.derived.items())
        )


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping None inputs. Missing columns are null."""
    input_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), input_dfs
    )


def last_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` with nulls first.

    This uses an aggregation, so each task shuffles at most one row per key.
    """
    return _one_by_key(df, keys, order_by, max_by)


def first_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return _one_by_key(df, keys, order_by, min_by)


def _one_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_types = {name: data_type for name, data_type in df.dtypes if name not in keys}
    if [value_types.get(name) for name in order_by] == ["bigint"] and set(
        value_types.values()
    ) <= _FIXED_WIDTH:
        # Aggregating fixed-width columns individually allows hash aggregation and avoids a sort.
        sort_key = coalesce(order_by[0], lit(LONG_MIN))
        deduplicated_df = df.groupBy(*keys).agg(
            *(agg_func(name, sort_key).alias(name) for name in value_types)
        )
        return deduplicated_df.select(*df.columns)
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_types), struct(*order_by)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *(f"`{n}`" if n in keys else f"_row.`{n}`" for n in df.columns)
    )


def get_updated_rows(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the matched ``target`` rows with ``columns`` updated from the latest change per key.

    Nulls overwrite existing values. Changes with no matching target key are ignored.
    """
    required_cols = dict.fromkeys([*keys, *columns, *order_by])
    latest_df = last_by_key(changes.select(*required_cols), keys, order_by).select(
        *keys, *columns
    )
    return target.drop(*columns).join(latest_df, list(keys)).select(*target.columns)


def get_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``existing_df``. Keys must be non-null.

    Only existing rows within the input's range of the first key are read, so that key should be
    a number that increases over time. A semi join then narrows them to the input keys, which
    avoids shuffling a large history when the input is small enough for Spark to broadcast.
    """
    keys = list(keys)
    min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).collect()[0]
    candidate_keys_df = existing_df.select(*keys).filter(
        col(keys[0]).between(min_key, max_key)
    )
    matched_keys_df = candidate_keys_df.join(df.select(*keys), keys, "left_semi")
    return df.join(matched_keys_df, keys, "left_anti").select(*df.columns)


def audit_replica(
    source: DataFrame, replica: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the replica row for each source key with its ``state``: missing, current or stale."""
    value_cols = [name for name in source.columns if name not in keys]
    expected_df = source.select(*keys, struct(*value_cols).alias("_source"))
    actual_df = replica.select(*keys, struct(*value_cols).alias("_replica"))
    state = (
        when(col("_replica").isNull(), "missing")
        .when(col("_replica") == col("_source"), "current")
        .otherwise("stale")
    )
    return expected_df.join(actual_df, list(keys), "left").select(
        *keys, "_replica.*", state.alias("state")
    )
