"""Exact medians and percentiles for groups of any size.

Spark's exact percentile keeps all values of a group in one task's memory. This module instead
ranks the values with a sort that can spill to disk and splits large groups, then selects the
required ranks with a regular aggregation::

    rank_for_quantiles(points, ["sensor"], "value", "id").groupBy("sensor").agg(median("value"))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from gaugeworks.operators.ordered import row_count, with_running_aggregates


def rank_for_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreaker: str
) -> DataFrame:
    """Add the rank and group size that ``median`` and ``percentile`` need. Values must be non-null.

    ``tiebreaker`` is any row id column; it lets a long run of equal values be split across tasks.
    """
    aggs = {"_rank": row_count(), "_size": row_count("all")}
    return with_running_aggregates(
        df.select(*keys, value_col, tiebreaker), keys, [value_col, tiebreaker], aggs
    )


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values, as a double."""
    lower = _value_at_rank(value_col, "(_size + 1) DIV 2")
    upper = _value_at_rank(value_col, "_size DIV 2 + 1")
    return ((lower + upper) / 2).cast("double")


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile, without interpolation."""
    return _value_at_rank(
        value_col, f"greatest(1, ({int(percent)} * _size + 99) DIV 100)"
    )


def _value_at_rank(value_col: str, rank_expr: str) -> Column:
    return F.max(when(expr(f"_rank = {rank_expr}"), col(value_col)))
