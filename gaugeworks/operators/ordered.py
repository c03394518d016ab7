"""Skew-tolerant running aggregates over ordered rows.

A plain window sends all rows of a key to one task, or the whole table if there is no key. This
module samples the data to detect skewed keys and splits each into range slices along the sort
order. Each slice is pre-aggregated and receives one seed row that merges the partial aggregates
of the preceding slices, then a regular window runs over each slice. The rows are shuffled once.
Sampling only affects load balancing: the result is exact for any choice of boundaries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    expr,
    from_json,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from gaugeworks.functions.numbers import LONG_MIN, to_column, long
from gaugeworks.operators.memory import StateStore
from gaugeworks.operators.merges import union_all
from gaugeworks.session import get_shuffle_parallelism

SLICES_PER_TASK = 4
MOST_SLICES = 2**15
SAMPLES_PER_SLICE = 32
LOTS_PER_TASK = 256
MOST_LOTS = 2**15
LEAST_ROWS_PER_TASK = 10_000
MOST_ROWS_PER_TASK = 4_000_000
# At or below this total row count, no key is worth splitting.
FEW_ROWS = 50_000

# A slice id is the key's hash plus the slice's index within the key (0 for an unsplit key).
_SLICE = "_slice"
_TASK = "_task"
# True for input rows and null for seed rows, so that seed rows sort first.
_IS_ROW = "_is_row"

OUT_OF_ORDER = (
    "a backlog holds rows with a lower seq than rows already handled;"
    " read it in one batch, or as live input to take rows as they come"
)


@dataclass(frozen=True)
class Aggregation:
    """Specification of a running aggregate. Null values are ignored.

    Attributes:
        how: The aggregate function: sum, min, max or last.
        scope: The window frame within a key: up to and including the current row, preceding
            rows only, or (for sums) all rows.
    """

    how: Literal["sum", "min", "max", "last"]
    value: Column | str
    scope: Literal["so_far", "before", "all"] = "so_far"

    def of(self, values: Column | str) -> Column:
        """Return the aggregate expression, which can also merge ordered partial aggregates."""
        if self.how == "last":
            return last(values, ignorenulls=True)
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.how](values)


Aggregations = Mapping[str, Aggregation]


def row_count(scope: Literal["so_far", "all"] = "so_far") -> Aggregation:
    return Aggregation("sum", long(1), scope)


def previous(value: Column | str) -> Aggregation:
    return Aggregation("last", value, "before")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggs: Aggregations,
    initial_state: DataFrame | None = None,
    narrow: DataFrame | None = None,
    lots: Sequence[Row] | None = None,
) -> DataFrame:
    """Add one running aggregate column per entry in ``aggs``, per key in ascending order.

    ``order_cols`` must be numeric or string columns; the order of ties is nondeterministic.
    ``initial_state`` holds the values to resume from, at most one row per key, as returned by
    ``compute_final_aggregates``. Computing and pre-aggregating the slices takes up to three extra
    scans. These read ``narrow`` if provided: a cached projection of the same rows with only the
    keys, order columns and aggregation inputs. When there are no keys, pass the result of
    ``sample_hash_buckets`` for these rows as ``lots`` to avoid counting and sampling them again.
    """
    boundaries = _RangeBoundaries(
        rows if narrow is None else narrow, keys, order_cols, lots
    )
    values = boundaries.label(
        _with_aggregation_inputs(rows, aggs).withColumn(_IS_ROW, lit(True))
    )
    if initial_state is not None:
        initial_state = initial_state.withColumn(_SLICE, boundaries.of_key)
    if boundaries.is_cut is None:
        # No key is split, so partition by key; a downstream groupBy can reuse the partitioning.
        partition_cols = list(keys or [_SLICE])
        seeded = union_all(values, initial_state).repartition(*partition_cols)
    else:
        agg_inputs = (
            values
            if narrow is None
            else boundaries.label(_with_aggregation_inputs(narrow, aggs))
        )
        partials = _aggregate_groups(
            agg_inputs.filter(boundaries.is_cut), [_SLICE, *keys], order_cols, aggs
        )
        if initial_state is not None:
            partials = union_all(partials, initial_state.filter(boundaries.is_cut))
        # Assign slices to tasks round-robin; hash partitioning would distribute them unevenly.
        partition_cols = [_TASK, *keys]
        seeded = union_all(values, initial_state, _seeds(partials, keys, aggs))
        seeded = seeded.withColumn(
            _TASK, pmod(_SLICE, lit(boundaries.tasks)).cast("int")
        )
        seeded = seeded.repartitionById(boundaries.tasks, _TASK)

    slice_window = Window.partitionBy(_SLICE, *partition_cols).orderBy(
        _IS_ROW, *order_cols
    )
    running_cols = {
        name: agg.of(name).over(_apply_window_frame(slice_window, agg.scope))
        for name, agg in aggs.items()
    }
    return seeded.withColumns(running_cols).filter(_IS_ROW).drop(_SLICE, _TASK, _IS_ROW)


def sample_hash_buckets(
    rows: DataFrame, order_col: str, *aggregates: Column
) -> list[Row]:
    """Count and sample rows for ``with_running_aggregates``, computing ``aggregates`` in the same scan.

    Rows are hashed on ``order_col`` into at most ``MOST_LOTS`` buckets, regardless of input size.
    Each bucket returns its row count (``size``), one sampled sort key (``place``) and its aggregates.
    """
    order_hash = xxhash64(order_col)
    sort_key = struct(
        _key_hash([]).alias("_key"), min_by(order_col, order_hash).alias(order_col)
    )
    buckets = rows.groupBy(pmod(order_hash, lit(_get_bucket_count(rows))).alias("lot"))
    return buckets.agg(
        count("*").alias("size"), sort_key.alias("place"), *aggregates
    ).collect()


def compute_final_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggs: Aggregations,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Return the final value of each aggregate per key."""
    if initial_state is not None:
        initial_state = initial_state.withColumn(order_cols[0], long(LONG_MIN))
    return _aggregate_groups(
        union_all(_with_aggregation_inputs(rows, aggs), initial_state),
        keys,
        order_cols,
        aggs,
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers per key, or across the table if there are no keys."""
    return with_running_aggregates(rows, keys, order_cols, {name: row_count()})


def accumulate_by_arrival(
    rows: DataFrame,
    keys: Sequence[str],
    aggs: Aggregations,
    memory: StateStore,
    keep: Column | None = None,
) -> DataFrame:
    """Add running aggregates in ``seq`` order, resuming from the state of earlier batches.

    The state holds one row per key, and each batch upserts only the keys it contains. With
    ``keep``, each batch rewrites the full state instead, evicting keys whose aggregates do not
    satisfy that predicate.
    """
    state_name = "_".join(["by", *keys])
    rows = memory.cache(rows)
    state = (
        memory.look_up(state_name, keys, rows)
        if keep is None
        else memory.recall(state_name)
    )
    if memory.lasting:
        new_state = compute_final_aggregates(
            rows, keys, ["seq"], {**aggs, "last_seq": Aggregation("max", "seq")}, state
        )
        if keep is None:
            memory.update(state_name, keys, new_state)
        else:
            memory.remember(state_name, new_state.filter(keep))
    if state is None:
        return with_running_aggregates(rows, keys, ["seq"], aggs)

    result = with_running_aggregates(
        rows, keys, ["seq"], {**aggs, "last_seq": Aggregation("max", long(None))}, state
    )
    if memory.checks_order:
        in_order = col("last_seq").isNull() | (col("seq") > col("last_seq"))
        result = result.filter(assert_true(in_order, OUT_OF_ORDER).isNull())
    return result.drop("last_seq")


def check_arrival_order(rows: DataFrame, memory: StateStore) -> None:
    """Reject a backlog batch that is out of ``seq`` order, where that would change the result."""
    min_seq, max_seq = rows.agg(F.min("seq"), F.max("seq")).collect()[0]
    last_seq = memory.value("last_seq")
    if min_seq is None:
        return
    if memory.checks_order and last_seq is not None and min_seq < last_seq:
        raise ValueError(OUT_OF_ORDER)
    memory.note("last_seq", max_seq if last_seq is None else max(max_seq, last_seq))


class _RangeBoundaries:
    """Range boundaries that split skewed keys into slices of roughly equal size.

    ``MOST_SLICES`` bounds the number of boundaries and the sample size, regardless of input size.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        lots: Sequence[Row] | None,
    ):
        self.of_key = _key_hash(keys)
        sort_keys = rows.select(self.of_key.alias("_key"), *order_cols)
        num_rows = (
            sort_keys.count()
            if lots is None
            else sum(bucket["size"] for bucket in lots)
        )
        target_tasks = max(
            get_shuffle_parallelism(rows.sparkSession), num_rows // MOST_ROWS_PER_TASK
        )
        self.tasks = max(
            2, min(target_tasks, num_rows // LEAST_ROWS_PER_TASK, MOST_SLICES)
        )
        self._cuts = []
        if num_rows > (FEW_ROWS if keys else 0):
            num_slices = min(SLICES_PER_TASK * self.tasks, MOST_SLICES)
            if lots and num_slices * SAMPLES_PER_SLICE <= _get_bucket_count(rows):
                sample = [bucket["place"] for bucket in lots]
            else:
                fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / num_rows)
                sample = sort_keys.sample(fraction, seed=0).collect()
            self._cuts = self._choose_cuts(sample, num_slices)
        self._cut_type = sort_keys.schema
        skewed_keys = sorted({bound["_key"] for bound in self._cuts})
        self.is_cut = self.of_key.isin(skewed_keys) if skewed_keys else None

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice id, using a binary search that Spark can compile.

        The boundaries form a search tree. Each level consists of a constant array and one column
        that moves a row from its node on that level to the left or right child.
        """
        if self.is_cut is None:
            return rows.withColumn(_SLICE, self.of_key)
        levels, node_exprs, node = {}, [], "0"
        for height in reversed(range(len(self._cuts).bit_length())):
            bounds_json = json.dumps(
                self._cuts[2**height - 1 :: 2 ** (height + 1)], default=str
            )
            levels[f"_level_{height}"] = from_json(
                lit(bounds_json), ArrayType(self._cut_type)
            )
            goes_right = self._reaches_cut(f"_level_{height}", node)
            node_exprs.append(
                f"2 * {node} + if(_is_cut AND ({goes_right}), 1, 0) AS _node_{height}"
            )
            node = f"_node_{height}"
        return (
            rows.withColumns({**levels, "_key": self.of_key, "_is_cut": self.is_cut})
            .selectExpr("*", *node_exprs)
            .select(*rows.columns, expr(f"_key + {node} + int(_is_cut) AS {_SLICE}"))
        )

    def _reaches_cut(self, level: str, node: str) -> str:
        """Build the SQL predicate ``row >= boundary``, column by column to avoid allocations."""
        pairs = [
            (f"`{name}`", f"get({level}.`{name}`, {node})")
            for name in self._cut_type.names
        ]
        *leading, (value, bound) = pairs
        predicate = f"{value} >= {bound}"
        for value, bound in reversed(leading):
            predicate = f"{value} > {bound} OR {value} = {bound} AND ({predicate})"
        return predicate

    @staticmethod
    def _choose_cuts(sort_keys: Sequence[Row], num_slices: int) -> list[dict]:
        sample = sorted(row for row in sort_keys if None not in [*row])
        bounds = [
            sample[len(sample) * i // num_slices]
            for i in range(1, num_slices)
            if sample
        ]
        # A key with only one boundary is smaller than two slices, so it is not split.
        bounds_per_key = Counter(bound["_key"] for bound in bounds)
        return [
            bound.asDict()
            for bound in dict.fromkeys(bounds)
            if bounds_per_key[bound["_key"]] > 1
        ]


def _get_bucket_count(rows: DataFrame) -> int:
    return min(LOTS_PER_TASK * get_shuffle_parallelism(rows.sparkSession), MOST_LOTS)


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys, leaving room to add a slice index without overflow."""
    return shiftright(xxhash64(*keys), 1) if keys else long(0)


def _with_aggregation_inputs(rows: DataFrame, aggs: Aggregations) -> DataFrame:
    return rows.withColumns({name: to_column(agg.value) for name, agg in aggs.items()})


def _aggregate_groups(
    values: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggs: Aggregations,
) -> DataFrame:
    sort_key = col(order_cols[0]) if len(order_cols) == 1 else struct(*order_cols)

    def build_agg_expr(name: str, agg: Aggregation) -> Column:
        if agg.how == "last":
            return max_by(name, when(col(name).isNotNull(), sort_key))
        return agg.of(name)

    return values.groupBy(*group_cols).agg(
        *(build_agg_expr(*item).alias(item[0]) for item in aggs.items())
    )


def _seeds(partials: DataFrame, keys: Sequence[str], aggs: Aggregations) -> DataFrame:
    """Build each slice's seed row from the partial aggregates of its key's other slices."""
    # Without keys, put these few rows in one explicit partition to avoid Spark's warning.
    key_window = Window.partitionBy(*(keys or [col(_SLICE) >= 0])).orderBy(_SLICE)

    def build_seed_expr(name: str, agg: Aggregation) -> Column:
        if agg.scope == "all":
            return F.sum(name).over(_apply_window_frame(key_window, "all")) - coalesce(
                name, lit(0)
            )
        return agg.of(name).over(_apply_window_frame(key_window, "before"))

    return partials.withColumns(
        {name: build_seed_expr(name, agg) for name, agg in aggs.items()}
    )


def _apply_window_frame(window: WindowSpec, scope: str) -> WindowSpec:
    frame_end = {
        "before": -1,
        "so_far": Window.currentRow,
        "all": Window.unboundedFollowing,
    }[scope]
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
