"""Chosen Path candidate generation for similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by ``SAMPLES`` of its tokens. A bucket draws ``1 / threshold`` sample slots
on average and, for each slot, partitions its members into child buckets by their token in that
slot, so two similar sets are expected to collide in at least one child. Small buckets are compared
by brute force instead of being split. Dense buckets, whose mean similarity is close to the
threshold, are not split either; their members form a cluster (the ``crowd`` column) that no other
run tries to separate. A set that lands in too many singleton buckets in the first split is assumed
to have no match and is pruned.

One Spark job splits all buckets at a given depth, across all runs. Large buckets are only
aggregated, never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gaugeworks.llm.arrays import GOLDEN_RATIO_64, group_offsets, mix64
from gaugeworks.llm.components import find_local_roots
from gaugeworks.llm.tasks import prefilter_by_keys
from gaugeworks.sources.scratch import ScratchSpace

SAMPLES = 128
# Each depth of a path uses a disjoint slot range, so no bucket is split twice on the same token.
MAX_DEPTH = 16
_SLOTS_PER_DEPTH = SAMPLES // MAX_DEPTH
_TYPICAL_DEPTH = 8
# Splitting stops paying off once a bucket's mean similarity reaches this fraction of the threshold.
_NEAR_MATCH_RATIO = 0.9
# Average number of members sampled per bucket to estimate the similarity within its children.
_BUCKET_SAMPLE_SIZE = 16
_GROUPS_SCHEMA = "group long, set_id long, anchor long"


@dataclass(frozen=True)
class PathSearch:
    """Parameters for finding a pair with similarity ``threshold`` with probability >= ``recall``.

    The recall bound is for the worst case: a pair exactly at the threshold, in the deepest bucket.
    Pairs with higher similarity or in shallower buckets have a much lower false negative rate.
    Buckets of up to ``bucket_size`` sets are compared by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_size: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (
            1 / _SLOTS_PER_DEPTH <= self.threshold <= 1 and 0 < self.recall <= 1 - 1e-6
        ):
            raise ValueError(
                "threshold must lie in [0.125, 1], and recall in (0, 0.999999]"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum matching samples for brute force; uses up to 1% of the false negative budget."""
        return self.least_among(SAMPLES)

    def least_among(self, samples: int) -> int:
        """Return the matches required out of ``samples``, using 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreements(samples)), self._filter_loss)
        )

    def recall_after(self, depths: Iterable[int]) -> float:
        """Return the probability that runs with the given depths find a pair at the threshold."""
        min_draws, extra_draw_prob = divmod(1 / self.threshold, 1)
        match_prob = np.arange(SAMPLES + 1) / SAMPLES
        miss_prob = np.ones(SAMPLES + 1)
        for depth in depths:
            collision_prob = np.ones(SAMPLES + 1)
            for _ in range(depth):
                child_prob = match_prob * collision_prob
                collision_prob = 1 - (1 - child_prob) ** min_draws * (
                    1 - extra_draw_prob * child_prob
                )
            miss_prob *= 1 - collision_prob
        miss_prob[: self.least_agreement] = 1
        # The last term accounts for pairs lost when the first split incorrectly prunes one set.
        return 1 - float(self._agreements(SAMPLES) @ miss_prob) - self._filter_loss

    @property
    def _filter_loss(self) -> float:
        return (1 - self.recall) / 100

    def _agreements(self, samples: int) -> np.ndarray:
        """Return the binomial distribution of the match count for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [comb(samples, n) * p**n * q ** (samples - n) for n in range(samples + 1)],
            float,
        )


def candidate_groups(
    sets: DataFrame, search: PathSearch, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate groups as (group, set_id, anchor), where anchor is the group's minimum id.

    ``sets`` must contain ``set_id``, the sampled ``tokens`` and a ``sketch`` with one byte per
    token. Runs are added until the depths actually reached satisfy the target recall.
    """
    depths: list[int] = []
    while search.recall_after(depths) < search.recall:
        expected_depth = max(depths, default=_TYPICAL_DEPTH)
        extra_runs = next(
            num_runs
            for num_runs in count(1)
            if search.recall_after(depths + num_runs * [expected_depth])
            >= search.recall
        )
        leaves, run_depths = _find_leaf_buckets(
            sets, range(len(depths), len(depths) + extra_runs), search, scratch
        )
        groups = scratch.keep(_groups(leaves, search), "groups")
        depths += run_depths
    return groups


def _find_leaf_buckets(
    sets: DataFrame, runs: range, search: PathSearch, scratch: ScratchSpace
) -> tuple[DataFrame, list[int]]:
    """Return the members of all leaf buckets and the depth reached by each run."""
    roots = transform(
        sequence(lit(runs[0]), lit(runs[-1])),
        lambda run: struct(
            run.alias("run"),
            xxhash64(run, lit(search.seed)).alias("path"),
            lit(None).cast("long").alias("members"),
        ),
    )
    null_cluster_id = lit(None).cast("long").alias("crowd")
    active = sets.select(
        "set_id", "tokens", "sketch", null_cluster_id, roots.alias("buckets")
    )
    # All sets start on the same slots. Only the initial runs prune, so the recall loss counts once.
    num_slots = (
        _assign_child_buckets(active.limit(1), 0, search)
        .select("slot")
        .distinct()
        .count()
    )
    min_shared_slots = search.least_among(num_slots) if runs[0] == 0 else 0
    leaves, active_runs, depth_by_run = [], runs, {}
    for depth in range(MAX_DEPTH):
        depth_by_run |= dict.fromkeys(active_runs, depth + 1)
        assigned = _split_buckets(active, depth, search, min_shared_slots, scratch)
        members = assigned.select("set_id", "sketch", inline("buckets"))
        leaves.append(members.filter("final"))
        active_runs = members.filter("NOT final").agg(collect_set("run")).first()[0]
        if not active_runs:
            break
        active_buckets = F.filter("buckets", lambda bucket: ~bucket["final"])
        active = (
            assigned.filter("goes_on")
            .drop("goes_on")
            .withColumn("buckets", active_buckets)
        )
    return reduce(DataFrame.union, leaves), list(depth_by_run.values())


def _assign_child_buckets(
    active: DataFrame, depth: int, search: PathSearch
) -> DataFrame:
    """Assign each set to one child bucket per parent bucket and drawn slot."""
    min_draws, extra_draw_prob = divmod(1 / search.threshold, 1)
    has_extra_draw = pmod("path", 1 << 20) < extra_draw_prob * (1 << 20)
    draws = sequence(lit(1), int(min_draws) + has_extra_draw.cast("int"))
    first_slot = pmod(col("run") + depth, MAX_DEPTH) * _SLOTS_PER_DEPTH
    slot = first_slot + pmod(shiftright("path", 20) + col("draw"), _SLOTS_PER_DEPTH)
    is_sampled = pmod(xxhash64("set_id", "path"), col("members")) < _BUCKET_SAMPLE_SIZE
    return (
        active.select("set_id", "tokens", "sketch", "crowd", inline("buckets"))
        .withColumn("draw", explode(draws))
        .select(
            "set_id",
            "run",
            slot.alias("slot"),
            when(is_sampled, struct(xxhash64("sketch"), "sketch", "crowd")).alias(
                "witness"
            ),
            xxhash64("path", slot, get("tokens", slot.cast("int"))).alias("path"),
        )
    )


def _split_buckets(
    active: DataFrame,
    depth: int,
    search: PathSearch,
    min_shared_slots: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each set with its child buckets, excluding singleton buckets.

    The first split keeps only sets that collide on at least ``min_shared_slots`` slots. A set's
    cluster id (``crowd``) is the minimum anchor of the large leaf buckets that contain it.
    """
    children = _assign_child_buckets(active, depth, search)
    samples = active.drop("buckets")
    similarity = _mean_similarity(collect_list("witness")) if depth else lit(0.0)
    stats = children.groupBy("path").agg(
        F.count("*").alias("members"),
        F.min("set_id").alias("anchor"),
        similarity.alias("similarity"),
    )
    # Materialize the aggregate before joining so Spark can split partitions skewed by a hot path.
    stats = scratch.keep(
        stats.filter("members > 1").withColumn("final", _is_leaf_bucket(depth, search))
    )
    is_leaf = col("final")
    bucket = struct("run", "path", "members", "anchor", "final")
    cluster_id = when(is_leaf & (col("members") > search.bucket_size), col("anchor"))
    # The first split produces mostly singleton buckets; filter them out before the joins.
    if depth == 0:
        children = prefilter_by_keys(children, stats, "path")
    memberships = (
        children.join(stats, "path")
        .groupBy("set_id")
        .agg(
            collect_list(bucket).alias("buckets"),
            bool_or(~is_leaf).alias("goes_on"),
            F.min(cluster_id).alias("joined"),
            F.size(collect_set("slot")).alias("shared"),
        )
    )
    if depth == 0:
        memberships = scratch.keep(
            memberships.filter(col("shared") >= min_shared_slots)
        )
        samples = prefilter_by_keys(samples, memberships, "set_id")
    assigned = memberships.join(samples, "set_id").withColumn(
        "crowd", least("crowd", "joined")
    )
    return scratch.keep(assigned.drop("joined", "shared"))


def _is_leaf_bucket(depth: int, search: PathSearch) -> Column:
    """Check whether a bucket is small, dense, or a near-duplicate of another run's dense bucket.

    A near-duplicate has the same anchor, at most twice as many members, and a mean similarity of at
    least half the threshold. Each window partition is bounded by the anchor set's bucket count.
    """
    size = col("members")
    similarity = col("similarity")
    is_small = size <= search.bucket_size
    if depth == 0:
        return is_small
    if depth == MAX_DEPTH - 1:
        return lit(True)
    is_dense = ~is_small & (similarity >= _NEAR_MATCH_RATIO * search.threshold)
    cluster_size = F.max(when(is_dense, size).otherwise(0)).over(
        Window.partitionBy("anchor")
    )
    return (
        is_small
        | is_dense
        | ((size <= 2 * cluster_size) & (similarity >= search.threshold / 2))
    )


def _mean_similarity(sampled_members: Column) -> Column:
    """Estimate mean sketch similarity from random pairs of members; return 0 if there are too few.

    Members of the same cluster count as identical: they will be compared anyway, so separating
    them saves no work.
    """

    def count_matches(left: Column, right: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            return substring(left["sketch"], pos, 1) == substring(
                right["sketch"], pos, 1
            )

        num_matches = F.size(F.filter(sequence(lit(1), lit(SAMPLES)), matches_at))
        return when(left["crowd"] == right["crowd"], SAMPLES).otherwise(num_matches)

    shuffled = sort_array(sampled_members)
    pairs = F.size(sampled_members) - 1
    matches = zip_with(
        F.slice(shuffled, 1, pairs), F.slice(shuffled, 2, pairs), count_matches
    )
    total = aggregate(matches, lit(0), lambda acc, x: acc + x)
    return when(pairs >= _BUCKET_SAMPLE_SIZE // 3, total / (SAMPLES * pairs)).otherwise(
        0.0
    )


def _groups(leaves: DataFrame, search: PathSearch) -> DataFrame:
    """Emit each large bucket as one group and split small buckets into groups of similar sets."""
    min_matches = search.least_agreement

    def compare_batches(batches):
        for batch in _align_batches_to_buckets(batches):
            yield _compare_all_sketches(batch, min_matches)

    is_small = col("members") <= search.bucket_size
    small_buckets = leaves.filter(is_small).select("path", "set_id", "sketch")
    small_buckets = small_buckets.repartition("path").sortWithinPartitions(
        "path", "set_id"
    )
    large_buckets = leaves.filter(~is_small).select("path", "set_id", "anchor")
    return (
        small_buckets.mapInArrow(compare_batches, _GROUPS_SCHEMA)
        .distinct()
        .union(large_buckets)
    )


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by path so that no bucket spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = group_offsets(batch["path"].to_numpy())[-2]
        yield batch.slice(0, last_bucket_start)
        pending = [batch.slice(last_bucket_start)]
    yield from pending


def _compare_all_sketches(batch: pa.RecordBatch, min_matches: int) -> pa.RecordBatch:
    """Compare sketches pairwise in each bucket. Group ids hash the members, not the bucket."""
    ids = batch["set_id"].to_numpy()
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(
        -1, SAMPLES
    )
    similar_pairs = [np.empty((0, 2), np.int64)]
    for start, end in pairwise(group_offsets(batch["path"].to_numpy()).tolist()):
        bucket = sketches[start:end]
        match_counts = (
            (bucket[:, None] == bucket).view(np.uint8).sum(axis=2, dtype=np.uint8)
        )
        similar_pairs.append(start + np.argwhere(match_counts >= min_matches))
    roots = find_local_roots(len(ids), *np.concatenate(similar_pairs).T)
    group_ids = np.zeros(len(ids), np.uint64)
    np.add.at(group_ids, roots, mix64(ids.view(np.uint64) + GOLDEN_RATIO_64))
    has_match = np.bincount(roots)[roots] > 1
    columns = group_ids.view(np.int64)[roots], ids, ids[roots]
    return pa.record_batch(
        [column[has_match] for column in columns], ["group", "set_id", "anchor"]
    )
