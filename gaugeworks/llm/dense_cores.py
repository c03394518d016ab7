"""Find the core of a near-duplicate cluster: a clique identified without pairwise comparison.

Take any set of size c as the centre. If two sets are missing m1 and m2 of its shingles and have e1
and e2 extra ones, their intersection is at least c - m1 - m2 and their union at most c + e1 + e2.
Their Jaccard similarity therefore reaches t whenever each satisfies m + t * e < (1 - t) * c / 2,
which can be checked independently per set. The centre consists of the majority shingles of one
cell; a poor centre shrinks the core but never causes false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from gaugeworks.llm.arrays import (
    HashIndex,
    list_column,
    lengths_to_offsets,
    to_ragged,
    row_sums,
)
from gaugeworks.llm.shingles import shingle_sets

# Exclude sets exactly on the core boundary so that rounding errors cannot create a match.
_MARGIN = 1 - 1e-9


def find_core_members(
    clusters: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the ``set_id`` of each core member, in time linear in the size of the clusters.

    ``clusters`` has ``set_id``, ``text``, the cluster key ``home``, and the set's ``cell``, one of
    the cluster's ``cells`` partitions of bounded size. The centre is computed from ``sample_cell``.
    """

    def compute_centre(cell: pa.Table) -> pa.Table:
        centre = majority_shingles(*shingle_sets(cell["text"], shingle_words))
        column = list_column(centre.view(np.int64), lengths_to_offsets([len(centre)]))
        return (
            cell.select(["home", "cells"]).slice(0, 1).append_column("centre", column)
        )

    def filter_core_members(cell: pa.Table, centres: pa.Table) -> pa.Table:
        if not len(cell):
            return cell.select(["set_id"])
        centre = to_ragged(centres["centre"])[0].view(np.uint64)
        core_mask = in_core(
            *shingle_sets(cell["text"], shingle_words), centre, threshold
        )
        return cell.select(["set_id"]).filter(core_mask)

    cell_ids = explode(sequence(lit(0), col("cells") - 1))
    centres = (
        clusters.filter("cell = sample_cell")
        .groupBy("home")
        .applyInArrow(compute_centre, "home long, cells long, centre array<long>")
        .select("home", cell_ids.alias("cell"), "centre")
    )
    cells = clusters.select("home", "cell", "set_id", "text").groupBy("home", "cell")
    return cells.cogroup(centres.groupBy("home", "cell")).applyInArrow(
        filter_core_members, "set_id long"
    )


def majority_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    unique_shingles, set_counts = np.unique(shingles, return_counts=True)
    return unique_shingles[2 * set_counts > len(offsets) - 1]


def in_core(
    shingles: np.ndarray, offsets: np.ndarray, centre: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the sets close enough to the centre to guarantee they all match each other."""
    overlap = row_sums(HashIndex(centre).find(shingles) >= 0, offsets, np.int64)
    missing = len(centre) - overlap
    extra = np.diff(offsets) - overlap
    return missing + threshold * extra < _MARGIN * (1 - threshold) * len(centre) / 2
