"""Self-join documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so any number of duplicates costs one row.
2. Find candidate groups of similar sets with ``chosen_path``.
3. In large near-duplicate clusters, use ``dense_cores`` to prove that most members match each
   other, then count their links with a single aggregation.
4. Compare all remaining pairs exactly, in tiles of bounded size. Each tile emits per-set link
   counts and enough edges to preserve connectivity, rather than every matching pair.
5. Compute the connected components of those edges to get the similarity classes.

Candidate groups from different runs overlap, but each pair must be counted only once. Each set is
therefore assigned a primary cluster (``home``), the minimum id it is grouped with, and is compared
against the primary clusters of its candidates (``host``). Two sets are compared only under their
pair of primary clusters, in exactly one tile. A cluster of n texts with r outside its dense core
takes O(n * (r + 1)) time, distributed across all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from gaugeworks.llm.arrays import binary_column, list_column, mix64, row_sums
from gaugeworks.llm.chosen_path import SAMPLES, PathSearch, candidate_groups
from gaugeworks.llm.components import find_component_roots, find_local_roots
from gaugeworks.llm.dense_cores import find_core_members
from gaugeworks.llm.shingles import intersection_sizes, minhash_signatures, shingle_sets
from gaugeworks.llm.tasks import (
    prefilter_by_keys,
    clean_text_column,
    unique_column_name,
    with_computed_columns,
)
from gaugeworks.session import checkpoint_reliably
from gaugeworks.sources.scratch import ScratchSpace

_FINGERPRINT = ["sum", "mixed_sum"]
_SHINGLES_PER_TILE_SIDE = 1 << 19


def similarity_classes(
    docs: DataFrame,
    search: PathSearch = PathSearch(),
    shingle_words: int = 5,
    tile_side: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return one (doc_id, class_id, n_links) row per document.

    Two documents are linked if the Jaccard similarity of their full ``text`` shingles is at least
    ``search.threshold``. ``n_links`` counts a document's matches, including exact duplicates, and
    ``class_id`` is the minimum ``doc_id`` in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as
    one shingle; a null or blank text has no links. Rows with a null ``doc_id`` are dropped. Rows
    with the same ``doc_id`` are deduplicated, keeping the text with the lowest ``xxhash64``. Other
    columns are ignored, and empty input produces an empty result.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        clean_text_column(),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.keep(_compute_signatures(texts, shingle_words))
        members = signatures.groupBy("doc_id").agg(
            *(
                min_by(name, "version").alias(name)
                for name in ("version", "size", *_FINGERPRINT)
            )
        )
        members = scratch.keep(members)
        sets = scratch.keep(_distinct_sets(members, signatures))

        assignments = _assign_candidate_clusters(
            candidate_groups(sets, search, scratch), sets, scratch
        )
        texts = texts.withColumnRenamed("doc_id", "set_id")
        oversized_clusters = _split_oversized_clusters(
            assignments, texts, tile_side, scratch
        )
        if oversized_clusters is not None:
            core_members = find_core_members(
                oversized_clusters, shingle_words, search.threshold
            )
            assignments = scratch.keep(_with_core_flag(assignments, core_members))
            scratch.keep(_links_within_cores(assignments, scratch), "links")
        tiles = _build_tiles(assignments, texts, tile_side, scratch)
        links = scratch.keep(_compared(tiles, shingle_words, search.threshold), "links")
        edges = links.filter("root != set_id").select(
            col("set_id").alias("node"), "root"
        )
        roots = find_component_roots(edges, scratch).withColumnRenamed("node", "set_id")

        match_counts = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
        classes = sets.join(match_counts, "set_id", "left").join(
            roots, "set_id", "left"
        )
        n_links = col("copies") - 1 + coalesce("partners", lit(0))
        return checkpoint_reliably(
            members.join(classes, _FINGERPRINT, "left").select(
                "doc_id",
                coalesce("root", "set_id", "doc_id").alias("class_id"),
                coalesce(n_links, lit(0)).alias("n_links"),
            )
        )


def keep_one_per_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Deduplicate to one row per class, keeping the lowest ``doc_id`` and all of its columns.

    Rows with a null ``doc_id`` have no class and are always kept.
    """
    canonical_ids = classes.filter("doc_id = class_id").select("doc_id")
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    ranked = docs.join(canonical_ids, "doc_id", "left_semi").withColumn(
        rank_col, row_number().over(window)
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .drop(rank_col)
        .unionByName(docs.filter("doc_id IS NULL"))
    )


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace each text with its shingle set size, 128-bit fingerprint and MinHash signature."""

    def compute_batch_signatures(batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, shingle_words)
        minhashes = minhash_signatures(shingles, offsets, SAMPLES).ravel()
        signature_offsets = SAMPLES * np.arange(len(offsets))
        return [
            np.diff(offsets),
            row_sums(shingles, offsets).view(np.int64),
            row_sums(mix64(shingles), offsets).view(np.int64),
            list_column(minhashes.view(np.int32), signature_offsets),
            binary_column(
                mix64(minhashes.astype(np.uint64)).astype(np.uint8), signature_offsets
            ),
        ]

    schema = "size long, sum long, mixed_sum long, tokens array<int>, sketch binary"
    return with_computed_columns(
        texts, col("text"), compute_batch_signatures, schema
    ).drop("text")


def _distinct_sets(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return distinct non-empty shingle sets and their document counts, keyed by lowest doc id."""
    canonical_docs = (
        members.filter("size > 0")
        .groupBy(*_FINGERPRINT)
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("version", "doc_id").alias("version"),
            count("*").alias("copies"),
        )
    )
    join_keys = ["doc_id", "version"]
    sets = signatures.join(
        canonical_docs.drop(*_FINGERPRINT), join_keys
    ).dropDuplicates(join_keys)
    return sets.withColumnRenamed("doc_id", "set_id")


def _assign_candidate_clusters(
    groups: DataFrame, sets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign each grouped set a primary cluster (``home``) and clusters to search (``host``)."""
    primary_clusters = groups.groupBy("set_id").agg(F.min("anchor").alias("home"))
    group_members = scratch.keep(
        groups.join(primary_clusters, "set_id").select("group", "set_id", "home")
    )
    candidate_clusters = group_members.select(
        "group", col("home").alias("host")
    ).distinct()
    assignments = (
        group_members.join(candidate_clusters, "group")
        .select("set_id", "home", "host")
        .distinct()
    )
    assignments = assignments.join(
        sets.select("set_id", "version", "size", "copies"), "set_id"
    )
    return scratch.keep(assignments.withColumn("in_core", lit(False)))


def _required_cell_count(members: Column, tile_side: int) -> Column:
    """Return an aggregate for how many bounded-size cells the rows matching ``members`` need."""
    n_shingles = F.sum(when(members, col("size")))
    return ceil(
        greatest(count_if(members) / tile_side, n_shingles / _SHINGLES_PER_TILE_SIDE)
    )


def _cell_of(set_id: str, n_cells: Column) -> Column:
    return pmod(xxhash64(set_id), n_cells)


def _with_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    return assignments.join(
        prefilter_by_keys(texts, assignments, "set_id"), ["set_id", "version"]
    )


def _split_oversized_clusters(
    assignments: DataFrame, texts: DataFrame, tile_side: int, scratch: ScratchSpace
) -> DataFrame | None:
    """Partition the texts of clusters larger than one tile into cells; return None if all fit."""
    primary_assignments = assignments.filter("home = host")
    clusters = primary_assignments.groupBy("home").agg(
        _required_cell_count(lit(True), tile_side).alias("cells"),
        F.min("set_id").alias("least"),
    )
    oversized_clusters = scratch.keep(clusters.filter("cells > 1"))
    if oversized_clusters.isEmpty():
        return None
    members = _with_texts(primary_assignments.join(oversized_clusters, "home"), texts)
    cell, sample_cell = (_cell_of(name, col("cells")) for name in ("set_id", "least"))
    return scratch.keep(
        members.dropDuplicates(["set_id", "version"]).select(
            "set_id",
            "text",
            "home",
            "cells",
            cell.alias("cell"),
            sample_cell.alias("sample_cell"),
        )
    )


def _with_core_flag(assignments: DataFrame, core_members: DataFrame) -> DataFrame:
    """Set ``in_core`` only in a set's primary cluster; cross-cluster pairs still need comparing."""
    flagged = assignments.join(
        core_members.withColumn("near", lit(True)), "set_id", "left"
    )
    return flagged.withColumn("in_core", expr("near IS TRUE AND home = host")).drop(
        "near"
    )


def _links_within_cores(assignments: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute (set_id, partners, root) within each dense core without pairwise comparisons."""
    members = assignments.filter("in_core")
    cores = members.groupBy("home").agg(
        F.sum("copies").alias("all"), F.min("set_id").alias("root")
    )
    match_count = col("all") - col("copies")
    return members.join(scratch.keep(cores), "home").select(
        "set_id", match_count.alias("partners"), "root"
    )


def _build_tiles(
    assignments: DataFrame, texts: DataFrame, tile_side: int, scratch: ScratchSpace
) -> DataFrame:
    """Partition both sides of each cluster pair into cells and replicate texts to their tiles.

    Core cells are numbered first on each side and are not paired with each other.
    """
    in_core = col("in_core")
    core_cells = col("core_cells")
    n_core = _required_cell_count(in_core, tile_side)
    n_non_core = _required_cell_count(~in_core, tile_side)
    cell_counts = assignments.groupBy("home", "host").agg(
        n_core.alias("core_cells"), (n_core + n_non_core).alias("cells")
    )
    cell_counts = scratch.keep(cell_counts)
    other_cell_counts = cell_counts.drop("core_cells").toDF(
        "host", "home", "host_cells"
    )
    comparisons = (
        assignments.join(
            cell_counts.join(other_cell_counts, ["home", "host"]), ["home", "host"]
        )
        .withColumn("first_cell", when(in_core, core_cells).otherwise(0))
        .filter("first_cell < host_cells")
    )
    non_core_cell = core_cells + _cell_of("set_id", col("cells") - core_cells)
    cell_index = when(in_core, _cell_of("set_id", core_cells)).otherwise(non_core_cell)
    own_cell = xxhash64("home", cell_index)
    other_cell = xxhash64("host", "host_cell")
    return (
        _with_texts(scratch.keep(comparisons), texts)
        .withColumn("host_cell", explode(sequence("first_cell", col("host_cells") - 1)))
        .select(
            least(own_cell, other_cell).alias("left"),
            greatest(own_cell, other_cell).alias("right"),
            own_cell.alias("cell"),
            "set_id",
            "copies",
            "text",
        )
    )


def _compared(tiles: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return each linked set's matching document count and lowest connected set id, per tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        set_ids, unique_indices = np.unique(
            tile["set_id"].to_numpy(), return_index=True
        )
        tile = tile.take(unique_indices)
        cells = tile["cell"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = (
            np.flatnonzero(cells == tile[side][0].as_py()) for side in ("left", "right")
        )
        shingles, offsets = shingle_sets(tile["text"], shingle_words)
        sizes = np.diff(offsets)
        intersections = intersection_sizes(shingles, offsets, left, right)
        is_match = (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= threshold
        )
        if tile["left"][0] == tile["right"][0]:
            is_match = np.triu(is_match, 1)

        match_counts = np.zeros(len(set_ids), np.int64)
        match_counts[left] += is_match @ copies[right]
        match_counts[right] += copies[left] @ is_match
        row, column = np.nonzero(is_match)
        roots = set_ids[find_local_roots(len(set_ids), left[row], right[column])]
        return pa.table(
            {"set_id": set_ids, "partners": match_counts, "root": roots}
        ).filter(match_counts > 0)

    return tiles.groupBy("left", "right").applyInArrow(
        compare_tile, "set_id long, partners long, root long"
    )
