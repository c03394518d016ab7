"""Parquet tables that support concurrent reads and idempotent batch writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from typing import Any, Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, pmod, substring_index
from pyspark.sql.types import StructType

from gaugeworks.functions.times import window_start
from gaugeworks.operators.merges import MergeRule, last_by_key
from gaugeworks.sources.folders import (
    COMMIT_COLUMN,
    BatchId,
    Commit,
    CommitConflict,
    CommitLog,
    Folder,
)

# Retention period for the files of a superseded version, so in-flight reads can finish.
READER_GRACE_SECONDS = 900


class Sink(Protocol):
    """A readable sink with exactly-once batch writes."""

    def write(self, df: DataFrame, batch_id: BatchId) -> None: ...

    def read(self) -> DataFrame: ...

    def exists(self) -> bool: ...


class _FileTable:
    def __init__(
        self, root: Folder, partition_by: Sequence[str] = (), file_format="parquet"
    ):
        self.root = root
        self.commits = CommitLog(root)
        self._partition_by = list(partition_by)
        self._format = file_format

    def exists(self) -> bool:
        return bool(self.commits.numbers())

    def _latest(self) -> Commit:
        commit = self.commits.latest()
        if commit is None:
            raise FileNotFoundError(f"nothing has been written to {self.root.path}")
        return commit

    def _save(self, df: DataFrame, folder: Folder) -> dict[str, Any]:
        if self._partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *self._partition_by)
        df.write.save(folder.path, format=self._format, partitionBy=self._partition_by)
        return {"schema": df.schema.jsonValue()}

    def _scan(
        self, commit: Commit, folders: Sequence[Folder], *extra_columns: str
    ) -> DataFrame:
        schema = StructType.fromJson(commit.note["schema"])
        columns = [*schema.names, *extra_columns]
        for name in dict.fromkeys([COMMIT_COLUMN, *extra_columns]):
            schema.add(name, "long")
        paths = [folder.path for folder in folders]
        df = self.root.spark.read.load(
            paths, self._format, schema, basePath=self.root.path
        )
        df = exclude_files(df, commit.note.get("retired", []))
        return df.selectExpr(*(f"`{name}`" for name in columns))


class AppendTable(_FileTable):
    """An append-mode table, stored as plain Parquet that can also be read as a stream."""

    def write(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        self.commits.add(
            lambda dest, prev: {**self._carried(prev), **self._save(df, dest)}, batch_id
        )

    def read(self) -> DataFrame:
        return self._scan(self._latest(), [self.root])

    def read_last_write(self) -> DataFrame:
        commit = self._latest()
        return self._scan(commit, [commit.folder])

    def remove(self, condition: Column) -> None:
        """Atomically delete rows matching ``condition``. Nothing is written if no rows match.

        Only files containing a matching row are removed, and their remaining rows are rewritten.
        Removed files are deleted if this instance wrote them, else left on disk as ``superseded``.
        """
        df = self.read().withColumn("_file", _relative_file_path())
        files = [
            row[0] for row in df.filter(condition).select("_file").distinct().collect()
        ]
        if not files:
            return
        retained_df = df.filter(
            col("_file").isin(files) & ~condition.eqNullSafe(True)
        ).drop("_file")
        metadata = {"retired": [*self._retired_on_disk(), *files]}
        self.commits.add(
            lambda dest, prev: {
                **self._carried(prev),
                **self._save(retained_df, dest),
                **metadata,
            }
        )
        for name in files:
            commit_number, _, relative_path = unquote(name).partition("/")
            self.commits.discard_own_file(int(commit_number), relative_path)

    def superseded(self) -> list[str]:
        """List files from earlier runs that are no longer part of the table."""
        return [self._file(name).path for name in self._retired_on_disk()]

    def _carried(self, previous: Commit | None) -> dict[str, Any]:
        """Return the metadata a new commit inherits from the previous one."""
        return {"retired": previous.note.get("retired", []) if previous else []}

    def _retired_on_disk(self) -> list[str]:
        return [
            name for name in list_removed_files(self.root) if self._file(name).exists()
        ]

    def _file(self, name: str) -> Folder:
        return self.root / f"{COMMIT_COLUMN}={unquote(name)}"


class RangePartitionedTable(AppendTable):
    """An append table partitioned by fixed-width ranges of an integer column, such as hours.

    Ranges map to partitions modulo ``SLOTS``, so outliers can't create unbounded partitions.
    """

    SLOTS = 512

    def __init__(self, root: Folder, column: str, width: int):
        super().__init__(root)
        self._column, self._width = column, width

    def read_before(
        self, batch_id: BatchId, near: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the rows written before ``batch_id``, or None if there is no earlier write.

        If ``near`` is given, prune the scan to the partitions that its rows map to.
        """
        commit = self.commits.latest()
        num_prior_commits = (
            commit.number + (not commit.holds(batch_id)) if commit else 0
        )
        if not num_prior_commits:
            return None
        predicate = col(COMMIT_COLUMN) < num_prior_commits
        if near is not None:
            slots = near.select(self._slot()).distinct().collect()
            predicate &= col("slot").isin([slot for (slot,) in slots])
        df = self._scan(commit, [self.root], COMMIT_COLUMN, "slot")
        return df.filter(predicate).drop(COMMIT_COLUMN, "slot")

    def _slot(self) -> Column:
        range_id = call_function(
            "div", window_start(self._column, self._width), lit(self._width)
        )
        return pmod(range_id, lit(self.SLOTS))

    def _save(self, df: DataFrame, folder: Folder) -> dict[str, Any]:
        df.withColumn("slot", self._slot()).write.parquet(
            folder.path, partitionBy="slot"
        )
        return {"schema": df.schema.jsonValue()}


class SnapshotTable(_FileTable):
    """A table that is overwritten atomically. Readers see the old or new version, never a mix."""

    def write(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        commit = self.commits.add(lambda folder, _: self._save(df, folder), batch_id)
        self.commits.discard_own([commit.number], READER_GRACE_SECONDS)

    def purge(self) -> None:
        """Delete this instance's superseded versions now, skipping the reader grace period."""
        self.commits.discard_own([self._latest().number])

    def read(self) -> DataFrame:
        commit = self._latest()
        return self._scan(commit, [commit.folder])

    def superseded(self) -> list[str]:
        """List folders from earlier runs that are no longer part of the table."""
        return [
            self.commits.folder(number).path for number in self.commits.numbers()[:-1]
        ]


class MergeOnReadTable(_FileTable):
    """A table with one row per key, stored as a base part plus deltas that are merged on read.

    Write cost scales with batch size, not table size. The table is compacted after
    ``MERGE_AFTER`` parts. Keys must be non-null and unique within each write.
    """

    MERGE_AFTER = 64

    def __init__(self, root: Folder, rule: MergeRule):
        super().__init__(root)
        self._rule = rule
        self._keys = list(rule.keys)

    def write(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        previous = self.commits.latest()
        if previous and batch_id and previous.holds(batch_id):
            return
        if previous and len(self._parts(previous)) >= self.MERGE_AFTER:
            self._add_part(self.read(), in_place_of=previous)
        commit = self._add_part(df, batch_id)
        self.commits.discard_own(self._parts(commit), READER_GRACE_SECONDS)

    def read(self) -> DataFrame:
        commit = self._latest()
        return self._read_parts(commit, self._parts(commit)).filter(self._rule.shown)

    def read_before(self, batch_id: BatchId) -> DataFrame | None:
        """Read the table, excluding ``batch_id`` if it was written last; None if no parts remain."""
        commit = self.commits.latest()
        if commit is None:
            return None
        parts = (
            self._parts(commit)[:-1] if commit.holds(batch_id) else self._parts(commit)
        )
        return self._read_parts(commit, parts) if parts else None

    def superseded(self) -> list[str]:
        """List folders that are no longer part of the table."""
        active = self._parts(self._latest())
        return [
            self.commits.folder(n).path
            for n in self.commits.numbers()
            if n not in active
        ]

    @staticmethod
    def _parts(commit: Commit) -> list[int]:
        return list(range(commit.note["first_part"], commit.number + 1))

    def _read_parts(self, commit: Commit, parts: Sequence[int]) -> DataFrame:
        base_folder, *delta_folders = [self.commits.folder(part) for part in parts]
        if not delta_folders:
            return self._scan(commit, [base_folder])
        # The base is usually much larger than the deltas. Merging only the updated keys avoids
        # shuffling the base when the deltas are small enough for Spark to broadcast.
        base_df = self._scan(commit, [base_folder], COMMIT_COLUMN)
        delta_df = self._scan(commit, delta_folders, COMMIT_COLUMN)
        columns = base_df.columns[:-1]
        changed_keys_df = delta_df.select(*self._keys)
        # Deltas written before ``replacing`` was enabled must still be compared with the base.
        if self._rule.replacing and self.commits.get(parts[1]).note["rule"].get(
            "replacing"
        ):
            merged_df = (
                delta_df if len(delta_folders) == 1 else self._rule.apply(delta_df)
            )
        else:
            matched_df = base_df.join(changed_keys_df, self._keys, "left_semi")
            merged_df = self._rule.apply(matched_df.unionByName(delta_df))
        unchanged_df = base_df.join(changed_keys_df, self._keys, "left_anti")
        return unchanged_df.select(*columns).unionByName(merged_df.select(*columns))

    def _add_part(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        in_place_of: Commit | None = None,
    ) -> Commit:
        def write_part(folder: Folder, previous: Commit | None) -> dict[str, Any]:
            first_part = previous.note["first_part"] if previous else 0
            if in_place_of:
                if previous.number != in_place_of.number:
                    raise CommitConflict(
                        f"{self.root.path} was written while it was merged"
                    )
                first_part = previous.number + 1
            metadata = {"first_part": first_part, "rule": asdict(self._rule)}
            return {**self._save(df, folder), **metadata}

        return self.commits.add(write_part, batch_id)


class UpsertTable(MergeOnReadTable):
    """A table whose writes upsert rows by key.

    With a ``version`` column, the highest version wins regardless of write order, and a write
    may contain duplicate keys. Otherwise the last write wins. Set ``replacing`` if a key's
    version never decreases, which saves one scan per read.
    """

    def __init__(
        self,
        root: Folder,
        keys: Sequence[str],
        version: str | None = None,
        replacing: bool = False,
    ):
        order_by = [version, COMMIT_COLUMN] if version else [COMMIT_COLUMN]
        super().__init__(root, MergeRule(keys, last_by=order_by, replacing=replacing))
        self._version = version

    def write(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        if self._version:
            df = last_by_key(df, self._keys, [self._version])
        super().write(df, batch_id)

    def load(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Like ``write``, but skip the deduplication shuffle. Keys must already be unique."""
        super().write(df, batch_id)


def open_versioned_table(root: Folder) -> SnapshotTable | MergeOnReadTable:
    """Open ``root`` as a snapshot or merge-on-read table, based on its latest commit metadata."""
    commit = CommitLog(root).latest()
    if commit and "rule" in commit.note:
        return MergeOnReadTable(root, MergeRule(**commit.note["rule"]))
    return SnapshotTable(root)


def list_removed_files(root: Folder) -> list[str]:
    """List the files that ``AppendTable.remove`` has removed from the table at ``root``."""
    commit = CommitLog(root).latest()
    return commit.note.get("retired", []) if commit else []


def exclude_files(df: DataFrame, removed_files: Sequence[str]) -> DataFrame:
    """Filter a file scan so that ``removed_files`` are never opened."""
    return (
        df.filter(~_relative_file_path().isin(*removed_files)) if removed_files else df
    )


def _relative_file_path() -> Column:
    """Return each row's file path starting at the commit number, so the table is relocatable."""
    return substring_index("_metadata.file_path", f"{COMMIT_COLUMN}=", -1)
