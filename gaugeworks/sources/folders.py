"""Hadoop file system helpers and a commit log for atomic, idempotent writes."""

from __future__ import annotations

import json
import re
import threading
import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

COMMIT_COLUMN = "commit_no"
_METADATA_FILE = "_note.json"


class Folder:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str, parent: Folder | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self)

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def find_names(self, pattern: str) -> list[str]:
        """Return the entry names matching a regex, which must have no capturing groups."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        # Fetch the listing as one string to avoid a Py4J round trip per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return re.findall(f"/({pattern})[,}}]", listing)

    def sub_folders(self) -> list[str]:
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _rename(self, target: Folder) -> bool:
        return self._file_system.rename(self._hadoop_path, target._hadoop_path)

    def _remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._parent is not None:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class BatchId(NamedTuple):
    """Idempotency key that lets a sink distinguish a retry from a new write.

    Batch numbers increase monotonically per writer. A sink skips any batch at or below that
    writer's last committed number.
    """

    writer: str
    number: int = 0


def generate_writer_id(job_name: str) -> str:
    """Generate a unique writer ID for a job whose batch numbers start at 0.

    If the job's checkpoint is reset, the new ID stops an existing sink from skipping the new
    batches as duplicates.
    """
    return f"{job_name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Commit:
    """A completed write: its data files and their JSON metadata (``note``)."""

    number: int
    folder: Folder
    note: dict[str, Any]

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether the batch was written by this commit or an earlier one."""
        last_batch_number = self.note["writers"].get(batch_id.writer)
        return last_batch_number is not None and last_batch_number >= batch_id.number


class CommitConflict(RuntimeError):
    """Raised when another process commits to the same folder concurrently. Safe to retry."""


class CommitLog:
    """A log of atomic commits, each stored in a numbered subfolder.

    Files are written to a hidden staging folder, which is then renamed, so failed writes are never
    visible and nothing is overwritten. Requires a file system with atomic directory renames.
    """

    def __init__(self, root: Folder):
        self.root = root
        self._turn = threading.Lock()
        self._made_here: set[int] = set()
        self._unwanted_since: dict[int, float] = {}

    def folder(self, commit_number: int) -> Folder:
        return self.root / f"{COMMIT_COLUMN}={commit_number}"

    def numbers(self) -> list[int]:
        names = self.root.find_names(rf"{COMMIT_COLUMN}=\d+")
        return sorted(int(name.partition("=")[2]) for name in names)

    def get(self, commit_number: int) -> Commit:
        folder = self.folder(commit_number)
        return Commit(commit_number, folder, folder.read_json(_METADATA_FILE))

    def latest(self) -> Commit | None:
        commit_numbers = self.numbers()
        return self.get(commit_numbers[-1]) if commit_numbers else None

    def add(
        self,
        write_fn: Callable[[Folder, Commit | None], dict[str, Any] | None],
        batch_id: BatchId | None = None,
    ) -> Commit:
        """Create a commit unless ``batch_id`` is already committed, and return the latest commit.

        ``write_fn`` receives the staging folder and the previous commit, and returns the commit
        metadata. A lock serializes calls from threads that share this instance.
        """
        with self._turn:
            return self._add(write_fn, batch_id)

    def _add(self, write_fn: Callable, batch_id: BatchId | None) -> Commit:
        previous = self.latest()
        if previous and batch_id and previous.holds(batch_id):
            return previous
        commit_number = previous.number + 1 if previous else 0
        last_batch_by_writer = dict(previous.note["writers"]) if previous else {}
        if batch_id:
            last_batch_by_writer[batch_id.writer] = batch_id.number

        staging_name = f"_writing-{uuid.uuid4().hex}"
        staging = self.root / staging_name
        target = self.folder(commit_number)
        try:
            metadata = {
                **(write_fn(staging, previous) or {}),
                "writers": last_batch_by_writer,
            }
            staging.write_json(_METADATA_FILE, metadata)
            # If the target exists, Hadoop nests the staging folder in it, where it stays hidden.
            if (
                target.exists()
                or not staging._rename(target)
                or (target / staging_name).exists()
            ):
                raise CommitConflict(f"{target.path} was written by another process")
        except Exception:
            staging._remove()
            raise
        self._made_here.add(commit_number)
        return Commit(commit_number, target, metadata)

    def add_note(self, **metadata: Any) -> Commit:
        """Create a metadata-only commit."""
        return self.add(lambda folder, previous: metadata)

    def discard_own(self, keep: Collection[int], grace_seconds: float = 0) -> None:
        """Delete the commits created by this instance, except those in ``keep``.

        A commit is retained for ``grace_seconds`` after the first call that omits it from ``keep``.
        """
        now = time.monotonic()
        for commit_number in self._made_here - set(keep):
            if (
                now - self._unwanted_since.setdefault(commit_number, now)
                >= grace_seconds
            ):
                self.folder(commit_number)._remove()
                self._made_here.remove(commit_number)
                del self._unwanted_since[commit_number]

    def discard_own_file(self, commit_number: int, name: str) -> None:
        """Delete a file from a commit, only if this instance created that commit."""
        if commit_number in self._made_here:
            (self.folder(commit_number) / name)._remove()
