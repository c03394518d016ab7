"""Storage for a job's outputs and checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.operators.merges import MergeRule
from gaugeworks.session import get_checkpoint_dir
from gaugeworks.sources.database import DatabaseTable
from gaugeworks.sources.folders import CommitLog, Folder
from gaugeworks.sources.inputs import KAFKA_PREFIX, TOPIC_RECORDS_TABLE
from gaugeworks.sources.kafka import KafkaTopic
from gaugeworks.sources.tables import (
    AppendTable,
    UpsertTable,
    MergeOnReadTable,
    SnapshotTable,
    RangePartitionedTable,
    open_versioned_table,
)
from gaugeworks.sources.topics import FileTopic, open_log


class Workspace:
    """A folder of tables, topics and checkpoints.

    Append tables and topics use the same layout as a source, so one job's workspace can be the
    next job's input. With a ``database`` URL, ``table`` and ``keyed_table`` use that database, with
    string keys of up to ``key_length`` characters. With ``brokers``, topics are written to Kafka.
    If ``path`` is omitted, a new folder is created under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        *,
        database: str | None = None,
        brokers: str | None = None,
        key_length: int = 1_000,
    ):
        self.spark = spark
        self.folder = Folder(
            spark, path or f"{get_checkpoint_dir(spark)}/job-{uuid.uuid4().hex}"
        )
        self.database = database
        self.brokers = brokers
        self._key_length = key_length
        self._commits: dict[str, CommitLog] = {}

    @classmethod
    def of(cls, spark: SparkSession, output: Output) -> Workspace:
        return output if isinstance(output, cls) else cls(spark, output)

    @property
    def topic_source(self) -> str:
        """The source from which this workspace's topics can be consumed."""
        return KAFKA_PREFIX + self.brokers if self.brokers else self.folder.path

    def read(self, name: str) -> DataFrame:
        """Read the current rows of any table in this workspace, whichever session wrote it."""
        if self.database and self.table(name).exists():
            return self.table(name).read()
        append_table = self.files(name)
        if append_table.exists():
            return append_table.read()
        if append_table.root.exists():
            return self.spark.read.parquet(append_table.root.path)
        return open_versioned_table(self.folder / name).read()

    def superseded(self) -> list[str]:
        """List unreferenced files and versions from earlier runs, including those of expired rows.

        They are safe to delete when no job or reader is using the workspace.
        """
        return list(_find_superseded_paths(self.folder))

    def progress(self, job_name: str) -> Folder:
        """Return the folder where a job checkpoints its progress."""
        return self.folder / "progress" / job_name

    def files(self, name: str, partition_by: Sequence[str] = ()) -> AppendTable:
        """Return a file-backed append table, even if a database is configured."""
        return self._own(AppendTable(self.folder / f"{name}.parquet", partition_by))

    def lines(self, name: str) -> AppendTable:
        """Return a text-format append table with one line per ``value``."""
        return AppendTable(self.folder / f"{name}.txt", file_format="text")

    def table(self, name: str) -> AppendTable | DatabaseTable:
        if self.database:
            return DatabaseTable(self.spark, self.database, name)
        return self.files(name)

    def spanned_table(
        self, name: str, column: str, width: int
    ) -> RangePartitionedTable | DatabaseTable:
        """Like ``table``, but intended for range lookups on ``column``."""
        if self.database:
            return DatabaseTable(self.spark, self.database, name)
        return RangePartitionedTable(self.files(name).root, column, width)

    def keyed_table(
        self, name: str, keys: Sequence[str], version: str | None = None
    ) -> UpsertTable | DatabaseTable:
        if self.database:
            return DatabaseTable(
                self.spark,
                self.database,
                name,
                keys,
                version,
                key_length=self._key_length,
            )
        return UpsertTable(self.folder / name, keys, version)

    def merged_table(self, name: str, rule: MergeRule) -> MergeOnReadTable:
        return MergeOnReadTable(self.folder / name, rule)

    def snapshot(self, name: str, partition_by: Sequence[str] = ()) -> SnapshotTable:
        return SnapshotTable(self.folder / name, partition_by)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a snapshot table with ``df`` and read it back."""
        table = self.snapshot(name)
        table.write(df)
        return table.read()

    def export(self, name: str, write_fn: Callable[[Folder], None]) -> Folder:
        """Call ``write_fn`` to write files in any format, and return the newly committed folder."""
        return (
            CommitLog(self.folder / name).add(lambda folder, _: write_fn(folder)).folder
        )

    def topic(self, name: str, partitions: int, headers: str) -> FileTopic | KafkaTopic:
        if self.brokers:
            progress_folder = self.progress(f"sent_to_{name}")
            return KafkaTopic(progress_folder, self.brokers, name, partitions, headers)
        return self._own(
            FileTopic(
                self.files(TOPIC_RECORDS_TABLE).root / name, name, partitions, headers
            )
        )

    def copied_records(self) -> AppendTable:
        """Return the table of topic records copied from other sources with their original offsets."""
        return self._own(
            AppendTable(self.files(TOPIC_RECORDS_TABLE).root / "copied-records")
        )

    def logs(self) -> list[AppendTable]:
        """Return all file-backed topic logs in this workspace."""
        root = self.files(TOPIC_RECORDS_TABLE).root
        log_names = [
            name for name in root.sub_folders() if CommitLog(root / name).numbers()
        ]
        return [self._own(open_log(root / name, name)) for name in log_names]

    def _own(self, table: AppendTable) -> AppendTable:
        """Share one commit log per table, so all instances know which commits this workspace made."""
        table.commits = self._commits.setdefault(table.root.path, table.commits)
        return table


Output = str | Workspace | None


def _find_superseded_paths(folder: Folder, is_append: bool = False) -> Iterator[str]:
    """Yield superseded paths recursively. Append tables and topics are under *.parquet or *.txt."""
    if CommitLog(folder).numbers():
        yield from (
            AppendTable(folder) if is_append else open_versioned_table(folder)
        ).superseded()
        return
    for name in folder.sub_folders():
        yield from _find_superseded_paths(
            folder / name, is_append or name.endswith((".parquet", ".txt"))
        )
