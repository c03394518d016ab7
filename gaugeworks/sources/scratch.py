"""Intermediate tables stored in the shared checkpoint directory."""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.session import settings, get_checkpoint_dir
from gaugeworks.sources.folders import Folder

# Upstream shuffle files are unused once a table is written, so free their disk space immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under ``spark.checkpoint.dir``."""
    return Folder(spark, get_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A temporary folder for intermediate results, deleted when the ``with`` block exits.

    Materializing a step here truncates its lineage, so only the current step is recomputed after
    executor loss. Use ``session.checkpoint_reliably`` for results that must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_folder(spark, "scratch")
        self._steps = count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._folder._remove()

    def keep(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``df`` as Parquet and read the table back. Reusing a name appends to that table."""
        path = (self._folder / (name or f"step-{next(self._steps)}")).path
        with settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.mode("append").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
