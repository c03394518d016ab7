"""Spark session setup for tests."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession

from gaugeworks.operators import ordered
from gaugeworks.session import start_session


def create_local_session(tmp_dir: Path) -> SparkSession:
    """Create a local session with an unusual UTC offset, which must not affect any result."""
    spark = start_session(
        "gaugeworks tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return spark


def force_key_splitting():
    """Return a context manager that applies large-input key splitting to small inputs."""
    return patch.multiple(ordered, FEW_ROWS=0, LEAST_ROWS_PER_TASK=1)
