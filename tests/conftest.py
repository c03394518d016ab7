from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from gaugeworks import Workspace
from tests.support.feeding import InputFeeder
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.sessions import create_local_session, force_key_splitting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample() -> Path:
    """Path to the sample tables at the smallest scale factor."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def tables(spark, sample, tmp_path_factory) -> str:
    """Path to a source whose tables each have one file of sample rows and one of edge cases."""
    feeder = InputFeeder(tmp_path_factory.mktemp("tables"))
    for name, rows in EDGE_CASE_ROWS.items():
        feeder.add(name, rows)
        shutil.copyfile(
            sample / f"{name}.parquet", feeder.folder(name) / "sample.parquet"
        )
    return feeder.path


@pytest.fixture
def feed(spark, tmp_path) -> InputFeeder:
    """An empty source that tests populate incrementally."""
    return InputFeeder(tmp_path / "source")


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture
def cut_small_keys():
    with force_key_splitting():
        yield
