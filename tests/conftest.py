"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from knotwork import runtime
from knotwork.runtime import CHECKPOINT_DIR, TASK_EDGES
from knotwork.session import local_session
from knotwork.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A shared local session, in a non-UTC time zone to catch code that assumes UTC."""
    session = local_session(
        settings={
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def generated_tables(scale_factor: str) -> str:
    """Return the directory of the generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory of generated tables small enough for the brute-force checks."""
    return generated_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Directory of generated tables large enough to measure recall and accuracy."""
    return generated_tables("sf0.1")


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def scratch_store(store: Store, monkeypatch: pytest.MonkeyPatch) -> Store:
    """The store that queries write their reports to, patched in as ``Store.scratch``."""
    monkeypatch.setattr(Store, "scratch", lambda spark: store)
    return store


@pytest.fixture
def snapshots(monkeypatch: pytest.MonkeyPatch) -> list[tuple[list[str], list[int]]]:
    """Record the columns and per-task row counts of every snapshot written during the test."""
    recorded = []
    original_write = runtime.write_measured

    def write_and_record(df, path, **metrics):
        result = original_write(df, path, **metrics)
        row_counts = [
            pq.read_metadata(part_file).num_rows
            for part_file in Path(path).glob("*.parquet")
        ]
        recorded.append((df.columns, row_counts))
        return result

    monkeypatch.setattr(runtime, "write_measured", write_and_record)
    return recorded


@pytest.fixture(params=["inside tasks", "by joins"])
def either_method(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test twice: with defaults, and with a per-task edge limit that larger components exceed."""
    with settings(spark, {TASK_EDGES: 12} if request.param == "by joins" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with nulls, duplicates and extreme values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the generated tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
