"""Tests for scratch paths, snapshots and concurrent execution."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from knotwork import runtime
from knotwork.runtime import (
    CHECKPOINT_DIR,
    run_concurrently,
    new_scratch_path,
    snapshot,
    snapshot_scope,
)


def get_storage_dir(snap) -> Path:
    return Path(snap.frame.inputFiles()[0].removeprefix("file://")).parent


def test_snapshot_writes_to_checkpoint_dir_and_collects_metrics(spark):
    snap = snapshot(spark.range(10), highest=F.max("id"))
    assert (snap.rows, snap.metrics["highest"], snap.frame.count()) == (10, 9, 10)
    assert get_storage_dir(snap).parent == Path(spark.conf.get(CHECKPOINT_DIR))


def test_snapshot_computes_metrics_from_files_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(runtime, "_EVENT_SECONDS", 0)
    assert snapshot(spark.range(10), highest=F.max("id")).metrics == {
        "rows": 10,
        "highest": 9,
    }


def test_snapshot_scope_deletes_only_its_own_snapshots(spark):
    unscoped = snapshot(spark.range(3))
    with snapshot_scope(spark):
        scoped = [
            snapshot(spark.range(3)),
            *run_concurrently(spark, lambda: snapshot(spark.range(3))),
        ]
    assert [get_storage_dir(snap).exists() for snap in [unscoped, *scoped]] == [
        True,
        False,
        False,
    ]


def test_new_scratch_path_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=sc), "snapshot")


def test_run_concurrently_inherits_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "risk")
    assert run_concurrently(spark, lambda: sc.getLocalProperty("team"), lambda: 2) == [
        "risk",
        2,
    ]
