"""Tests that batch jobs can be rerun after an interruption and leave no temporary data."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest

from knotwork.__main__ import JOBS, main
from knotwork.runtime import CHECKPOINT_DIR
from knotwork.sources import files
from knotwork.sources.store import Store
from tests.support import assert_rows_equal, rows

TABLE_JOBS = [name for name in JOBS if name not in ("plant-readings", "import-csv")]


def content(store: Store) -> dict[tuple, list]:
    names = [directory.name for directory in Path(store.root).iterdir()]
    return {
        (n, table): rows(store.read(n, table))
        for n in names
        for table in store.row_counts(n)
    }


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_rerun_after_interruption_is_idempotent(
    spark, awkward_dir, store, monkeypatch, name
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    checkpoints_before = set(checkpoint_dir.iterdir())
    expected = content(JOBS[name](spark, awkward_dir, store.root))

    commit_counter = count()
    original_publish = files.publish_text

    def flaky_publish(*args) -> None:
        if next(commit_counter) % 2 == 0:
            raise InterruptedError
        original_publish(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", flaky_publish)
        JOBS[name](spark, awkward_dir, store.root)

    actual = content(JOBS[name](spark, awkward_dir, store.root))
    assert actual.keys() == expected.keys()
    for table in expected:
        assert_rows_equal(actual[table], expected[table])
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
    assert store.unused_folders() == []


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_cli_runs_job_on_empty_tables(spark, empty_dir, store, name):
    main([name, empty_dir, store.root])
    assert all(store.exists(directory.name) for directory in Path(store.root).iterdir())
