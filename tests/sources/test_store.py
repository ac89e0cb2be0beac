"""Tests for the dataset store: replace, append, drop and failure recovery."""

from __future__ import annotations

import re
import shutil
from itertools import combinations, pairwise
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from knotwork import Graph, Store
from knotwork.operators.projection import from_edges
from knotwork.sources import files
from knotwork.sources.layout import Layout, compute_covering_ranges
from knotwork.sources.schemas import SchemaMismatchError
from knotwork.sources.store import ROWS_TABLE, ChangeSet
from tests.support import (
    create_edges_df,
    frame,
    get_physical_plan,
    rows,
    count_scanned_rows,
)


def test_failed_replace_preserves_existing_graph(spark, store):
    store.save_graph("g", from_edges(create_edges_df(spark, [(1, 2)])))
    new_graph = from_edges(create_edges_df(spark, [(3, 4)]))
    with pytest.raises(PySparkException, match="stopped"):
        store.save_graph(
            "g",
            Graph(
                new_graph.nodes,
                new_graph.edges.filter("raise_error('stopped') IS NULL"),
            ),
        )
    reloaded = Store(spark, store.root).load_graph("g")
    assert (rows(reloaded.nodes), rows(reloaded.edges)) == (
        [(1,), (2,)],
        [(1, 2, None)],
    )


def test_reads_latest_version_after_many_commits(spark, store):
    for count in range(1, 11):
        store.commit(
            "log",
            ChangeSet(append={ROWS_TABLE: spark.range(1)}),
            batch=("ticks", count),
        )
        assert (store.row_counts("log"), store.last_batch("log", "ticks")) == (
            {ROWS_TABLE: count},
            count,
        )
    store.compact("log")
    assert (store.read("log").count(), store.last_batch("log", "ticks")) == (10, 10)
    assert len({Path(file).parent for file in store.read("log").inputFiles()}) == 1


def test_append_rejects_schema_mismatch(spark, store):
    store.write("log", spark.range(1))
    with pytest.raises(SchemaMismatchError, match="id:string"):
        store.commit(
            "log",
            ChangeSet(
                append={ROWS_TABLE: spark.range(1).selectExpr("string(id) AS id")}
            ),
        )


def test_drop_removes_dataset_and_allows_name_reuse(spark, store):
    store.drop("t")
    store.write("t", spark.range(2))
    store.drop("t")
    assert not store.exists("t")
    with pytest.raises(KeyError):
        store.read("t")
    assert rows(store.write("t", spark.range(1))) == [(0,)]


def test_replace_and_drop_delete_files_written_by_current_run(spark, store):
    for dst in range(1, 4):
        graph = from_edges(create_edges_df(spark, [(0, dst)]))
        Store(spark, store.root).save_graph("g", graph)
    assert len(list(Path(store.root).glob("g/*-*"))) == 2
    Store(spark, store.root).drop("g")
    assert not list(Path(store.root).rglob("*.parquet"))


def test_unused_folders_from_other_runs_are_listed_but_not_deleted(
    spark, store, tmp_path
):
    store.write("t", spark.range(1))
    root = shutil.copytree(store.root, tmp_path / "from_another_run")
    [old_folder], new_store = root.glob("t/rows-*"), Store(spark, str(root))
    (root / "t" / "notes").mkdir()
    assert new_store.unused_folders() == []
    new_store.write("t", spark.range(2))
    new_store.drop("t")
    assert new_store.unused_folders() == [str(old_folder)]
    assert {path.name for path in root.glob("t/*")} == {
        "manifests",
        "notes",
        old_folder.name,
    }


def test_upsert_keeps_latest_version_and_compaction_preserves_base_files(spark, store):
    layouts = {ROWS_TABLE: Layout(["id"], unique_key=["id"], sequence="version")}
    for version, num_rows in ((1, 100), (4, 2), (2, 3), (3, 1)):
        updates = spark.range(num_rows).selectExpr("id", f"{version} AS version")
        store.commit("t", ChangeSet(append={ROWS_TABLE: updates}, layouts=layouts))
        if version == 1:
            base_files = set(store.read("t").inputFiles())
    expected = [(0, 4), (1, 4), (2, 2), *((n, 1) for n in range(3, 100))]
    assert (rows(store.read("t")), store.row_counts("t")) == (
        expected,
        {ROWS_TABLE: 100},
    )
    store.compact("t", max_folders=2)
    assert len(set(store.read("t").inputFiles()) ^ base_files) == 1
    assert rows(store.read("t")) == expected
    assert (
        rows(store.find("t", ROWS_TABLE, spark.range(1, 4), like=updates))
        == expected[1:4]
    )


def corrupt_files(store: Store, partition: str) -> None:
    """Overwrite a partition's Parquet files with invalid bytes so that any read of them fails."""
    assert (paths := list(Path(store.root).rglob(f"*=-{partition}/*.parquet")))
    for file in paths:
        file.write_bytes(b"spoilt")


def test_edge_type_filter_prunes_partitions(spark, store):
    edges = [
        (n, n, edge_type)
        for n, edge_type in enumerate(["PAYS", "USES", "", None, "a/b é%20", "007"])
    ]
    graph = store.save_graph(
        "g", from_edges(frame(spark, edges, "src INT, dst INT, type STRING"))
    )
    assert rows(graph.edges) == edges
    corrupt_files(store, "USES")
    assert rows(graph.typed("PAYS", "")) == [edges[0], edges[2]]
    assert re.search(
        r"PartitionFilters: \[[^\]]", get_physical_plan(graph.typed("PAYS"))
    )


def test_large_lookup_uses_dynamic_partition_pruning(spark, store):
    layouts = {ROWS_TABLE: Layout(["id"], partition="string(id div 10000)")}
    for start in range(2):
        store.commit(
            "t",
            ChangeSet(
                append={ROWS_TABLE: spark.range(start, 30_000, 2)}, layouts=layouts
            ),
        )
    corrupt_files(store, "1")
    keys = spark.range(9_000).union(spark.range(25_000, 35_000))
    matches = store.find("t", ROWS_TABLE, keys, like=keys)
    assert matches.count() == 14_000
    assert (
        get_physical_plan(matches).count("PartitionFilters: [dynamicpruningexpression")
        == 2
    )


def test_partitioned_lookup_handles_null_keys_and_empty_key_set(spark, store):
    df = frame(spark, zip([None, "", "a/b", "other"]), "id STRING")
    store.commit(
        "t",
        ChangeSet(
            {ROWS_TABLE: df}, layouts={ROWS_TABLE: Layout(["id"], partition="id")}
        ),
    )
    corrupt_files(store, "other")
    for keys in ([None, "", "a/b"], []):
        matches = store.find(
            "t", ROWS_TABLE, frame(spark, zip(keys), "id STRING"), like=df
        )
        assert rows(matches) == list(zip(keys))


def test_sparse_key_lookup_skips_parquet_pages(spark, store):
    num_rows = 2_000_000
    store.commit(
        "t",
        ChangeSet(
            {ROWS_TABLE: spark.range(num_rows)}, layouts={ROWS_TABLE: Layout(["id"])}
        ),
    )
    keys = spark.range(0, num_rows, num_rows // 25)
    matches = store.find("t", ROWS_TABLE, keys, like=keys)
    assert rows(matches) == rows(keys)
    assert count_scanned_rows(matches) < num_rows / 3


@given(st.sets(st.integers(0, 40), max_size=9), st.integers(1, 4))
def test_covering_ranges_are_minimal(keys, max_ranges):
    ranges = compute_covering_ranges(keys, max_ranges)
    sorted_keys = sorted(keys)
    covered = {n for low, high in ranges for n in range(low, high + 1)}
    assert len(ranges) <= max_ranges and keys <= covered
    for splits in (
        combinations(range(1, len(sorted_keys)), max_ranges - 1) if sorted_keys else ()
    ):
        bounds = pairwise([0, *splits, len(sorted_keys)])
        assert len(covered) <= sum(
            sorted_keys[stop - 1] - sorted_keys[start] + 1 for start, stop in bounds
        )


@pytest.mark.parametrize("name", ["", "..", "a/b", "_checkpoints", "*"])
def test_rejects_unsafe_dataset_names(spark, store, name):
    with pytest.raises(ValueError, match="no valid name"):
        store.write(name, spark.range(1))


def test_change_sets_for_same_table_cannot_be_combined(spark):
    with pytest.raises(ValueError, match="rows"):
        ChangeSet(replace={ROWS_TABLE: spark.range(1)}) | ChangeSet(
            append={ROWS_TABLE: spark.range(1)}
        )


def test_published_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "1.json")
    files.publish_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, path, "second")
    assert files.read_text(spark, path) == "première"
