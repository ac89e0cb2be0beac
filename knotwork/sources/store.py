"""Store named tables and graphs as Parquet folders with atomic commits.

Overwriting a folder in place loses data if the job fails partway, and cannot update nodes and edges
atomically. Instead, every write goes to a new folder, and a small versioned manifest, written last,
lists the folders that make up the dataset::

    <root>/<name>/<table>-<random>/[<partition>/]part-*.parquet
    <root>/<name>/manifests/<version>.json

A dataset supports a single writer and any number of concurrent readers. A run deletes only the
superseded folders that it wrote itself. Folders from earlier runs are listed but not deleted,
because other readers may still be using them.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from knotwork.graph import Graph
from knotwork.operators.frames import create_literal_df, union_all
from knotwork.operators.merge import get_latest_records
from knotwork.runtime import run_concurrently, new_scratch_path
from knotwork.sources import files
from knotwork.sources.layout import Layout, get_edge_layout
from knotwork.sources.schemas import check_schema

ROWS_TABLE = "rows"
NODES_TABLE = "nodes"
EDGES_TABLE = "edges"

log = logging.getLogger(__name__)

# Folders written by this process, keyed by dataset path.
_owned_folders: dict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class ChangeSet:
    """Changes to a dataset: tables to overwrite, rows to append, and layouts for new tables."""

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    layouts: Mapping[str, Layout] = field(default_factory=dict)

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All DataFrames to write, keyed by table name."""
        return {**self.replace, **self.append}

    def __or__(self, other: ChangeSet) -> ChangeSet:
        if conflicts := self.tables.keys() & other.tables.keys():
            raise ValueError(
                f"Two changes to {sorted(conflicts)} cannot share a commit"
            )
        return ChangeSet(
            {**self.replace, **other.replace},
            {**self.append, **other.append},
            {**self.layouts, **other.layouts},
        )


class Store:
    """Datasets under a root folder. A dataset is one or more tables committed atomically."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared checkpoint folder."""
        return cls(spark, new_scratch_path(spark, "store"))

    def exists(self, name: str) -> bool:
        """Return whether a dataset is saved under ``name``."""
        return bool(self._latest(name)[1]["tables"])

    def row_counts(self, name: str) -> dict[str, int]:
        """Return the row count of each table. Only tables that need deduplication are scanned."""
        tables = self._latest(name)[1]["tables"]
        return {table: self._count(name, entry) for table, entry in tables.items()}

    def row_count(self, name: str, table: str) -> int:
        """Return the row count of a table, or 0 if it does not exist."""
        entry = self._latest(name)[1]["tables"].get(table)
        return self._count(name, entry) if entry else 0

    def last_batch(self, name: str, stream: str) -> int:
        """Return the ID of the last micro-batch committed by ``stream``, or -1 if there is none."""
        return self._latest(name)[1]["batches"].get(stream, -1)

    def read(
        self, name: str, table: str = ROWS_TABLE, *, like: DataFrame | None = None
    ) -> DataFrame:
        """Read a saved table.

        If it does not exist, return an empty DataFrame with the schema of ``like``, or raise
        KeyError if ``like`` is not given.
        """
        entry = self._latest(name)[1]["tables"].get(table)
        if entry is None:
            if like is None:
                raise KeyError(
                    f"{self.root} holds no table {table!r} under the name {name!r}"
                )
            return like.limit(0)
        return self._open(name, entry)

    def find(
        self, name: str, table: str, keys: DataFrame, *, like: DataFrame
    ) -> DataFrame:
        """Return the rows whose lookup key is in ``keys``. Note that ``keys`` is evaluated twice."""
        entry = self._latest(name)[1]["tables"].get(table)
        if not entry or not entry["rows"]:
            return like.limit(0)
        layout = _get_layout(entry)
        lookup_keys = keys.toDF(*layout.lookup_key).distinct()
        return layout.matching(
            self._open(name, entry, layout.pages_of(lookup_keys)), lookup_keys
        )

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a single-table dataset and return the stored table."""
        self.commit(name, ChangeSet({ROWS_TABLE: rows}))
        return self.read(name)

    def write_all(self, **tables: DataFrame) -> None:
        """Overwrite several single-table datasets concurrently."""
        commits = [
            partial(self.commit, name, ChangeSet({ROWS_TABLE: rows}))
            for name, rows in tables.items()
        ]
        run_concurrently(self.spark, *commits)

    def save_graph(self, name: str, graph: Graph) -> Graph:
        """Save a graph, overwriting any dataset with that name, and return the stored graph."""
        tables = {NODES_TABLE: graph.nodes, EDGES_TABLE: graph.edges}
        layouts = {EDGES_TABLE: get_edge_layout(graph.edges)}
        self.commit(name, ChangeSet(tables, layouts=layouts), keep_others=False)
        self.prune(name)
        return self.load_graph(name)

    def load_graph(self, name: str) -> Graph:
        """Load a saved graph. Its edges are the union of all its tables prefixed with ``edges``."""
        tables = self._latest(name)[1]["tables"]
        edge_dfs = [
            self._open(name, entry)
            for table, entry in tables.items()
            if table.startswith(EDGES_TABLE)
        ]
        if NODES_TABLE not in tables or not edge_dfs:
            raise KeyError(f"{self.root} holds no graph under the name {name!r}")
        return Graph(self._open(name, tables[NODES_TABLE]), union_all(edge_dfs))

    def graph_size(self, name: str) -> DataFrame:
        """Return a single row with the ``node_count`` and ``edge_count`` of a saved graph."""
        counts = self.row_counts(name)
        edge_count = sum(
            count for table, count in counts.items() if table.startswith(EDGES_TABLE)
        )
        size = [(counts[NODES_TABLE], edge_count)]
        return create_literal_df(
            self.spark, size, "node_count BIGINT, edge_count BIGINT"
        )

    def drop(self, name: str) -> None:
        """Drop a dataset if it exists."""
        if self.exists(name):
            self.commit(name, ChangeSet(), keep_others=False)
            self.prune(name)

    def commit(
        self,
        name: str,
        changes: ChangeSet,
        *,
        batch: tuple[str, int] | None = None,
        keep_others: bool = True,
    ) -> dict[str, int]:
        """Atomically apply changes to a dataset and return the number of rows written per table.

        ``batch`` is the source stream name and micro-batch ID, recorded in the same commit.
        """
        version, manifest = self._latest(name)
        if not keep_others:
            manifest = _empty_manifest()
        tables = manifest["tables"]
        for table, rows in changes.tables.items():
            if table in tables and table in changes.append:
                check_schema(
                    rows.schema, StructType.fromJson(tables[table]["schema"]), table
                )
            else:
                layout = asdict(
                    changes.layouts.get(table) or _get_layout(tables.get(table, {}))
                )
                empty_state = {"folders": [], "sizes": {}, "rows": 0}
                tables[table] = {
                    "schema": rows.schema.jsonValue(),
                    "layout": layout,
                    **empty_state,
                }
        if batch:
            manifest["batches"].update([batch])
        return self._publish(name, version + 1, manifest, changes.tables)

    def compact(self, name: str, max_folders: int = 1) -> None:
        """Compact the smallest folders of each table that has more than ``max_folders``.

        Beyond those needed to meet the limit, a folder is included only if it at most doubles the
        size of the merge. This bounds write amplification: the bulk of a table is rewritten about
        once each time its size doubles.
        """
        version, manifest = self._latest(name)
        compacted = {}
        for table, entry in manifest["tables"].items():
            sizes = {
                folder: entry.get("sizes", {}).get(folder, 0)
                for folder in entry["folders"]
            }
            if len(sizes) <= max_folders:
                continue
            to_keep = sorted(sizes, key=sizes.get, reverse=True)
            to_merge, to_keep = to_keep[max_folders - 1 :], to_keep[: max_folders - 1]
            while to_keep and sizes[to_keep[-1]] <= sum(map(sizes.get, to_merge)):
                to_merge.append(to_keep.pop())
            compacted[table] = self._open(name, entry | {"folders": to_merge})
            sizes = {folder: sizes[folder] for folder in to_keep}
            entry.update(folders=to_keep, sizes=sizes, rows=sum(sizes.values()))
        if compacted:
            self._publish(name, version + 1, manifest, compacted)

    def prune(self, *names: str) -> None:
        """Delete unreferenced folders written by this run in the given datasets (default: all)."""
        for name in names or self._names():
            owned = _owned_folders[f"{self.root}/{name}"]
            for folder in owned - self._folders_in_use(name):
                files.remove(self.spark, f"{self.root}/{name}/{folder}")
                owned.remove(folder)

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders: superseded, dropped, or orphaned by an interrupted job."""
        return [
            f"{self.root}/{name}/{folder}"
            for name in self._names()
            for folder in sorted(
                set(files.list_directory(self.spark, f"{self.root}/{name}"))
                - self._folders_in_use(name)
            )
            if re.fullmatch(r".+-[0-9a-f]{32}", folder)
        ]

    def _names(self) -> list[str]:
        names = files.list_directory(self.spark, self.root)
        return [
            name
            for name in names
            if files.exists(self.spark, f"{self.root}/{name}/manifests")
        ]

    def _folders_in_use(self, name: str) -> set[str]:
        return {
            f
            for entry in self._latest(name)[1]["tables"].values()
            for f in entry["folders"]
        }

    def _count(self, name: str, entry: dict) -> int:
        return (
            self._open(name, entry).count()
            if _needs_deduplication(entry)
            else entry["rows"]
        )

    def _open(
        self, name: str, entry: dict, page_filter: Column | None = None
    ) -> DataFrame:
        paths = [f"{self.root}/{name}/{folder}" for folder in entry["folders"]]
        schema = StructType.fromJson(entry["schema"])
        layout = _get_layout(entry)
        rows = layout.read(self.spark, schema, paths, page_filter)
        if _needs_deduplication(entry):
            rows = get_latest_records(rows, layout.unique_key, layout.sequence)
        return rows

    def _publish(
        self, name: str, version: int, manifest: dict, new_data: Mapping[str, DataFrame]
    ) -> dict[str, int]:
        """Write each table in ``new_data`` to a new folder, then publish the updated manifest."""

        def write_folder(table: str) -> int:
            entry = manifest["tables"][table]
            rows = new_data[table]
            folder = f"{_validate_name(table)}-{uuid.uuid4().hex}"
            _owned_folders[f"{self.root}/{name}"].add(folder)
            if count := _get_layout(entry).write(rows, f"{self.root}/{name}/{folder}"):
                entry["folders"].append(folder)
                entry.setdefault("sizes", {})[folder] = count
                entry["rows"] += count
            return count

        counts = run_concurrently(
            self.spark, *(partial(write_folder, table) for table in new_data)
        )
        files.publish_text(
            self.spark, self._manifest_path(name, version), json.dumps(manifest)
        )
        rows_written = dict(zip(new_data, counts))
        log.info("%s is at version %d; rows written: %s", name, version, rows_written)
        return rows_written

    def _manifest_path(self, name: str, version: int) -> str:
        return f"{self.root}/{_validate_name(name)}/manifests/{version}.json"

    def _latest(self, name: str) -> tuple[int, dict]:
        """Return the latest version and its manifest, using binary search as versions have no gaps."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(name, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if version == 0:
            return 0, _empty_manifest()
        return version, json.loads(
            files.read_text(self.spark, self._manifest_path(name, version))
        )


def _empty_manifest() -> dict:
    return {"tables": {}, "batches": {}}


def _get_layout(entry: dict) -> Layout:
    return Layout(**entry.get("layout", {}))


def _needs_deduplication(entry: dict) -> bool:
    return bool(_get_layout(entry).unique_key) and len(entry["folders"]) > 1


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
        raise ValueError(f"{name!r} is no valid name: use letters, digits, '_' and '-'")
    return name
