"""Apply Arrow kernels to bounded blocks of rows, with array helpers for use inside the kernels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork.operators.groups import skew_join
from knotwork.runtime import materialize

Kernel = Callable[[pa.Table], pa.Table]

_OUTPUT_BATCH_ROWS = 65_536


def map_blocks(
    df: DataFrame, kernel: Kernel, schema: str, block_rows: int
) -> DataFrame:
    """Apply ``kernel`` to each partition in blocks of up to ``block_rows`` rows."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, block_rows):
            yield from kernel(block).to_batches(_OUTPUT_BATCH_ROWS)

    return df.mapInArrow(apply_kernel, schema)


def map_group_blocks(
    df: DataFrame, key: str, kernel: Kernel, schema: str, tasks: int
) -> DataFrame:
    """Apply ``kernel`` to blocks of complete groups. The caller must bound the group size."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_group_blocks(batches, ["_group"]):
            yield from kernel(pa.table(block.drop_columns("_group"))).to_batches(
                _OUTPUT_BATCH_ROWS
            )

    partitioned = df.withColumn("_group", F.xxhash64(key)).repartition(tasks, "_group")
    return partitioned.sortWithinPartitions("_group").mapInArrow(apply_kernel, schema)


def map_group_slices(
    shared: DataFrame,
    work: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *,
    slices: Column,
    by: Sequence[str],
    tasks: int,
) -> DataFrame:
    """Apply ``kernel`` to each key's ``shared`` rows paired with each slice of its ``work`` rows.

    The aggregate expression ``slices`` gives the number of slices per key, and rows are assigned
    by a hash of the ``by`` columns. Shared rows are replicated to every slice, so a hot key is
    spread across many tasks. Keys missing from either side are skipped.
    """
    required_slices = work.groupBy(*keys).agg(slices.alias("_slices"))
    # Materialize so the broadcast decision uses the actual size, which avoids shuffling a hot key
    # into one partition just to slice it.
    slice_counts = materialize(
        skew_join(required_slices, shared.select(*keys).distinct(), keys, "left_semi")
    )
    shared_columns = shared.columns
    work_columns = work.columns

    def group_by_slice(df: DataFrame, slice_expr: str) -> GroupedData:
        joined = skew_join(df, slice_counts, keys).selectExpr(*df.columns, slice_expr)
        sliced = joined.toDF(*df.columns, "_slice")
        return sliced.repartition(tasks, *keys, "_slice").groupBy(*keys, "_slice")

    def apply_kernel(shared_table: pa.Table, work_table: pa.Table) -> pa.Table:
        if not work_table.num_rows:
            return empty_result
        return kernel(
            shared_table.select(shared_columns), work_table.select(work_columns)
        )

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    shared_groups = group_by_slice(shared, "explode(sequence(0L, _slices - 1))")
    work_groups = group_by_slice(work, f"pmod(xxhash64({', '.join(by)}), _slices)")
    return shared_groups.cogroup(work_groups).applyInArrow(apply_kernel, schema)


def iter_row_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    """Rechunk ``batches`` into tables of ``block_rows`` rows; the last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        while num_rows >= block_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, block_rows)
            buffer = table.slice(block_rows).to_batches()
            num_rows = num_rows - block_rows
    if num_rows:
        yield pa.Table.from_batches(buffer)


def iter_group_blocks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by integer ``keys`` so that no group spans two blocks.

    Each block holds roughly one batch plus one group, regardless of the partition size.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        last_group_start = np.logical_and.reduce(
            [column == column[-1] for column in columns]
        ).argmax()
        if last_group_start or (
            buffer and any(buffer[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def encode(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode ``columns``, returning the sorted distinct ids and per-column indices."""
    chunks = [chunk for column in columns for chunk in column.chunks]
    ids = pa.chunked_array(chunks).combine_chunks()
    ranks = dense_ranks(ids)
    unique_indices = np.zeros(ranks.max(initial=-1) + 1, np.int64)
    unique_indices[ranks] = np.arange(len(ids))
    split_points = np.cumsum([len(column) for column in columns[:-1]], dtype=int)
    return ids.take(unique_indices), np.split(ranks, split_points)


def dense_ranks(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the zero-based dense rank of each id, following Spark's sort order."""
    if pa.types.is_struct(ids.type):
        ranks = np.zeros(len(ids), np.int64)
        for field in ids.flatten():
            ranks = np.unique(
                ranks * len(ids) + dense_ranks(field), return_inverse=True
            )[1]
        return ranks
    encoded = pc.dictionary_encode(
        ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    )
    ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1
    return ranks[encoded.indices.to_numpy()]


class Adjacency:
    """CSR adjacency over node indices ``0 .. size - 1``, with arcs sorted by source and target."""

    def __init__(
        self,
        size: int,
        src: np.ndarray,
        dst: np.ndarray,
        weight: np.ndarray | float = 1.0,
    ) -> None:
        order = np.lexsort((dst, src))
        self.size = size
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(src, minlength=size))))
        self.dst = dst[order]
        self.weight = np.broadcast_to(weight, order.shape)[order]

    def leaving(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of ``nodes`` as (indices into ``nodes``, arc indices)."""
        out_degrees = self.starts[nodes + 1] - self.starts[nodes]
        src_idx = np.repeat(np.arange(len(nodes)), out_degrees)
        offsets = self.starts[nodes] - (np.cumsum(out_degrees) - out_degrees)
        return src_idx, np.arange(len(src_idx)) + offsets[src_idx]

    def depth_first(
        self, roots: Iterable[int]
    ) -> tuple[list[int], list[int], list[int]]:
        """Return the DFS preorder, postorder and parents. A root is its own parent."""
        starts = self.starts.tolist()
        dst = self.dst.tolist()
        next_arc, parent = starts[:-1], [-1] * self.size
        preorder, postorder = [], []
        for root in roots:
            if parent[root] >= 0:
                continue
            parent[root], stack = root, [root]
            preorder.append(root)
            while stack:
                node = stack[-1]
                if next_arc[node] == starts[node + 1]:
                    postorder.append(stack.pop())
                    continue
                neighbour = dst[next_arc[node]]
                next_arc[node] += 1
                if parent[neighbour] < 0:
                    parent[neighbour] = node
                    preorder.append(neighbour)
                    stack.append(neighbour)
        return preorder, postorder, parent


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Find the root of every node in a parent-pointer forest using pointer jumping."""
    while not np.array_equal(parent, grandparent := parent[parent]):
        parent = grandparent
    return parent


def local_component_labels(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest index in its weakly connected component."""
    root = np.arange(size)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        root = find_roots(root)
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def first_index_per_group(group: np.ndarray) -> np.ndarray:
    """For each element of ``group``, return the index of the first occurrence of its value."""
    _, first_index, inverse = np.unique(group, return_index=True, return_inverse=True)
    return first_index[inverse]
