"""Packing documents into training sequences with sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts open
sequences by remaining capacity and places each piece to minimize the sum of the squared counts.
This keeps gaps of many sizes available, so later pieces often fit exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork.algorithms.blocks import iter_row_blocks
from knotwork.llm.arrays import (
    counts_to_bounds,
    bounds_to_row_indices,
    find_run_bounds,
    iter_row_slices,
    to_binary_array,
    to_list_array,
)
from knotwork.llm.tasks import (
    checkpoint,
    map_batches,
    release_memory,
    broadcast_model,
    iter_text_blocks,
)
from knotwork.llm.tokens import Encoder

_PIECE_FIELDS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SEQUENCE_FIELDS = (
    "sequence_id bigint, ids binary, doc_ids array<bigint>, offsets array<bigint>"
)
_BATCH_TOKENS = 1 << 18
_NO_SEQUENCE = 1 << 30
_NEW_SEQUENCE = 1 << 29


def split_into_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize documents into pieces (``doc_id, piece, start, length, ids``) that fit a sequence.

    Only documents longer than ``capacity`` are split: the first piece takes the remainder and the
    rest are full. ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields
    only the end token id. Every row is a document, even with a null or duplicate ``doc_id``; other
    columns are ignored.
    """
    encoder_bc = broadcast_model(docs.sparkSession, encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows, texts in iter_text_blocks(batches):
            ids, bounds = encoder_bc.value.encode(texts)
            piece_bounds = counts_to_bounds(-(-np.diff(bounds) // capacity))
            doc_idx = bounds_to_row_indices(piece_bounds)
            piece_idx = np.arange(piece_bounds[-1])
            ends = (
                bounds[doc_idx + 1]
                - (piece_bounds[doc_idx + 1] - 1 - piece_idx) * capacity
            )
            splits = np.concatenate(([0], ends))
            spans = (
                piece_idx - piece_bounds[doc_idx],
                splits[:-1] - bounds[doc_idx],
                np.diff(splits),
            )
            yield rows["doc_id"].take(doc_idx), *spans, to_binary_array(splits, ids)

    return map_batches(
        docs.selectExpr("doc_id", "string(text) AS text"),
        encode_and_split,
        _PIECE_FIELDS,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 20_000
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to pieces (``doc_id, piece, length, ...``).

    Pieces are hash-partitioned into shards of about ``shard_pieces``, which are packed in parallel,
    longest piece first, then by ``doc_id`` and ``piece``. A shard skewed to twice that size by
    duplicate rows is packed in blocks. Other columns are passed through; existing ``sequence_id``
    and ``offset`` columns are replaced. Empty input returns no rows, and a length that is null or
    outside ``1..capacity`` raises ``ValueError``.
    """

    def emit_rows(
        rows: pa.StructArray, indices: np.ndarray, *placement: np.ndarray
    ) -> Iterator[Sequence]:
        yield rows.take(indices), *placement

    inputs = pieces.drop("sequence_id", "offset")
    schema = StructType().add("row", inputs.schema.toNullable(), False)
    schema = schema.add("sequence_id", "long").add("offset", "long")
    packed = _pack_by_shard(inputs, capacity, shard_pieces, emit_rows, schema)
    return packed.select("row.*", *schema.names[1:])


def _pack_by_shard(
    pieces: DataFrame,
    capacity: int,
    shard_pieces: int,
    emit: Callable[..., Iterator[Sequence]],
    schema: StructType,
) -> DataFrame:
    """Pack each shard and call ``emit`` in the same worker to produce the columns of ``schema``.

    ``emit`` receives a block's rows, then their indices, sequence ids and offsets in packing order.
    """
    invalid_count = F.count_if(
        ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    )
    snapshot = checkpoint(pieces, unfit=invalid_count)
    if snapshot.metrics["unfit"]:
        raise ValueError(
            f"{snapshot.metrics['unfit']} pieces are not 1 to {capacity} tokens long"
        )
    n_shards = max(1, math.ceil(snapshot.rows / shard_pieces))
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    arrow_schema = to_arrow_schema(schema)

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py()
        for block in iter_row_blocks(batches, 2 * shard_pieces):
            rows = block["row"].combine_chunks()
            indices = pc.sort_indices(rows, sort_keys).to_numpy()
            lengths = rows.field("length").take(indices).to_pylist()
            local_ids, offsets = pack_sum_of_squares(lengths, capacity)
            sequence_ids = next_id + local_ids * n_shards
            next_id = sequence_ids.max() + n_shards
            for columns in emit(rows, indices, sequence_ids, offsets):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    shard = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_shards)).alias(
        "shard"
    )
    sharded = snapshot.frame.select(F.struct("*").alias("row"), shard).repartition(
        n_shards, "shard"
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one ``sequence_id, ids, doc_ids, offsets`` row per sequence."""
    parts = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    ids = "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id", ids, "parts.doc_id doc_ids", "parts.offset offsets"
    )


def pack_and_assemble(
    pieces: DataFrame, capacity: int, shard_pieces: int = 4_000
) -> DataFrame:
    """Combine ``pack_pieces`` and ``assemble_sequences``, shuffling the token ids only once.

    Sequences never span shards, so they are assembled in the task that packs them. The default
    shard size is smaller than for packing alone because each task holds its shard's token ids.
    """

    def emit_sequences(
        rows: pa.StructArray,
        indices: np.ndarray,
        sequence_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[Sequence]:
        order = np.lexsort((offsets, sequence_ids))
        run_bounds = find_run_bounds(sequence_ids[order])
        for chunk in iter_row_slices(
            np.arange(len(run_bounds)) * capacity, _BATCH_TOKENS
        ):
            selected = order[run_bounds[chunk.start] : run_bounds[chunk.stop]]
            parts, bounds = rows.take(indices[selected]), find_run_bounds(
                sequence_ids[selected]
            )
            columns = parts.field("ids"), parts.field("doc_id"), offsets[selected]
            ids, *metadata = (to_list_array(bounds, column) for column in columns)
            yield sequence_ids[selected[bounds[:-1]]], pc.binary_join(
                ids, b""
            ), *metadata

    inputs = pieces.select("doc_id", "piece", "length", "ids")
    return _pack_by_shard(
        inputs,
        capacity,
        shard_pieces,
        emit_sequences,
        StructType.fromDDL(_SEQUENCE_FIELDS),
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each one's sequence index and offset.

    Ties go to the tightest fit. A new sequence is opened only if no open one has room: the variant
    for unbounded streams opens extra sequences, which a finite input would leave half empty.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum from adding or removing a sequence with each gap. Full ones are excluded.
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost = np.full(capacity + 1, _NO_SEQUENCE, np.int32)
    add_cost[0], remove_cost[capacity] = 0, _NEW_SEQUENCE
    placements = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for index, length in enumerate(lengths):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            sequence = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence = open_by_gap[gap].pop()
        open_by_gap[new_gap].append(sequence)
        placements[:, index] = sequence, capacity - gap
        for changed_gap in (gap, new_gap):
            if 0 < changed_gap < capacity:
                count = len(open_by_gap[changed_gap])
                add_cost[changed_gap] = 2 * count + 1
                remove_cost[changed_gap] = 1 - 2 * count if count else _NO_SEQUENCE
    return placements[0], placements[1]
