"""Shuffling records between blocks of nodes in bulk.

Nodes are dealt into blocks by a hash of their ids. All records of one kind that a block has for
another travel as one row, a *parcel*, so a shuffle costs little more than copying their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PARCEL_FIELDS = "block int, kind string, data binary"

_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
_SEED = 42


@dataclass(frozen=True)
class RecordType:
    """A kind of record: its name in parcels, and its NumPy ``fields``."""

    name: str
    fields: list[tuple[str, str]]

    def of(self, size: int, **columns: np.ndarray | int) -> np.ndarray:
        """``size`` records, with zeros in the fields not given."""
        records = np.zeros(size, self.fields)
        for name, values in columns.items():
            records[name] = values
        return records

    def read(self, parcels: pa.Table) -> np.ndarray:
        """The records of this kind among ``parcels``, in no fixed order between senders."""
        wanted = np.flatnonzero(pc.equal(parcels["kind"], self.name))
        data = bytearray().join(parcels["data"][row].as_buffer() for row in wanted)
        return np.frombuffer(data, self.fields)

    def kept(self, records: np.ndarray, block: int) -> pa.RecordBatch:
        """One parcel that takes ``records`` to ``block`` in their order."""
        return self._parcels([block], [records])

    def sent(self, records: np.ndarray, blocks: np.ndarray) -> pa.RecordBatch:
        """Parcels that take each record to its entry in ``blocks``."""
        order = np.argsort(blocks, kind="stable")
        firsts = np.flatnonzero(np.diff(blocks[order], prepend=-1))
        parts = np.split(records.take(order), firsts)[1:]
        return self._parcels(blocks[order[firsts]].tolist(), parts)

    def _parcels(self, blocks: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
        kinds = pa.array([self.name] * len(parts), pa.string())
        data = pa.array([part.tobytes() for part in parts], pa.binary())
        return pa.record_batch(
            {"block": pa.array(blocks, pa.int32()), "kind": kinds, "data": data}
        )


def deliver(
    rows: DataFrame,
    blocks: int,
    kernel: Callable[[int, pa.Table], Iterator[pa.RecordBatch]],
    fields: str = PARCEL_FIELDS,
) -> DataFrame:
    """Run ``kernel`` on each ``block`` number and its rows, in a task per block."""

    def apply(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from kernel(key[0].as_py(), pa.Table.from_batches(list(batches)))

    return (
        rows.repartitionById(blocks, "block")
        .groupBy("block")
        .applyInArrow(apply, fields)
    )


def xxhash64(*columns: np.ndarray | int) -> np.ndarray:
    """What the SQL function gives for arrays of bigints, followed by any small natural numbers."""

    def rotated(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (64 - bits)

    hashes = np.full(len(columns[0]), _SEED, np.uint64)
    for column in columns:
        if isinstance(column, int):
            hashes = (hashes + (_PRIME_5 + 4)) ^ (column * _PRIME_1 % 2**64)
            hashes = rotated(hashes, 23) * _PRIME_2 + _PRIME_3
        else:
            lane = rotated(column.astype(np.uint64) * _PRIME_2, 31) * _PRIME_1
            hashes = rotated((hashes + (_PRIME_5 + 8)) ^ lane, 27) * _PRIME_1 + _PRIME_4
        hashes = (hashes ^ hashes >> 33) * _PRIME_2
        hashes = (hashes ^ hashes >> 29) * _PRIME_3
        hashes ^= hashes >> 32
    return hashes.view(np.int64)
