"""A bidirectional FM-index over word ids for enumerating short phrases (n-grams) and their counts.

The index consists of two Burrows-Wheeler transforms (Lam et al., "High Throughput Short Read
Alignment via Bi-directional BWT", 2009): the word preceding each suffix, in suffix order, and the
word following each prefix, in reversed-prefix order. A phrase maps to an interval of the same
length in each transform. The words in an interval are the phrase's extensions on that side, and
their ranks give both intervals of the extended phrases. Only phrases up to a fixed depth are
needed, so rows are sorted only to that depth, and all phrases of a given length are extended in a
single pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from knotwork.llm.arrays import (
    counts_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    find_run_bounds,
)

# Separates text segments. Never appears in a phrase.
SEPARATOR_ID = 0
LEFT, RIGHT = 0, 1


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases of the same length, one per row of ``words``.

    Each phrase's interval in ``transforms[side]`` begins at ``starts[side]`` and holds the
    ``counts`` words adjacent to it on that side.
    """

    words: np.ndarray
    counts: np.ndarray
    starts: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FMIndex:
    """The ``LEFT`` and ``RIGHT`` transforms, valid for phrases of up to ``depth`` words."""

    transforms: np.ndarray
    depth: int

    @classmethod
    def build(cls, ids: np.ndarray, depth: int) -> FMIndex:
        """Build the index for a sequence of ids, which must start with ``SEPARATOR_ID``."""
        return cls(
            np.stack(
                [
                    _burrows_wheeler_transform(ids, depth),
                    _burrows_wheeler_transform(ids[::-1], depth),
                ]
            ),
            depth,
        )

    def to_bytes(self) -> bytes:
        """Compress the transforms with zstd, split into byte planes since most high bytes are 0."""
        byte_planes = self.transforms.astype("<i4").reshape(-1, 1).view(np.uint8).T
        return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, data: bytes, length: int, depth: int) -> FMIndex:
        """Deserialize the output of ``to_bytes`` for a sequence of ``length`` ids."""
        byte_planes = np.frombuffer(
            pa.decompress(data, 8 * length, "zstd"), np.uint8
        ).reshape(4, -1)
        return cls(
            np.ascontiguousarray(byte_planes.T).view("<i4").reshape(2, length), depth
        )

    def phrases(self) -> Iterator[Phrases]:
        """Yield the phrases of each length up to ``depth``, extending right and left alternately."""
        counts = np.bincount(self.transforms[LEFT])
        word_ids = np.flatnonzero(counts)[1:]
        starts = counts_to_bounds(counts)[word_ids]
        level = Phrases(
            word_ids.astype(np.int32)[:, None], counts[word_ids], (starts, starts)
        )
        yield level
        for length in range(1, self.depth):
            level = self.extend(level, RIGHT if length % 2 else LEFT)
            yield level

    def extend(self, phrases: Phrases, side: int) -> Phrases:
        """Return all one-word extensions of ``phrases`` on ``side`` that occur in the text."""
        added_ids, parents, starts, counts = self._runs(phrases, side)
        # In the opposite transform, the extensions partition their parent's interval in id order.
        offsets = (
            phrases.starts[1 - side] - counts_to_bounds(phrases.counts)[:-1]
        ).astype(np.int32)
        opposite_starts = offsets[parents] + (
            np.cumsum(counts, dtype=np.int32) - counts
        )

        is_word = added_ids != SEPARATOR_ID
        word_columns = added_ids[is_word], phrases.words[parents[is_word]]
        interval_starts = starts[is_word], opposite_starts[is_word]
        if side == RIGHT:
            word_columns = word_columns[::-1]
            interval_starts = interval_starts[::-1]
        return Phrases(np.column_stack(word_columns), counts[is_word], interval_starts)

    def _runs(self, phrases: Phrases, side: int) -> tuple[np.ndarray, ...]:
        """Return each extension's added id, parent, start and count, sorted by parent and then id."""
        transform = self.transforms[side]
        parents = np.full(len(transform), -1, np.int32)
        parents[concat_ranges(phrases.starts[side], phrases.counts)] = (
            bounds_to_row_indices(counts_to_bounds(phrases.counts))
        )
        # LF mapping: a word's k-th occurrence in the transform maps to the k-th row starting with it.
        sort_order = _stable_argsort(transform)
        added_ids = transform[sort_order]
        parents = parents[sort_order]
        bounds = find_run_bounds(added_ids, parents).astype(np.int32)
        valid_runs = np.flatnonzero(parents[bounds[:-1]] >= 0).astype(np.int32)
        valid_runs = valid_runs[_stable_argsort(parents[bounds[valid_runs]])]
        starts = bounds[valid_runs]
        return added_ids[starts], parents[starts], starts, np.diff(bounds)[valid_runs]


def _burrows_wheeler_transform(ids: np.ndarray, depth: int) -> np.ndarray:
    """Return the id preceding each rotation, with rotations sorted by their first ``depth`` ids."""
    keys = ids.astype(np.int64)
    alphabet_size = int(ids.max()) + 1
    for offset in range(1, depth):
        if (int(keys.max()) + 1) * alphabet_size >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * alphabet_size + np.roll(ids, -offset)
    return ids[np.argsort(keys) - 1]


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit values by sorting packed 64-bit (value, index) keys."""
    keys = values.astype(np.int64)
    keys <<= 32
    keys |= np.arange(len(values), dtype=np.int32)
    keys.sort()
    return keys.astype(np.int32)
