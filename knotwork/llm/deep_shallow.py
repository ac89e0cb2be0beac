"""Deep-shallow suffix sorting and long repeat detection with a sparse suffix array.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm", 2004.
Multikey quicksort orders suffixes by their first few bytes. Suffixes that are still tied probably
share a long prefix, so they are sorted with a blind trie, which needs one full comparison per suffix.
"""

from __future__ import annotations

import numpy as np

from knotwork.llm.arrays import (
    counts_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    sliding_uint64,
)
from knotwork.llm.text import Texts

_KEY_BYTES = 7
_SHALLOW_DEPTH = 4 * _KEY_BYTES
_HIGH_BYTE_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * count) for count in range(8)], np.uint64
)


class Suffixes:
    """The byte strings ``data[starts[i]:ends[i]]``, each identified by its index ``i``."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        self._data = data
        self._starts = starts
        self._ends = ends
        self._words = sliding_uint64(data)
        self._lengths = ends - starts

    def sort(self, suffixes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return ``suffixes`` sorted lexicographically within each bucket. ``buckets`` holds the bounds."""
        order = suffixes.copy()
        for start, size in self._sort_shallow(order, buckets):
            tied = order[start : start + size]
            spans = zip(self._starts[tied].tolist(), self._ends[tied].tolist())
            tied[:] = tied[
                blind_sort([self._data[a + _SHALLOW_DEPTH : b] for a, b in spans])
            ]
        return order

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes."""
        lengths = np.minimum(self._lengths[left], self._lengths[right])
        pending, depth = np.arange(len(lengths)), 0
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        while len(pending):
            xor = self._words[left_starts + depth] ^ self._words[right_starts + depth]
            mismatched = np.flatnonzero(xor)
            equal_bytes = (
                np.bitwise_count(~xor[mismatched] & (xor[mismatched] - 1)) // 8
            )
            mismatch_offsets = depth + equal_bytes.astype(np.int64)
            lengths[pending[mismatched]] = np.minimum(
                lengths[pending[mismatched]], mismatch_offsets
            )
            depth += 8
            unresolved = np.flatnonzero(lengths[pending] > depth)
            pending = pending[unresolved]
            left_starts = left_starts[unresolved]
            right_starts = right_starts[unresolved]
        return lengths

    def _sort_shallow(
        self, order: np.ndarray, buckets: np.ndarray
    ) -> list[tuple[int, int]]:
        """Sort all buckets in place with multikey quicksort; return ``(start, size)`` of each tied run."""
        start, size = buckets[:-1], np.diff(buckets)
        depth, tied_runs = np.zeros_like(size), []
        while True:
            is_deep = (size > 1) & (depth >= _SHALLOW_DEPTH)
            tied_runs += zip(start[is_deep].tolist(), size[is_deep].tolist())
            start, size, depth = (
                values[(size > 1) & ~is_deep] for values in (start, size, depth)
            )
            if not len(start):
                return tied_runs
            positions = concat_ranges(start, size)
            bounds = counts_to_bounds(size)
            run_ids = bounds_to_row_indices(bounds)
            keys = self._keys(order[positions], depth[run_ids])
            samples = keys[[bounds[:-1], bounds[:-1] + size // 2, bounds[1:] - 1]]
            pivot = np.sort(samples, axis=0)[1]
            partition_ids = (
                3 * run_ids + (keys >= pivot[run_ids]) + (keys > pivot[run_ids])
            )
            order[positions] = order[
                positions[np.argsort(partition_ids, kind="stable")]
            ]
            partition_sizes = np.bincount(
                partition_ids, minlength=3 * len(start)
            ).reshape(-1, 3)
            start = (
                start[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
            ).ravel()
            partition_sizes[pivot & 0xFF <= _KEY_BYTES, 1] = 0
            size, depth = (
                partition_sizes.ravel(),
                (depth[:, None] + [0, _KEY_BYTES, 0]).ravel(),
            )

    def _keys(self, suffixes: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Pack the bytes at ``depth`` into sort keys whose low byte is the capped remaining length."""
        remaining = np.minimum(self._lengths[suffixes] - depth, _KEY_BYTES + 1)
        words = self._words[self._starts[suffixes] + depth].byteswap()
        return words & _HIGH_BYTE_MASKS[
            np.minimum(remaining, _KEY_BYTES)
        ] | remaining.view(np.uint64)


def blind_sort(strings: list[bytes]) -> list[int]:
    """Return the indices that sort a non-empty list of strings lexicographically.

    An internal trie node holds a depth and its children, keyed by the byte at that depth; skipped
    bytes are not stored. A leaf lists the indices of equal strings. A blind search finds the closest
    string inserted so far, and one comparison with it gives the new string's branching depth.
    """
    root: dict = {b"": [0]}
    for index, string in enumerate(strings[1:], 1):
        node = root[b""]
        while type(node) is tuple:
            depth, children = node
            node = children.get(string[depth : depth + 1]) or next(
                iter(children.values())
            )
        nearest = strings[node[0]]
        if nearest == string:
            node.append(index)
            continue
        min_length = min(len(string), len(nearest))
        xor = int.from_bytes(string[:min_length]) ^ int.from_bytes(nearest[:min_length])
        depth = min_length - (xor.bit_length() + 7) // 8
        children, byte = root, b""
        while type(node := children[byte]) is tuple and node[0] < depth:
            children, byte = node[1], string[node[0] : node[0] + 1]
        if type(node) is not tuple or node[0] > depth:
            node = children[byte] = (depth, {nearest[depth : depth + 1]: node})
        node[1][string[depth : depth + 1]] = [index]

    order, stack = [], [root[b""]]
    while stack:
        if type(node := stack.pop()) is tuple:
            stack += (node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            order += node
    return order


def compute_match_extents(
    segments: Texts, anchor_offsets: np.ndarray, anchor_bytes: int, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches with other segments extend before and after each segment's anchor.

    ``anchor_offsets`` holds the byte offset of the anchor in each segment. A match aligns two
    anchors, covers their first ``anchor_bytes`` and is at least ``min_bytes`` long. Sorting the
    reversed prefixes before the anchors groups the segments into nested runs with increasingly long
    left matches. Within each run, the longest right match is with a neighbor in suffix order.
    """
    anchors = segments.bounds[:-1] + anchor_offsets
    data_size = len(segments.data)
    suffixes = Suffixes(segments.data, anchors, segments.bounds[1:])
    reversed_prefixes = Suffixes(
        segments.data[::-1], data_size - anchors, data_size - segments.bounds[:-1]
    )
    order = suffixes.sort(np.arange(len(segments)), np.array([0, len(segments)]))
    rank = np.argsort(order)
    matches_prev = np.append(
        False, suffixes.common(order[:-1], order[1:]) >= anchor_bytes
    )
    order = reversed_prefixes.sort(
        order, np.append(np.flatnonzero(~matches_prev), len(order))
    )
    left_lcp = np.append(0, reversed_prefixes.common(order[:-1], order[1:]))

    extents = np.zeros((2, len(segments)), np.int64)
    while matches_prev.any():
        in_run = matches_prev | np.append(matches_prev[1:], False)
        order = order[in_run]
        left_lcp = left_lcp[in_run]
        matches_prev = matches_prev[in_run]
        run_ids = np.cumsum(~matches_prev) - 1
        depth = np.minimum.reduceat(
            np.where(matches_prev, left_lcp, data_size), np.flatnonzero(~matches_prev)
        )[run_ids]
        by_suffix = order[np.argsort(run_ids * len(rank) + rank[order])]
        pair_ends = np.flatnonzero(matches_prev)
        pairs = np.stack((by_suffix[pair_ends - 1], by_suffix[pair_ends]))
        pair_extents = np.stack((depth[pair_ends], suffixes.common(*pairs)))
        meets_min_length = pair_extents.sum(axis=0) >= min_bytes
        for extent, lengths in zip(extents, pair_extents[:, meets_min_length]):
            np.maximum.at(
                extent, pairs[:, meets_min_length].ravel(), np.tile(lengths, 2)
            )
        matches_prev &= left_lcp > depth
    return extents[0], extents[1]
