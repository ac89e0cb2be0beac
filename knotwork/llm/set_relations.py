"""Index-level and answer-level skipping for an exact set-similarity join.

Both follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join", 2017. ``probe_posting_lists`` skips inverted index entries, and ``SetCluster`` computes
overlaps incrementally from those of similar sets. Two sets are linked if their Jaccard similarity
meets the threshold: ``100 * intersection >= percent * union``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from knotwork.llm.arrays import (
    counts_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    find_run_bounds,
    iter_row_slices,
)

_PAIR_BATCH_SIZE = 1 << 19
_COLUMN_BATCH_SIZE = 1_024


class SetCluster(NamedTuple):
    """A cluster of highly similar sets, delta-encoded against one ``pivot`` set.

    Delta ``i`` records that set ``member[i]`` adds (``sign`` 1) or removes (-1) ``element[i]``.
    ``sizes`` also counts elements that are unique to one set, which are not stored.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    pivot: np.ndarray
    member: np.ndarray
    element: np.ndarray
    sign: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        sizes: np.ndarray,
        copies: np.ndarray,
        bounds: np.ndarray,
        elements: np.ndarray,
    ) -> SetCluster:
        """Build a cluster, using the majority elements as the pivot to minimise the deltas."""
        member = bounds_to_row_indices(bounds)
        values, inverse, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_majority = 2 * counts > len(nodes)
        pivot = values[is_majority]
        is_extra = ~is_majority[inverse]
        is_missing = np.ones((len(nodes), len(pivot)), bool)
        is_missing[
            member[~is_extra], (np.cumsum(is_majority) - 1)[inverse[~is_extra]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        sign = np.repeat([1, -1], [is_extra.sum(), len(missing_rows)])
        deltas = np.append(member[is_extra], missing_rows), np.append(
            elements[is_extra], pivot[missing_cols]
        )
        return cls(nodes, sizes, copies, pivot, *deltas, sign)

    def links(self, other: SetCluster, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the member indices of all linked pairs between this cluster and ``other``.

        Only the pivots are intersected. Pairwise overlaps are derived from that result by applying
        the deltas of ``other``, then the deltas of this cluster.
        """
        pivot_overlap = _isin_sorted(other.pivot, self.pivot).sum()
        max_overlap = pivot_overlap + self._most_extras() + other._most_extras()
        if (100 + percent) * max_overlap < percent * (
            self.sizes.min() + other.sizes.min()
        ):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        pivot_member_overlaps = pivot_overlap + other._change_against(self.pivot)
        overlaps = pivot_member_overlaps + self._change_against(other.pivot)[:, None]
        shared_delta_elements = np.intersect1d(self.element, other.element)
        for offset in range(0, len(shared_delta_elements), _COLUMN_BATCH_SIZE):
            columns = shared_delta_elements[offset : offset + _COLUMN_BATCH_SIZE]
            overlaps += self._signs(columns) @ other._signs(columns).T
        overlaps *= 100 + percent
        overlaps -= percent * other.sizes
        return np.nonzero(overlaps >= percent * self.sizes[:, None])

    def _most_extras(self) -> int:
        return np.bincount(self.member[self.sign > 0], minlength=1).max()

    def _change_against(self, pivot: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``pivot`` minus the overlap of ``self.pivot`` with it."""
        overlap_deltas = self.sign * _isin_sorted(pivot, self.element)
        return np.bincount(self.member, overlap_deltas, len(self.nodes)).astype(
            np.float64
        )

    def _signs(self, columns: np.ndarray) -> np.ndarray:
        signs = np.zeros((len(self.nodes), len(columns)), np.float32)
        mask = _isin_sorted(columns, self.element)
        signs[self.member[mask], np.searchsorted(columns, self.element[mask])] = (
            self.sign[mask]
        )
        return signs


def _isin_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def build_index_entries(
    sizes: np.ndarray, bounds: np.ndarray, elements: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a cluster's ``(element, size, max_match_size)`` entries for its members' prefixes.

    Each set's ``elements`` follow the same global order, after the elements unique to that set.
    The later the first common element of two sets appears, the smaller their possible overlap.
    ``max_match_size`` expresses this positional filter as the largest set size that can still match.
    """
    member = bounds_to_row_indices(bounds)
    size = sizes[member]
    remaining = bounds[member + 1] - np.arange(len(elements))
    prefix = np.flatnonzero(100 * remaining >= percent * size)
    prefix = prefix[np.argsort(elements[prefix])]
    size, max_match_size = (
        size[prefix],
        (100 + percent) * remaining[prefix] // percent - size[prefix],
    )
    group_starts = find_run_bounds(elements[prefix])[:-1]
    size_limits = np.minimum.reduceat(size, group_starts), np.maximum.reduceat(
        max_match_size, group_starts
    )
    return elements[prefix[group_starts]], *size_limits


def probe_posting_lists(
    bounds: np.ndarray, size: np.ndarray, max_match_size: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of entry pairs that share a posting list and fit each other's size limit.

    Each list is sorted into blocks of equal ``size``, and each block by position, i.e. by
    descending ``max_match_size``. An entry probes only the blocks up to its own limit. It stops at
    the first entry whose limit is below its size, skipping the rest of that block.
    """
    stride = max(size.max(), max_match_size.max()) + 1
    list_offset = bounds_to_row_indices(bounds) * stride
    entry = np.arange(len(size))
    block_bounds = find_run_bounds(list_offset, size)
    block = bounds_to_row_indices(block_bounds)
    position_keys = block * stride - max_match_size
    stops = np.maximum(
        np.searchsorted(list_offset + size, list_offset + max_match_size, "right"),
        entry + 1,
    )
    for batch in iter_row_slices(counts_to_bounds(stops - entry), _PAIR_BATCH_SIZE):
        n_blocks = block[stops[batch] - 1] - block[batch] + 1
        probe = np.repeat(entry[batch], n_blocks)
        probed_block = concat_ranges(block[batch], n_blocks)
        starts = np.maximum(block_bounds[probed_block], probe + 1)
        skip_from = np.searchsorted(
            position_keys, probed_block * stride - size[probe], "right"
        )
        counts = np.maximum(np.minimum(skip_from, stops[probe]) - starts, 0)
        yield np.repeat(probe, counts), concat_ranges(starts, counts)
