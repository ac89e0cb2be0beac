"""Content-defined splitting of texts, so that identical byte windows get the same key.

A window's *anchor* is its minimizer, the substring with the lowest hash (winnowing: Schleimer,
Wilkerson and Aiken, 2003). It depends only on the window's content, so identical windows have the
same anchor at the same offset. Consecutive windows usually share an anchor, and those that do are
merged into one *piece*, keyed by the anchor's hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from knotwork.llm.arrays import GOLDEN_GAMMA, distinct, find_run_bounds
from knotwork.llm.text import SPANS_TYPE, Texts, to_span_lists

CHUNK_BYTES = 1 << 17
PIECE_FIELDS = f"pieces array<struct<start: bigint, end: bigint, lead: bigint, key: bigint>>, periodic {SPANS_TYPE}"

_HASH_BASE = 0x2545F4914F6CDD1D


def choose_anchor_bytes(window: int) -> int:
    """Return the anchor length in bytes for a window size.

    Longer anchors produce fewer chance matches, while shorter ones produce fewer pieces.
    """
    return max(1, window // 3)


class AnchorSplitter:
    """Computes the ``PIECE_FIELDS`` columns for batches of texts.

    ``lead`` is the byte offset of the anchor within its piece, and ``key`` is the anchor's hash.
    Text with a short period produces runs of identical pieces. Only the first piece of such a run
    is emitted, and the run's whole span, which is known to repeat, is reported in ``periodic``.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._anchor = choose_anchor_bytes(window)
        self._powers: list[np.ndarray] = []

    def __call__(self, texts: Texts) -> Sequence:
        pieces = [np.empty((4, 0), np.int64)]
        periodic_spans = [np.empty((2, 0), np.int64)]
        for offset in range(0, len(texts.data) - self._window + 1, CHUNK_BYTES):
            chunk = texts.data[offset : offset + CHUNK_BYTES + self._window - 1]
            chunk_pieces, chunk_periodic_spans = self._cut(
                chunk, np.clip(texts.bounds - offset, 0, len(chunk))
            )
            chunk_pieces[:2] += offset
            pieces.append(chunk_pieces)
            periodic_spans.append(chunk_periodic_spans + offset)
        starts, ends, anchor_offsets, keys = np.hstack(pieces)
        piece_lists = to_span_lists(
            texts.bounds, starts, ends, lead=anchor_offsets, key=keys
        )
        return piece_lists, to_span_lists(texts.bounds, *np.hstack(periodic_spans))

    def _cut(self, data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self._powers:
            bases = np.array([_HASH_BASE, pow(_HASH_BASE, -1, 2**64)], np.uint64)
            size = CHUNK_BYTES + self._window
            self._powers = [
                np.full(size, base).cumprod() * GOLDEN_GAMMA for base in bases
            ]
        powers, inverse_powers = self._powers
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(data, np.uint8) * powers[: len(data)], out=prefix_sums[1:]
        )
        hashes = prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        hashes *= inverse_powers[: len(hashes)]
        window_anchors = _find_minimizers(hashes, self._window - self._anchor + 1)

        # A window that starts at or after its text's limit would cross into the next text.
        limits = np.maximum(bounds[1:] - self._window + 1, bounds[:-1])
        split_points = distinct(
            np.concatenate((find_run_bounds(window_anchors), bounds, limits))
        )
        in_bounds = (
            split_points[:-1]
            < limits[np.searchsorted(bounds, split_points[:-1], "right") - 1]
        )
        starts = split_points[:-1][in_bounds]
        ends = split_points[1:][in_bounds] + self._window - 1
        piece_anchors = window_anchors[starts]
        pieces = np.stack(
            (starts, ends, piece_anchors - starts, hashes[piece_anchors].view(np.int64))
        )
        return self._without_echoes(
            data,
            pieces,
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts],
        )

    def _without_echoes(
        self, data: bytes, pieces: np.ndarray, content_hashes: np.ndarray
    ) -> tuple:
        starts, ends = pieces[:2]
        periods = ends - starts - self._window + 1
        cumulative_gaps = starts - np.cumsum(periods) + periods
        run_bounds = find_run_bounds(content_hashes, periods, cumulative_gaps)
        keep_mask = np.ones(len(starts), bool)
        periodic_spans = []
        for run in np.flatnonzero(np.diff(run_bounds) > 1):
            first, stop = run_bounds[run], run_bounds[run + 1]
            start = starts[first]
            end = ends[stop - 1]
            period = periods[first]
            if data[start : end - period] == data[start + period : end]:
                keep_mask[first + 1 : stop] = False
                periodic_spans.append((start, end))
        return pieces[:, keep_mask], np.array(periodic_spans, np.int64).reshape(-1, 2).T


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the high bits are compared, and ties are broken by the lowest index.
    """
    index_mask = np.uint64(2**24 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)
