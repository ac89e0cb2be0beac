"""A Bloom filter of test-item word n-grams (windows) that rules out most texts without an automaton.

All bits of an n-gram fall in one 64-bit cell (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007), so Spark can build the filter with a bitwise aggregation. Its
size is capped. A saturated filter produces more false positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import splitmix64, bounds_to_row_indices
from knotwork.llm.tasks import map_batches, map_texts, broadcast_model, iter_text_blocks
from knotwork.llm.text import ALPHANUMERIC, Texts, Words

_BITS_PER_WINDOW = 6
_MAX_CELLS = 1 << 23


def find_candidate_texts(
    docs: DataFrame, items: DataFrame, window_size: int, cells: int
) -> DataFrame:
    """Return the ``text`` of all ``docs`` sharing an n-gram with ``items``, plus false positives."""
    cells = min(max(cells, 1), _MAX_CELLS)

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for _, texts in iter_text_blocks(batches):
            words = texts.words(ALPHANUMERIC)
            ngram_sizes = np.minimum(np.diff(words.bounds), window_size)
            for size, item_idx, hashes in _runs(words, window_size):
                yield _cell_bits(hashes[ngram_sizes[item_idx] == size], cells)

    bitmasks_df = map_batches(
        items.select("text"), compute_bitmasks, "cell bigint, bits bigint"
    )
    nonzero_cells = (
        bitmasks_df.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(cells, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_filter = broadcast_model(docs.sparkSession, bloom_filter)

    def probe_filter(texts: Texts) -> Sequence:
        is_candidate = np.zeros(len(texts), bool)
        for _, doc_idx, hashes in _runs(texts.words(ALPHANUMERIC), window_size):
            cell_idx, bitmasks = _cell_bits(hashes, cells)
            is_candidate[
                doc_idx[broadcast_filter.value[cell_idx] & bitmasks == bitmasks]
            ] = True
        return [is_candidate]

    return (
        map_texts(docs, probe_filter, "suspect boolean", ["text"])
        .filter("suspect")
        .select("text")
    )


def _runs(
    words: Words, window_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(size, text indices, hashes)`` of the n-grams of each size up to ``window_size``."""
    text_idx = bounds_to_row_indices(words.bounds)
    hashes = words.hashes
    for size in range(1, window_size + 1):
        end_text_idx = text_idx[size - 1 :]
        in_same_text = end_text_idx == text_idx[: len(end_text_idx)]
        yield size, end_text_idx[in_same_text], hashes[in_same_text]
        hashes = splitmix64(hashes[:-1]) + words.hashes[size:]


def _cell_bits(keys: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(keys)
    bitmasks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_WINDOW):
        bitmasks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    cell_idx = (hashes >> np.uint64(6 * _BITS_PER_WINDOW)) % np.uint64(cells)
    return cell_idx.view(np.int64), bitmasks.view(np.int64)
