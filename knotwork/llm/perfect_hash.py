"""A minimal perfect hash function of 64-bit keys, in one flat array that can be read in place.

Keys are hashed into a cascade of bitmaps (Limasset et al., "Fast and Scalable Minimal Perfect
Hashing for Massive Key Sets", 2017). A key with no collision sets its bit, and colliding keys are
rehashed at the next level. A key's slot is its bit's rank: the number of set bits before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from knotwork.llm.arrays import counts_to_bounds, splitmix64

# A 64-bit bitmap word and the number of set bits in all preceding words.
WORD_DTYPE = np.dtype([("bits", "<u8"), ("rank", "<u4")])

_BITS_PER_KEY = 2


def build(keys: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the ``WORD_DTYPE`` table for distinct unsigned ``keys`` and each level's word count."""
    levels = []
    while len(keys):
        n_words = -(-_BITS_PER_KEY * len(keys) // 64)
        positions = _bit_positions(keys, len(levels), n_words)
        is_unique = np.bincount(positions, minlength=64 * n_words) == 1
        levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
        keys = keys[~is_unique[positions]]
    words = np.zeros(sum(map(len, levels)), WORD_DTYPE)
    words["bits"] = np.concatenate([words["bits"][:0], *levels])
    words["rank"] = counts_to_bounds(np.bitwise_count(words["bits"]))[:-1]
    return words, list(map(len, levels))


def lookup_slots(
    keys: np.ndarray,
    level_sizes: Sequence[int],
    read_words: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return each key's slot in under two probes on average. Unknown keys get any slot, or -1."""
    slots = np.full(len(keys), -1)
    pending, level_offset = np.arange(len(keys)), 0
    for level, n_words in enumerate(level_sizes):
        word, bit = np.divmod(_bit_positions(keys[pending], level, n_words), 64)
        words = read_words(level_offset + word)
        mask = np.uint64(1) << bit.astype(np.uint64)
        hit = words["bits"] & mask > 0
        slots[pending[hit]] = (
            words["rank"] + np.bitwise_count(words["bits"] & (mask - 1))
        )[hit]
        pending = pending[~hit]
        level_offset = level_offset + n_words
    return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    salt = splitmix64(np.array([level + 1], np.uint64))
    return (splitmix64(keys ^ salt) % np.uint64(64 * n_words)).view(np.int64)
