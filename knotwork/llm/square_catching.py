"""Online detection of runs (maximal repetitions) in a word stream, using dyadic blocks.

Based on Kosolobov, "Online Detection of Repetitions with Backtracking", 2015. A *square* is a
sequence immediately followed by a copy of itself. Its first half contains a full aligned block of
``2^k`` words, a quarter to a half as long as the period. Each completed block is therefore
registered as a *catcher*, which fires when the block recurs as the stream's suffix at a distance in
that range. That distance is a candidate period. Once enough words have arrived to form a square,
the suffix is verified once, and a match opens a run. Each later word that preserves the period
forms another square, which extends that run.

At any time, two blocks of each size are active and logarithmically many runs are open, so even
texts made of nested repeats take about ``n log^2 n`` steps.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import xxhash

# Longer sequences are compared by polynomial rolling hash, modulo the prime below.
_DIRECT_COMPARE_WORDS = 64
_HASH_MODULUS = 2**127 - 1
_HASH_BASE = 0x9E3779B97F4A7C15F39CC0605CEDC835 % _HASH_MODULUS


class Run(NamedTuple):
    """A maximal span in which words ``period`` positions apart are equal."""

    start: int
    length: int
    period: int


class _WordBuffer:
    """Buffers the words seen so far and compares ranges of them."""

    def __init__(self) -> None:
        self.words: list[bytes] = []
        self._prefixes, self._powers = [0], [1]

    def suffix_repeats(self, length: int, period: int) -> bool:
        """Return whether the last ``length`` words equal those ``period`` positions earlier."""
        words = self.words
        end = len(self.words)
        n_direct = min(length, _DIRECT_COMPARE_WORDS)
        if words[end - n_direct :] != words[end - period - n_direct : end - period]:
            return False
        return length == n_direct or self._print(end, length) == self._print(
            end - period, length
        )

    def periodic_since(self, period: int) -> int:
        """Return the start index of the longest suffix with the given period."""
        starts = range(len(self.words) - period)
        return bisect_left(
            starts, True, key=lambda s: self.suffix_repeats(len(starts) - s, period)
        )

    def _print(self, end: int, length: int) -> int:
        prefixes, powers = self._prefixes, self._powers
        for word in self.words[len(prefixes) - 1 : end]:
            prefixes.append(
                (prefixes[-1] * _HASH_BASE + xxhash.xxh3_128_intdigest(word))
                % _HASH_MODULUS
            )
            powers.append(powers[-1] * _HASH_BASE % _HASH_MODULUS)
        return (prefixes[end] - prefixes[end - length] * powers[length]) % _HASH_MODULUS


def detect_runs(word_stream: Iterable[bytes], min_length: int) -> Iterator[Run]:
    """Yield each run of at least two minimal periods and ``min_length`` words as soon as it ends."""
    buffer = _WordBuffer()
    words = buffer.words
    min_block_size = _max_aligned_block_size((min_length + 1) // 2)
    # End offsets of active blocks, keyed by last word. One offset covers all blocks ending there.
    catchers: dict[bytes, list[int]] = {}
    # Candidate squares as ``(period, start)``, keyed by the word count at which to verify them.
    candidates: dict[int, set[tuple[int, int]]] = {}
    open_runs: dict[int, int] = {}

    def in_open_run(period: int, start: int) -> bool:
        return any(
            period % run_period == 0 and run_start <= start
            for run_period, run_start in open_runs.items()
        )

    for count, word in enumerate(word_stream, 1):
        if open_runs:
            for period in [period for period in open_runs if words[-period] != word]:
                start = open_runs.pop(period)
                yield Run(start, count - 1 - start, period)
        words.append(word)

        for end in catchers.pop(word, ()):
            period = count - end
            block_size = max(min_block_size, _max_aligned_block_size(period))
            if end % block_size:
                continue
            catchers.setdefault(word, []).append(end)
            if words[end - block_size] != words[-block_size] or in_open_run(
                period, end - block_size
            ):
                continue
            if buffer.suffix_repeats(block_size, period):
                start = buffer.periodic_since(period)
                candidates.setdefault(start + max(min_length, 2 * period), set()).add(
                    (period, start)
                )
        if count % min_block_size == 0:
            catchers.setdefault(word, []).append(count)

        if count in candidates:
            for period, start in sorted(candidates.pop(count)):
                suffix_length = count - start - period
                if not in_open_run(period, start) and buffer.suffix_repeats(
                    suffix_length, period
                ):
                    open_runs[period] = start
    for period, start in open_runs.items():
        yield Run(start, len(words) - start, period)


def _max_aligned_block_size(length: int) -> int:
    """Return the largest aligned block size guaranteed to fit in ``length`` consecutive words."""
    return 1 << ((length + 1).bit_length() - 2)
