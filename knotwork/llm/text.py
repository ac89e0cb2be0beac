"""Tokenisation and span utilities for blocks of UTF-8 texts, backed by flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from knotwork.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    merge_spans,
    splitmix64,
    bounds_to_row_indices,
    sliding_uint64,
    to_list_array,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Lookup tables marking which bytes count as word characters, after lower-casing A-Z.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 48


@dataclass(frozen=True)
class Words:
    """A tokenised block: each word's byte span and 64-bit hash, plus per-text word ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A block of concatenated texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a block from an Arrow string or binary column, treating nulls as empty."""
        column = column.fill_null("").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    def translated(self, table: bytes) -> np.ndarray:
        """Map every byte through the lookup ``table``."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, alphabet: bytes) -> Words:
        """Tokenise each text into maximal runs of ``alphabet`` bytes, lower-casing A-Z."""
        is_word_byte = self.translated(alphabet).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        hashes = hash_spans(self.data.lower(), starts, ends - starts)
        return Words(starts, ends, hashes, np.searchsorted(starts, self.bounds))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash short spans in vectorised 8-byte steps, and the few long spans individually."""
    chunks = sliding_uint64(data)
    first_chunk = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(
        splitmix64(first_chunk) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            chunks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = splitmix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    long_spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    long_hashes = (
        xxhash.xxh3_64_intdigest(data[start : start + length])
        for start, length in long_spans
    )
    hashes[pending] = np.fromiter(long_hashes, np.uint64, len(pending))
    return hashes


def to_span_lists(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, **extra_fields
) -> pa.Array:
    """Group a block's sorted, non-empty spans into one list per text, with text-relative offsets."""
    list_bounds = np.searchsorted(starts, bounds)
    text_starts = bounds[bounds_to_row_indices(list_bounds)]
    fields = {"start": starts - text_starts, "end": ends - text_starts, **extra_fields}
    return to_list_array(
        list_bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def from_span_lists(
    bounds: np.ndarray, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten span lists into block-relative starts and ends; the inverse of ``to_span_lists``."""
    list_bounds, spans = from_list_array(column)
    text_starts = bounds[bounds_to_row_indices(list_bounds)]
    return (
        spans.field("start").to_numpy() + text_starts,
        spans.field("end").to_numpy() + text_starts,
    )


def maximal_runs(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge a block's non-empty spans that overlap or are adjacent within the same text."""
    # Add a one-byte gap between texts so that spans never merge across text boundaries.
    shift = np.searchsorted(texts.bounds, starts, "right") - 1
    starts, ends = merge_spans(starts + shift, ends + shift)
    shift = (
        np.searchsorted(texts.bounds + np.arange(len(texts.bounds)), starts, "right")
        - 1
    )
    return starts - shift, ends - shift


def split_around_spans(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> Iterator[list[bytes]]:
    """Yield each text's segments before, between and after its sorted, disjoint spans."""
    span_ranges = pairwise(np.searchsorted(starts, texts.bounds).tolist())
    for (text_start, text_end), (lo, hi) in zip(
        pairwise(texts.bounds.tolist()), span_ranges
    ):
        segments = zip([text_start, *ends[lo:hi]], [*starts[lo:hi], text_end])
        yield [texts.data[start:end] for start, end in segments]
