"""Batch tokenization of texts, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from knotwork.llm.arrays import counts_to_bounds, concat_ranges
from knotwork.llm.text import Texts, hash_spans

_WHITESPACE = bytes(byte in b" \t\n" for byte in range(256))
# Bytes that cannot start a whitespace character. The four excluded here are the UTF-8 lead bytes
# of all non-ASCII whitespace.
_SAFE_NON_SPACE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)
_LETTERS = bytes(bytes([byte]).isalpha() for byte in range(256))
_PUNCTUATION = bytes(byte in b".,:;!?" for byte in range(256))
# Limit the batch size, because the tokenizer's output for a piece is much larger than its ids.
_PIECES_PER_CALL = 2_048
_PROBE_TEXT = (
    "It's  a test:\n\n 12,5 % of\tthe été   ΟΔΟΣ ́x 'll.\nNew York!? \r\nEnd. "
)


class Encoder:
    """Encodes each text as token ids followed by ``end_id``, adding no other special tokens.

    Word-level tokenizers never merge across the whitespace before a word or the punctuation after
    it. Texts are therefore split at those points, and each distinct piece is tokenized once and
    cached. The cache is cleared when its size exceeds ``cache_ids``. If splitting changes the
    tokenizer's output on a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, path: str, end_id: int, cache_ids: int = 8_000_000) -> None:
        self.end_id = end_id
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._cache_ids, self._by_word = cache_ids, True
        # Added tokens are split off first, so the whitespace before one is not part of any word.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_first_bytes = {token.content.encode()[0] for token in added_tokens}
        self._solid = bytes(
            is_safe and byte not in added_first_bytes
            for byte, is_safe in enumerate(_SAFE_NON_SPACE)
        )
        self._forget()
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = (
            self.encode(Texts.of(pa.array([_PROBE_TEXT])))[0][:-1].tolist()
            == expected_ids
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids (little-endian uint32) and each text's bounds."""
        split_points = self._cuts(texts)
        starts, counts = self._locate(texts.data, split_points)
        ids = np.frombuffer(self._ids, np.uint32)[concat_ranges(starts, counts)]
        bounds = counts_to_bounds(counts)[np.searchsorted(split_points, texts.bounds)]
        terminated_ids = np.insert(ids, bounds[1:], self.end_id).astype(
            "<u4", copy=False
        )
        return terminated_ids, bounds + np.arange(len(bounds))

    def _cuts(self, texts: Texts) -> np.ndarray:
        is_split = np.zeros(len(texts.data) + 1, bool)
        if self._by_word:
            lookup_tables = _WHITESPACE, self._solid, _LETTERS, _PUNCTUATION
            is_space, can_start_word, is_letter, is_punct = (
                texts.translated(table).view(bool) for table in lookup_tables
            )
            is_split[:-2] = is_space[:-1] & can_start_word[1:]
            # A text's trailing whitespace does not belong to the first word of the next text.
            is_split[texts.bounds - 1] = False
            is_split[1:-1] |= is_letter[:-1] & is_punct[1:]
        is_split[texts.bounds] = True
        return np.flatnonzero(is_split)

    def _locate(
        self, data: bytes, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache offset and token count, tokenizing any cache misses."""
        if len(self._ids) + len(self._keys) > self._cache_ids:
            self._forget()
        codes, keys = pd.factorize(
            hash_spans(data, split_points[:-1], np.diff(split_points)), sort=True
        )
        slots = np.searchsorted(self._keys, keys)
        misses = np.flatnonzero(self._keys[slots] != keys)
        piece_idx = np.empty(len(keys), np.int64)
        piece_idx[codes] = np.arange(len(codes))
        spans = zip(
            split_points[piece_idx[misses]].tolist(),
            split_points[piece_idx[misses] + 1].tolist(),
        )
        new_bounds = self._tokenize(
            [data[start:end].decode(errors="replace") for start, end in spans]
        )
        starts = self._starts[slots]
        counts = self._counts[slots]
        starts[misses], counts[misses] = new_bounds[:-1], np.diff(new_bounds)
        self._keys = np.insert(self._keys, slots[misses], keys[misses])
        self._starts = np.insert(self._starts, slots[misses], starts[misses])
        self._counts = np.insert(self._counts, slots[misses], counts[misses])
        return starts[codes], counts[codes]

    def _tokenize(self, pieces: list[str]) -> np.ndarray:
        """Tokenize the pieces, append their ids to the cache and return their bounds in it."""
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache_offset, counts = len(self._ids), []
        for batch_start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[batch_start : batch_start + _PIECES_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            counts.extend(map(len, encodings))
            self._ids.extend(
                chain.from_iterable(encoding.ids for encoding in encodings)
            )
        return cache_offset + counts_to_bounds(counts)

    def _forget(self) -> None:
        # The maximum key is a sentinel, so that searchsorted always returns a valid index.
        self._keys = np.array([2**64 - 1], np.uint64)
        self._starts, self._counts = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._ids = array("I")
