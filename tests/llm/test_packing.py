"""Tests for splitting documents into pieces and packing them into sequences."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from knotwork.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from knotwork.llm.queries import packed_pieces
from knotwork.llm.tokens import Encoder
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, rows

TOKENIZER_FILE = "byte_bpe_50k.json"
LENGTHS_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def expected_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    pieces = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
            pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    return pieces


def validate_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_packs_corpus_with_high_utilization(spark, data_dir):
    packed_df = packed_pieces(spark, data_dir)
    pieces = expected_pieces(table(data_dir, "documents", "doc_id", "text"), 2048)
    assert [row[:5] for row in rows(packed_df)] == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    assert np.mean(validate_sequence_lengths(packed_df, 2048)) > 0.99 * 2048


def test_edge_case_rows_round_trip_through_packing(spark):
    docs = [*make_edge_case_rows(), (1, " a" * 99), (2, " a" * 100), (3, " a" * 199)]
    pieces_df = split_into_pieces(
        make_documents_df(spark, docs),
        Encoder(get_tokenizer_path(TOKENIZER_FILE), 0),
        100,
    )
    packed_df = pack_pieces(pieces_df, 100, shard_pieces=500)
    validate_sequence_lengths(packed_df, 100)
    tokens_by_sequence = {
        sequence_id: tokens
        for sequence_id, tokens, _, _ in rows(assemble_sequences(packed_df))
    }
    actual = [
        (*p[:4], tokens_by_sequence[p[5]][4 * p[6] : 4 * (p[6] + p[3])])
        for p in rows(packed_df)
    ]
    assert_rows_equal(actual, expected_pieces(docs, 100))


def test_packs_many_duplicate_rows_in_batches(spark):
    packed_df = pack_pieces(
        with_conflicting_columns(frame(spark, [(1, 0, 5)] * 100, LENGTHS_SCHEMA)),
        10,
        shard_pieces=10,
    )
    assert validate_sequence_lengths(packed_df, 10) == [10] * 50


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    pieces = [(n, 0, 1 + n * n % 37) for n in range(300)]
    reordered_df = frame(spark, pieces[::-1], LENGTHS_SCHEMA).repartition(5)
    assert rows(pack_pieces(frame(spark, pieces, LENGTHS_SCHEMA), 50, 64)) == rows(
        pack_pieces(reordered_df, 50, 64)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_pieces(frame(spark, [(1, 0, length)], LENGTHS_SCHEMA), 10)


def test_empty_input(spark):
    pieces_df = split_into_pieces(
        make_documents_df(spark, []), Encoder(get_tokenizer_path(TOKENIZER_FILE), 0), 10
    )
    assert rows(assemble_sequences(pack_pieces(pieces_df, 10))) == []
