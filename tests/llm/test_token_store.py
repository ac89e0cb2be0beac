"""Tests for writing token ids to binary shards and reading them by key."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from knotwork.llm.queries import stored_tokens
from knotwork.llm.token_store import TokenStore, write_token_store
from knotwork.llm.tokens import Encoder
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    get_tokenizer_path,
)
from tests.support import assert_rows_equal, frame, rows, settings

TOKENIZER_FILE = "word_bpe_49k.json"


def encode_expected_tokens(docs: list[tuple], end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    return [
        (doc[0], np.array([*e.ids, end_id], "<u4")) for doc, e in zip(docs, encodings)
    ]


def test_stored_tokens_preserve_document_order(spark, data_dir):
    expected = encode_expected_tokens(
        sorted(table(data_dir, "documents", "doc_id", "text")), 2
    )
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert rows(stored_tokens(spark, data_dir)) == [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, ids), offset in zip(expected, offsets)
    ]


@pytest.mark.parametrize("end_id, width", [(2, 2), (70_000, 4)])
def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, tmp_path, end_id, width
):
    docs = make_edge_case_rows() + [(n, generate_text(n, n)) for n in range(60)]
    encoder = Encoder(get_tokenizer_path(TOKENIZER_FILE), end_id)
    expected = encode_expected_tokens(docs, end_id)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_store(
            make_documents_df(spark, docs), str(tmp_path), encoder, 500, index_keys=4
        )
    assert sum(f.stat().st_size for f in tmp_path.glob("*.ids")) == width * sum(
        len(ids) for _, ids in expected
    )

    store = TokenStore(str(tmp_path))
    actual = sorted(rows(store.read(store.keys(spark))), key=lambda row: row[1])
    assert_rows_equal(
        [(r[0], r[3]) for r in actual], [(key, ids.tobytes()) for key, ids in expected]
    )
    assert [row[0] for row in actual] == [
        *sorted(key for key, _ in docs if key is not None),
        None,
    ]
    assert [row[1] for row in actual[1:]] == list(
        accumulate(row[2] for row in actual[:-1])
    )
    for key in (7, 900, 904, None, -(2**63)):
        stored = sorted(ids.tolist() for ids in store.get(key))
        assert stored == sorted(
            ids.tolist() for doc_id, ids in expected if doc_id == key
        )
    assert not any(store.get(missing_key) for missing_key in range(1_000, 1_300))
    lookup_df = frame(spark, [(3,), (3,), (40,), (5_000,)], "doc_id BIGINT")
    assert rows(store.read(lookup_df)) == [row for row in actual if row[0] in (3, 40)]


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    args = (
        make_documents_df(spark, []),
        str(tmp_path),
        Encoder(get_tokenizer_path(TOKENIZER_FILE), 2),
    )
    store = write_token_store(*args)
    assert rows(store.read(store.keys(spark))) == store.get(1) == []
    with pytest.raises(FileExistsError):
        write_token_store(*args)
