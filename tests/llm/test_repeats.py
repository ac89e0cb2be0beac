"""Tests for repeated passage detection against a brute-force count of every byte window."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from knotwork.llm.queries import repeated_passages
from knotwork.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import assert_rows_equal, rows


def reference_repeats(docs: list[tuple], window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in docs]
    windows = [
        [hash(t[i : i + window_size]) for i in range(len(t) - window_size + 1)]
        for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = []
    for (doc_id, _), text, doc_windows in zip(docs, texts, windows):
        repeat_mask = bytearray(len(text))
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            repeat_mask[start : start + window_size] = b"x" * window_size
        retained = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        expected.append(
            (
                doc_id,
                len(text),
                [m.span() for m in re.finditer(b"x+", repeat_mask)],
                retained,
            )
        )
    return expected


def test_corpus_repeats_match_reference(spark, data_dir):
    docs = table(data_dir, "documents", "doc_id", "text")
    expected = zip(reference_repeats(docs, 400), reference_repeats(docs, 200))
    assert rows(repeated_passages(spark, data_dir)) == sorted(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
            n_bytes - len(unique),
        )
        for (doc_id, n_bytes, spans, retained), (_, _, _, unique) in expected
    )


@pytest.mark.parametrize("size, bucket_limit", [(100, 1_024), (100, 2), (12, 8)])
def test_excerpts_periodic_text_and_edge_cases_match_reference(
    spark, size, bucket_limit
):
    rng = random.Random(size)
    passage = generate_text("shared", 80)
    long_text = make_edge_case_rows()[3][1]
    texts = [
        long_text[115_000:130_000],
        "ab" * size,
        "z" * size,
        "y" * (size + 1),
        "né " * 200,
    ]
    texts += ["".join(rng.choices("01", k=60)) for _ in range(20)]
    for n in range(120):
        start = rng.randrange(300)
        excerpt = passage[start : start + rng.randrange(size - 10, 2 * size)]
        texts.append(
            generate_text(n, rng.randrange(30))
            + excerpt
            + generate_text(-n, rng.randrange(30))
        )
    docs = [*enumerate(texts), *make_edge_case_rows()]
    result_df = find_repeats(
        make_documents_df(spark, docs), size, bucket_limit=bucket_limit
    )
    assert_rows_equal(rows(result_df), reference_repeats(docs, size))


def test_removal_respects_utf8_boundaries_and_preserves_other_rows(spark):
    passage = generate_text(1, 30)
    unchanged = [(4, None), (5, ""), (None, generate_text(2, 50))]
    docs_df = make_documents_df(
        spark, [(1, f"a{passage}é1"), (2, f"b{passage}è2"), (3, passage), *unchanged]
    )
    expected_df = make_documents_df(spark, [(1, "a1"), (2, "b2"), *unchanged])
    assert rows(remove_repeats(docs_df, 50)) == rows(expected_df)


def test_empty_input(spark):
    assert rows(find_repeats(make_documents_df(spark, []), 50)) == []
