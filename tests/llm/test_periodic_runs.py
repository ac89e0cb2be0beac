"""Tests for detecting and collapsing periodic runs against a brute-force search of all periods."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.llm.periodic_runs import find_periodic_runs
from knotwork.llm.square_catching import detect_runs
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, get_physical_plan, rows


def reference_periodic_runs(words: list, min_words: int) -> list[tuple]:
    """Return ``start, length, period`` for every run, sorted by start and then period."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        is_match = np.concatenate(([False], ids[period:] == ids[:-period], [False]))
        bounds = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] >= max(period, min_words - period)
        ]:
            min_period_by_span.setdefault(
                (int(start), int(end - start) + period), period
            )
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda r: r[::2],
    )


def collapse_repeated_words(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for index, word in enumerate(words) if index not in dropped)


def assert_runs_match_reference(letters: str, min_words: int) -> None:
    words = [letter.encode() for letter in letters]
    assert sorted(detect_runs(words, min_words)) == sorted(
        reference_periodic_runs(words, min_words)
    )


@pytest.mark.parametrize("min_words", [2, 5])
def test_all_short_binary_sequences(min_words):
    for letters in product("ab", repeat=11):
        assert_runs_match_reference("".join(letters), min_words)


nested_repeats_strategy = st.recursive(
    st.text("abc", min_size=1, max_size=5),
    lambda inner: st.builds(
        lambda parts, n_repeats: "".join(parts) * n_repeats,
        st.lists(inner, max_size=3),
        st.integers(1, 4),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None)
@given(nested_repeats_strategy, st.sampled_from([2, 3, 12, 13, 40]))
def test_nested_repeats(letters, min_words):
    assert_runs_match_reference(letters[:1500], min_words)


def test_sequences_with_many_runs():
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    for letters in (fibonacci, thue_morse, ("ab" * 300 + "a") * 2):
        assert_runs_match_reference(letters, 12)


def test_long_single_word_runs_avoid_quadratic_time():
    words = [b"0"] * 20_000 + [b"1"] + [b"0"] * 20_000
    assert list(detect_runs(words, 12)) == [(0, 20_000, 1), (20_001, 20_000, 1)]


def test_run_is_emitted_as_soon_as_it_ends():
    word_stream = iter([b"a", b"b"] * 7 + [b"c", b"unread"])
    assert next(detect_runs(word_stream, 12)) == (0, 14, 2)
    assert list(word_stream) == [b"unread"]


def test_repetitive_documents_and_edge_cases_match_reference(spark):
    rng = random.Random(1)
    # Synthetic texts with deliberate repetition.
    texts = ["ha " * 11, "ha " * 12, "Ha ha\tHA\n" * 4, "é é ü " * 6]
    for n in range(30):
        repeated = (generate_text(-n, rng.randrange(1, 150)) + " ") * rng.randrange(
            1, 4
        )
        texts.append(
            f"{generate_text(n, n)} {repeated}{repeated[: rng.randrange(60)]} {generate_text(n, 5)}"
        )
    docs = [*enumerate(texts), *(row for row in make_edge_case_rows() if row[0] != 903)]
    expected = []
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = reference_periodic_runs(words, 12)
        expected.append(
            (doc_id, len(words), runs, collapse_repeated_words(words, runs))
        )
    assert_rows_equal(
        rows(find_periodic_runs(make_documents_df(spark, docs))), expected
    )


def test_collapses_very_long_text_repeated_twice(spark):
    text = " ".join(f"w{n}" for n in range(100_000))
    result_df = find_periodic_runs(make_documents_df(spark, [(1, f"{text} {text}")]))
    assert rows(result_df) == [(1, 200_000, [(0, 200_000, 100_000)], text)]


def test_replaces_conflicting_columns_and_avoids_shuffle(spark):
    docs_df = spark.range(1).selectExpr(
        "repeat('a ', 12) AS text", "7 AS runs", "8 AS start"
    )
    result_df = find_periodic_runs(docs_df, keep=["runs", "start"])
    assert rows(result_df) == [(8, 12, [(0, 12, 1)], "a")]
    assert "Exchange" not in get_physical_plan(result_df)


def test_empty_input(spark):
    assert rows(find_periodic_runs(make_documents_df(spark, []))) == []
