"""Tests for benchmark decontamination against a brute-force search for every n-gram."""

from __future__ import annotations

import random

import pytest

from knotwork.llm import sql
from knotwork.llm.decontamination import decontaminate, find_contamination
from knotwork.llm.queries import benchmark_overlap
from knotwork.llm.window_sieve import find_candidate_texts
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    split_alphanumeric_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, frame, rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_contamination(
    docs: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    ngram_index, expected = {}, []
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = split_alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return expected


def test_benchmark_overlap_matches_sql(spark, data_dir):
    assert_matches_sql(
        benchmark_overlap(spark, data_dir), sql.BENCHMARK_OVERLAP, data_dir
    )


@pytest.mark.parametrize("automaton_bytes", [1_000_000, 400])
def test_overlapping_short_and_edge_case_items(spark, automaton_bytes):
    rng = random.Random(0)

    def random_text(max_words: int) -> str:
        return "-".join(rng.choices(["a", "B", "é", "7"], k=rng.randint(2, max_words)))

    items = [(n, random_text(14)) for n in range(40)]
    items += [items[0], (0, "x y"), (None, "ba co"), (50, None), (51, "?!"), (52, "y")]
    docs = (
        [(n, random_text(50)) for n in range(80)]
        + make_edge_case_rows()
        + [(90, "x"), (91, "X, y")]
    )
    benchmark_df = with_conflicting_columns(frame(spark, items, ITEMS_SCHEMA))
    corpus_df = make_documents_df(spark, docs)
    result_df = find_contamination(
        corpus_df, benchmark_df, 5, automaton_bytes=automaton_bytes
    )
    summary_df = result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    assert_rows_equal(rows(summary_df), reference_contamination(docs, items, 5))


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    # Synthetic question, not taken from a real benchmark.
    question = "Which of the three lamps stays lit, and why?"
    items_df = frame(spark, [(1, question)], ITEMS_SCHEMA)
    text = generate_text(1, 40)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{text} [{question.upper()}] end"),
            (2, question),
            *make_edge_case_rows(),
        ],
    )
    expected_df = make_documents_df(
        spark, [(1, f"{text} [?] end"), *make_edge_case_rows()]
    )
    assert rows(decontaminate(docs_df, items_df, window=4)) == rows(expected_df)
    longest_match_df = (
        find_contamination(docs_df, items_df, window=4)
        .filter("n_hit > 0")
        .select("longest_match")
    )
    assert rows(longest_match_df) == [(9,), (9,)]


def test_empty_benchmark_or_corpus(spark):
    docs_df = make_documents_df(spark, [(1, "a b")])
    empty_items_df = frame(spark, [], ITEMS_SCHEMA)
    assert rows(find_contamination(docs_df, empty_items_df)) == [(1, 2, 0, 0, [], [])]
    assert (
        rows(
            decontaminate(
                make_documents_df(spark, []), frame(spark, [(1, "a")], ITEMS_SCHEMA)
            )
        )
        == []
    )


@pytest.mark.parametrize("automaton_bytes", [1_000_000, 12])
def test_removes_matches_created_by_earlier_removals(spark, automaton_bytes):
    items_df = frame(spark, [(1, "a b c d"), (2, "w x y z")], ITEMS_SCHEMA)
    text = generate_text(1, 40)
    docs_df = make_documents_df(
        spark, [(1, f"{text} a b w x a b c d y z c d"), (2, text), (3, None)]
    )
    cleaned_df = decontaminate(
        docs_df, items_df, window=4, automaton_bytes=automaton_bytes
    )
    assert rows(cleaned_df) == rows(
        make_documents_df(spark, [(1, f"{text} "), (2, text), (3, None)])
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    items_df = frame(
        spark, [(n, generate_text(f"item {n}", 4 + n)) for n in range(30)], ITEMS_SCHEMA
    )
    texts_with_items = [
        f"{generate_text(n, 50)} {generate_text(f'item {n}', 4 + n)}" for n in range(30)
    ]
    docs = list(
        enumerate(
            texts_with_items
            + [generate_text(n, 200) for n in range(30, 330)]
            + [None, ""]
        )
    )
    contaminated = {
        docs[n][1]
        for n, _, n_hit, _ in reference_contamination(docs, rows(items_df), 10)
        if n_hit
    }
    candidates = {
        text
        for (text,) in rows(
            find_candidate_texts(make_documents_df(spark, docs), items_df, 10, 4_000)
        )
    }
    assert (
        len(contaminated) >= 10
        and contaminated <= candidates
        and len(candidates - contaminated) < 10
    )
