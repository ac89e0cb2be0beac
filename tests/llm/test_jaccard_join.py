"""Tests for the shingle Jaccard join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from knotwork.llm import jaccard_join, sql
from knotwork.llm.jaccard_join import (
    deduplicate_similar_documents,
    find_similar_documents,
)
from knotwork.llm.queries import shingle_components
from tests.llm.corpus import (
    make_documents_df,
    summarize_components,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_matches_sql, assert_rows_equal, rows, settings


def reference_jaccard_groups(
    docs: list[tuple], shingle_words: int, percent: int
) -> list[tuple]:
    shingle_sets = []
    for words in (split_on_whitespace(text) for _, text in docs):
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    links = []
    for a, b in permutations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            links.append((a, b))
    ids = [doc_id for doc_id, _ in docs]
    return [
        (i, len(s), component_id, n)
        for i, s, (n, component_id) in zip(
            ids, shingle_sets, summarize_components(ids, links)
        )
    ]


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        start = rng.randint(0, len(words))
        stop = start + rng.randrange(2)
        words[start:stop] = [f"e{rng.randrange(9)}"] * rng.randrange(3)
    return " ".join(words) or text


def test_corpus_components_match_sql(spark, data_dir):
    assert_matches_sql(
        shingle_components(spark, data_dir), sql.SHINGLE_COMPONENTS, data_dir
    )


@pytest.mark.parametrize("size, percent", [(4, 85), (1, 50)])
def test_edit_chains_dense_cluster_and_edge_cases_match_reference(spark, size, percent):
    rng = random.Random(size)
    texts = [generate_text(n, rng.choice([2, 5, 40, 150])) for n in range(25)]
    for _ in range(200):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randrange(3)))
    texts += [
        apply_random_edits(generate_text("crowd", 90), rng, 2) for _ in range(400)
    ]
    docs = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (700, texts[3].upper()),
        (None, texts[4]),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        actual = rows(
            find_similar_documents(make_documents_df(spark, docs), size, percent)
        )
    assert_rows_equal(actual, reference_jaccard_groups(docs, size, percent))


def test_dense_cluster_with_partially_linked_outliers(spark):
    rng = random.Random(0)
    base_text = generate_text("crowd", 300)
    texts = [
        apply_random_edits(base_text, rng, n_edits)
        for n_edits in [1, 2, 3] * 150 + [6, 9, 12] * 40
    ]
    texts += [f"{base_text} {generate_text(n, 20 * n)}" for n in range(1, 6)]
    docs = list(enumerate(texts))
    expected = reference_jaccard_groups(docs, 5, 80)
    assert_rows_equal(
        rows(find_similar_documents(make_documents_df(spark, docs))), expected
    )
    representatives = [
        (doc_id,) for doc_id, _, component_id, _ in expected if doc_id == component_id
    ]
    assert 1 < len(representatives) < 120
    assert (
        rows(
            deduplicate_similar_documents(make_documents_df(spark, docs)).select(
                "doc_id"
            )
        )
        == representatives
    )


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original_compare = jaccard_join._compare
    pair_counts = []

    def spy_compare(clusters, pairs, percent):
        pair_counts.append(pairs.count())
        return original_compare(clusters, pairs, percent)

    monkeypatch.setattr(jaccard_join, "_compare", spy_compare)
    words = generate_text("crowd", 150).split()
    n_docs = 3_000
    texts = (
        " ".join([*words[: n % 150], f"e{n}", *words[n % 150 + 1 :]])
        for n in range(n_docs)
    )
    result_df = find_similar_documents(make_documents_df(spark, enumerate(texts)))
    assert rows(result_df.groupBy("component_id", "n_links").count()) == [
        (0, n_docs - 1, n_docs)
    ]
    assert pair_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(40)]
    docs = enumerate(
        " ".join(part) for part in (words[:20], words[:17], words[20:], words[24:])
    )
    result_df = find_similar_documents(
        make_documents_df(spark, docs), shingle_words=1, percent=85
    )
    assert rows(result_df) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 20, 2, 0),
        (3, 16, 3, 0),
    ]


def test_deduplication_keeps_one_row_per_group_and_all_blank_rows(spark):
    text = generate_text(1, 200)
    retained = [
        (2, f"{text} more"),
        (5, None),
        (5, None),
        (6, " "),
        (7, "twice"),
        (None, "alone"),
    ]
    duplicates = [(3, text), (4, text), (None, text), (7, "twice"), (8, "TWICE")]
    assert rows(
        deduplicate_similar_documents(make_documents_df(spark, retained + duplicates))
    ) == rows(make_documents_df(spark, retained))


def test_empty_input(spark):
    assert rows(find_similar_documents(make_documents_df(spark, []))) == []
