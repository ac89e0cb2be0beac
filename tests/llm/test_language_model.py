"""Tests for the maximum-entropy language model and its unigram baseline."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from knotwork.llm.arrays import splitmix64
from knotwork.llm.language_model import fit_language_model, score_language
from knotwork.llm.maxent import Tokens
from knotwork.llm.queries import language_scores
from knotwork.llm.text import Texts
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
    table,
)
from tests.support import assert_rows_equal, rows

SMALL_MODEL_PARAMS = {"frequent_tokens": 300, "hash_bits": 12, "steps": 2}


def reference_unigram_scores(train_docs: list[tuple], docs: list[tuple]) -> list[tuple]:
    """Return ``doc_id, n_tokens, n_known, base_score`` from unigram counts; None is the end token."""
    counts = Counter(
        token for _, text in train_docs for token in [*split_on_whitespace(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*split_on_whitespace(text), None]]
        score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score)
        )
    return expected


def test_baseline_is_exact_and_model_outperforms_it_on_held_out_text(spark, data_dir):
    docs = table(data_dir, "documents", "doc_id", "text")
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 7 != 2]
    actual = rows(language_scores(spark, data_dir))
    assert_rows_equal(
        [(r[0], r[2], r[3], r[5]) for r in actual],
        reference_unigram_scores(train_docs, docs),
    )
    assert {row[4] for row in actual} == {sum(row[2] for row in actual if not row[1])}
    base_score, model_score = (
        sum(row[column] for row in actual if row[1]) for column in (5, 6)
    )
    assert model_score > 0.97 * base_score


def test_counts_are_exact_for_edge_case_rows_and_rare_tokens(spark):
    docs = make_edge_case_rows() + [(1, "Never Seen before")]
    model = fit_language_model(
        make_documents_df(spark, make_edge_case_rows()), **SMALL_MODEL_PARAMS
    )
    actual = rows(score_language(make_documents_df(spark, docs), model))
    assert_rows_equal(
        [row[:4] for row in actual],
        reference_unigram_scores(make_edge_case_rows(), docs),
    )
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_scores_depend_on_word_order_but_not_partitioning(spark):
    train_df = make_documents_df(
        spark, [(n, f"{generate_text(n, 20)} one two three four") for n in range(200)]
    )
    eval_df = make_documents_df(
        spark, enumerate(["one two three four", "three one four two"])
    )
    repartitioned_scores, coalesced_scores = (
        [
            row[4]
            for row in rows(
                score_language(eval_df, fit_language_model(df, **SMALL_MODEL_PARAMS))
            )
        ]
        for df in (train_df.repartition(7), train_df.coalesce(1))
    )
    assert repartitioned_scores[0] > repartitioned_scores[1] + 2
    assert repartitioned_scores == pytest.approx(coalesced_scores, rel=1e-4)


def reference_log_probability(model, counts: dict[int, int], text: str) -> float:
    """Compute the log10 probability of ``text``, one token and one softmax at a time."""
    tokens = Tokens.of(Texts.of(pa.array([text])))
    classes = model.classes
    total = 0.0
    for key, node, contexts in zip(
        tokens.keys, classes.leaves(tokens.keys), tokens.contexts().T
    ):
        probability = (counts.get(key, 0) + 1) / model.leaf_masses[node]
        while (parent := classes.parent[node]) >= 0:
            salt = int(splitmix64(np.array([parent + 1], np.uint64))[0])
            logits = sum(
                w[(int(c) ^ salt) % len(w)] for w, c in zip(model.weights, contexts)
            )
            unnormalized = classes.shares[parent] * np.exp(logits)
            probability *= float(
                unnormalized[classes.choice[node]] / unnormalized.sum()
            )
            node = len(model.leaf_masses) + parent
        total += math.log10(probability)
    return total


def test_rare_token_scores_use_context_and_match_reference_softmax(spark):
    train_docs = [(n, f"lock{n % 50} key{n % 50}") for n in range(1_000)]
    model = fit_language_model(
        make_documents_df(spark, train_docs),
        **SMALL_MODEL_PARAMS | {"frequent_tokens": 5},
    )
    eval_texts = [
        f"lock{n} key{(n + shift) % 50}" for shift in (0, 1) for n in range(50)
    ] + ["new", ""]
    scores = [
        row[4]
        for row in rows(
            score_language(make_documents_df(spark, enumerate(eval_texts)), model)
        )
    ]
    assert np.mean(scores[:50]) > np.mean(scores[50:100]) + 0.5
    counts = dict(rows(model.counts))
    assert scores == pytest.approx(
        [reference_log_probability(model, counts, text) for text in eval_texts],
        rel=1e-4,
    )


def test_empty_input(spark):
    model = fit_language_model(make_documents_df(spark, []), **SMALL_MODEL_PARAMS)
    assert rows(score_language(make_documents_df(spark, []), model)) == []
    assert rows(score_language(make_documents_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
