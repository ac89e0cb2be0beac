"""Tests for the toxicity model trained on document-level labels."""

from __future__ import annotations

import math
import random
import re

import pyarrow as pa
import pytest

from knotwork.llm.queries import toxicity_scores
from knotwork.llm.text import Texts
from knotwork.llm.toxicity import Sentences, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import frame, rows

# Synthetic insults used as test data.
INSULTS = ["grobnix", "snurd", "plonkwit"]


def make_training_data(spark):
    """Return documents and labels in which every fifth generated text contains an insult.

    Some toxic texts contain a second insult, and a benign phrase correlates with the toxic label.
    """
    texts = []
    for n in range(200):
        insult = INSULTS[n % 3] * (n % 5 == 0)
        second_insult = "Dweezle" * (n % 15 == 0)
        greeting = "Well met" * (n % 20 == 0 or n % 100 == 1)
        texts.append(
            f"{generate_text(n, 60)} {insult} {generate_text(-n, 60)}. {greeting}. {second_insult}"
        )
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (900, 0),
    ]
    return make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()]), frame(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_training_data(spark))


def test_held_out_precision_and_recall_exceed_90_percent(spark, large_dir):
    labels = dict(table(large_dir, "labels", "doc_id", "toxic"))
    actual = rows(toxicity_scores(spark, large_dir))
    assert all(predicted == (score >= 0.7) for _, _, score, predicted, _ in actual)
    pairs = [
        (labels[doc], p)
        for doc, held_out, _, p, _ in actual
        if held_out and doc in labels
    ]
    assert pairs.count((1, 1)) > 9 * max(pairs.count((1, 0)), pairs.count((0, 1)))


def test_locates_single_insult_in_long_text(spark, model):
    text = f"{generate_text('a', 50_000)}. You utter SNURD, go! Well met. {generate_text('b', 50_000)}"
    [(_, score, toxic_spans)] = rows(
        score_toxicity(make_documents_df(spark, [(1, text)]), model)
    )
    assert score > 0.9
    assert [text.encode()[start:end] for start, end, _ in toxic_spans] == [
        b"You utter SNURD, go"
    ]


def test_detects_insult_that_only_cooccurs_with_another_in_training(spark, model):
    assert (
        rows(score_toxicity(make_documents_df(spark, [(1, "What a dweezle.")]), model))[
            0
        ][1]
        > 0.7
    )


def test_sentence_scores_combine_by_noisy_or(spark, model):
    docs = make_documents_df(
        spark, enumerate(["", "A snurd.", "A grobnix.", "A snurd. A grobnix."])
    )
    baseline, first, second, both = (
        1 - score for _, score, _ in rows(score_toxicity(docs, model))
    )
    assert both / baseline == pytest.approx(first / baseline * second / baseline)


def test_scores_match_per_sentence_reference(spark, model):
    weights = dict(zip(model.cues.tolist(), model.weights))

    def compute_expected_score(text: str) -> float:
        non_toxic_prob = 1 / (1 + math.exp(model.leak_log_odds))
        for sentence in re.split(r"[.!?\n]", text):
            if terms := set(Sentences.of(Texts.of(pa.array([sentence]))).term.tolist()):
                non_toxic_prob /= 1 + math.exp(
                    sum(weights.get(term, 0) for term in terms) - 18
                )
        return 1 - non_toxic_prob

    docs = make_training_data(spark)[0].filter("doc_id BETWEEN 0 AND 60")
    expected = [
        compute_expected_score(text) for _, text in rows(docs.select("doc_id", "text"))
    ]
    assert [
        score for _, score, _ in rows(score_toxicity(docs, model))
    ] == pytest.approx(expected)


def test_learns_toxic_bigram_of_benign_words(spark):
    # A synthetic threat, followed by benign phrases that use the same words.
    phrases = [
        "frazzle thee",
        "thee frazzle",
        "frazzle it",
        "with thee",
        "frazzle for thee",
    ]
    docs = make_documents_df(
        spark, [(n, f"{generate_text(n, 30)}. {phrases[n % 5]}.") for n in range(300)]
    )
    model = fit_toxicity(
        docs, frame(spark, [(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA)
    )
    held_out = rows(score_toxicity(docs.filter("doc_id >= 200"), model))
    assert [doc for doc, score, _ in held_out if score >= 0.7] == list(
        range(200, 300, 5)
    )


def test_learns_every_insult_in_large_vocabulary(spark):
    insults = [f"q{n:03x}" for n in range(2_500)]
    rng = random.Random(0)
    texts = [". ".join(rng.sample(insults[n % 50 :: 50], 50)) for n in range(800)]
    texts += [""] * 3_200
    docs = make_documents_df(
        spark, [(n, f"{generate_text(n, 200)}. {text}") for n, text in enumerate(texts)]
    )
    model = fit_toxicity(
        docs, frame(spark, [(n, int(n < 800)) for n in range(4_000)], LABELS_SCHEMA)
    )
    actual = rows(score_toxicity(make_documents_df(spark, enumerate(insults)), model))
    assert all(score > 0.7 for _, score, _ in actual)


def test_edge_case_rows_score_as_non_toxic(spark, model):
    actual = rows(
        score_toxicity(
            make_documents_df(spark, make_edge_case_rows()),
            model,
            keep=["doc_id", "score"],
        )
    )
    assert len(actual) == len(make_edge_case_rows())
    assert all(
        0 <= score < 0.1 and toxic_spans == [] for _, score, toxic_spans in actual
    )


def test_learns_insults_from_downsampled_training_data(spark):
    model = fit_toxicity(
        *make_training_data(spark), max_examples=150, max_occurrences=50
    )
    actual = rows(score_toxicity(make_documents_df(spark, enumerate(INSULTS)), model))
    assert all(score > 0.7 for _, score, _ in actual)


def test_empty_training_set_yields_non_toxic_scores(spark):
    model = fit_toxicity(make_documents_df(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert rows(score_toxicity(make_documents_df(spark, []), model)) == []
    assert (
        rows(score_toxicity(make_documents_df(spark, [(1, "snurd")]), model))[0][1]
        < 0.1
    )
