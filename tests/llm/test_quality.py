"""Tests for the document quality classifier."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from knotwork.llm.quality import (
    Gaussian,
    fit_quality,
    filter_by_quality,
    score_quality,
    extract_features,
)
from knotwork.llm.queries import quality_scores
from knotwork.llm.text import Texts
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import frame, rows


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted test text: all caps, symbol noise or one repeated word."""
    words = generate_text(seed, 60 + seed).split()
    return ["!! ".join(words).upper(), "### ".join(words), f"{words[0]} " * 80][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_corrupted_text(n) if n < 30 else generate_text(n, 5 * n))
        for n in range(120)
    ]
    labels = [(n, int(n >= 30)) for n in range(120)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    return fit_quality(
        make_documents_df(spark, texts + make_edge_case_rows()),
        frame(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    labels = dict(table(data_dir, "labels", "doc_id", "quality"))
    actual = rows(quality_scores(spark, data_dir))
    assert len(actual) == len(table(data_dir, "documents", "doc_id"))
    assert all(predicted == (score >= 0.5) for _, _, score, predicted in actual)
    for label in (0, 1):
        predictions = [
            p
            for doc_id, held_out, _, p in actual
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)


def test_scores_match_reference_discriminant_analysis(spark, data_dir):
    docs = sorted(table(data_dir, "documents", "doc_id", "text"))
    features = {
        doc_id: extract_features(Texts.of(pa.array([text], pa.string())))[0]
        for doc_id, text in docs
    }
    labels = table(data_dir, "labels", "doc_id", "quality")
    labels = [
        (doc_id, label)
        for doc_id, label in labels
        if zlib.crc32(b"%d" % doc_id) % 3 != 1
    ]
    classes = [
        np.array(
            [features[doc_id] for doc_id, doc_label in labels if doc_label == label]
        )
        for label in (0, 1)
    ]
    all_samples = np.vstack(classes)
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in classes
    ) / len(all_samples)
    variances = all_samples.var(axis=0) + 1e-4
    log_densities = []
    for samples in classes:
        blended_cov = 0.9 * np.cov(samples.T, bias=True) + 0.1 * pooled_cov
        cov = 0.98 * blended_cov + 0.02 * np.diag(variances) * np.mean(
            np.diag(blended_cov) / variances
        )
        residuals = [features[doc_id] - samples.mean(axis=0) for doc_id, _ in docs]
        sq_distances = np.array(
            [residual @ np.linalg.solve(cov, residual) for residual in residuals]
        )
        log_densities.append(
            np.log(len(samples) + 1) - (np.linalg.slogdet(cov)[1] + sq_distances) / 2
        )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    scores = [score for _, _, score, _ in rows(quality_scores(spark, data_dir))]
    assert scores == pytest.approx(expected, abs=1e-6)


def test_cached_factorization_matches_gaussian_log_density():
    rng = np.random.default_rng(0)
    mean = rng.normal(size=3)
    cov = np.cov(rng.normal(size=(3, 9)))
    point = np.ones(3)
    sq_distance = (point - mean) @ np.linalg.inv(cov) @ (point - mean)
    expected = np.log(0.3) - np.linalg.slogdet(cov)[1] / 2 - sq_distance / 2
    assert Gaussian.of(mean, cov, 0.3).log_density(point[None]) == pytest.approx(
        expected
    )


def test_filter_drops_unseen_corrupted_text_and_preserves_other_rows(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_corrupted_text(n) if n < 206 else generate_text(n, 300))
            for n in range(200, 212)
        ],
    )
    assert rows(filter_by_quality(docs_df, model)) == rows(
        docs_df.filter("doc_id >= 206")
    )


def test_scores_every_edge_case_row(spark, model):
    actual = rows(
        score_quality(
            make_documents_df(spark, make_edge_case_rows()),
            model,
            keep=["doc_id", "score"],
        )
    )
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert dict(actual)[900] == dict(actual)[901]


@pytest.mark.parametrize(
    "marks, score", [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 0)], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, score
):
    docs_df = make_documents_df(spark, [(1, "Some words.")])
    model = fit_quality(docs_df, frame(spark, marks, LABELS_SCHEMA))
    assert rows(score_quality(docs_df, model)) == [(1, pytest.approx(score))]
    assert rows(filter_by_quality(docs_df, model)) == rows(docs_df)


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        rows(
            score_quality(
                docs_df, fit_quality(docs_df, frame(spark, [], LABELS_SCHEMA))
            )
        )
        == []
    )
