"""Classify document quality with regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over transformed document statistics. Its covariance is shrunk
towards the pooled covariance and towards a spherical one (Friedman, "Regularized Discriminant
Analysis", 1989). High-quality text clusters tightly while low-quality text deviates in many
directions, so a linear decision boundary cannot separate them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64,
    bounds_to_row_indices,
    find_run_bounds,
    to_list_array,
)
from knotwork.llm.tasks import map_texts, unique_column_name
from knotwork.llm.text import NON_SPACE, Texts
from knotwork.operators.groups import skew_join

FEATURE_NAMES = (
    "length",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "stops",
    "exclamations",
    "symbols",
    "repeated_words",
    "top_word",
    "repeated_triples",
    "repeated_lines",
)

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,:;",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)
_NON_NEWLINE = bytes(byte != ord("\n") for byte in range(256))
# Smoothing term added to each ratio's denominator, since ratios are noisy for short texts.
_PRIOR_COUNT = 32


@dataclass(frozen=True)
class Gaussian:
    """A class distribution: mean, inverse Cholesky factor of the covariance, and log weight."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Distributions for labels 0 and 1. ``trained`` is true if the training data had both."""

    poor: Gaussian
    good: Gaussian
    trained: bool = True

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.02
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id, text``) labelled 0 or 1 in ``labels`` (``doc_id, label``).

    Other labels and null ids are ignored, and label rows are deduplicated. Only per-class moments
    are collected to the driver. If either class is missing, every text gets the same score: the
    proportion of label 1 with add-one smoothing.
    """

    def featurize(texts: Texts) -> Sequence:
        values = extract_features(texts)
        return [
            to_list_array(
                np.arange(len(texts) + 1) * len(FEATURE_NAMES), values.ravel()
            )
        ]

    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").select(
        "doc_id", "label"
    )
    features = map_texts(docs, featurize, "point array<double>", keep=["doc_id"])
    examples = skew_join(features, valid_labels.distinct(), "doc_id")
    augmented = examples.selectExpr(
        "int(label) AS label", "array_prepend(point, 1D) AS point"
    )
    dim = len(FEATURE_NAMES) + 1
    product_sums = F.array(
        *(F.sum(F.col("value") * F.col("point")[i]) for i in range(dim))
    )
    exploded = augmented.select("*", F.posexplode("point").alias("row", "value"))
    moments = np.zeros((2, dim, dim))
    for label, row, sums in (
        exploded.groupBy("label", "row").agg(product_sums).collect()
    ):
        moments[label, row] = sums
    return _fit_discriminant(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``score``, the probability that ``text`` is high quality.

    Texts are never truncated, and a null text is treated as empty. Duplicate rows and rows with
    null ids are preserved. A ``keep`` column named ``score`` is replaced.
    """
    return _compute_scores(docs, model, "score", keep)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged.

    A model that was not trained on both classes cannot discriminate, so it keeps all rows.
    """
    if not model.trained:
        return docs
    score_col = unique_column_name(docs, "score")
    return (
        _compute_scores(docs, model, score_col, docs.columns)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _compute_scores(
    docs: DataFrame, model: QualityModel, score_col: str, keep: Sequence[str]
) -> DataFrame:
    def score_texts(texts: Texts) -> Sequence:
        return [model.probability(extract_features(texts))]

    return map_texts(docs, score_texts, f"{score_col} double", keep)


def extract_features(texts: Texts) -> np.ndarray:
    """Return one ``FEATURE_NAMES`` row per text: log-scaled sizes and arcsine-square-root ratios."""
    words = texts.words(NON_SPACE)
    lines = texts.words(_NON_NEWLINE)
    n_bytes, n_words, n_lines = (np.diff(part.bounds) for part in (texts, words, lines))
    byte_classes = texts.translated(_BYTE_CLASS_TABLE)
    byte_counts = [
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), texts.bounds))
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]

    doc_indices = bounds_to_row_indices(words.bounds)
    hashes = words.hashes
    same_doc = doc_indices[2:] == doc_indices[:-2]
    trigrams = splitmix64(
        (hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[2:]
    )[same_doc]
    repeated_words, top_word = _count_repeats(doc_indices, hashes, len(texts))
    repeated_trigrams, _ = _count_repeats(
        doc_indices[2:][same_doc], trigrams, len(texts)
    )
    repeated_lines, _ = _count_repeats(
        bounds_to_row_indices(lines.bounds), lines.hashes, len(texts)
    )

    sizes = [
        np.log1p(n_words),
        n_bytes / np.maximum(n_words, 1),
        n_words / np.maximum(n_lines, 1),
    ]
    ratios = [(count, n_bytes) for count in byte_counts]
    ratios += [
        (count, n_words) for count in (repeated_words, top_word, repeated_trigrams)
    ]
    ratios += [(repeated_lines, n_lines)]
    ratio_features = [
        np.arcsin(np.sqrt(count / (total + _PRIOR_COUNT))) for count, total in ratios
    ]
    return np.column_stack([*map(np.log1p, sizes), *ratio_features])


def _count_repeats(
    doc_indices: np.ndarray, hashes: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's repeats (occurrences after the first), in total and for its top item."""
    doc_bits = np.uint64(n_docs.bit_length())
    keys = np.sort(
        doc_indices.view(np.uint64) << (np.uint64(64) - doc_bits) | hashes >> doc_bits
    )
    run_bounds = find_run_bounds(keys)
    run_doc_indices = doc_indices[run_bounds[:-1]]
    repeats = np.diff(run_bounds) - 1
    max_repeats = np.zeros(n_docs, np.int64)
    np.maximum.at(max_repeats, run_doc_indices, repeats)
    return np.bincount(run_doc_indices, repeats, n_docs), max_repeats


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit the model from per-class sums of the outer products of ``(1, features)``."""
    counts = moments[:, 0, 0]
    n_features = len(FEATURE_NAMES)
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        fallback_classes = (
            Gaussian.of(np.zeros(n_features), np.eye(n_features), prior)
            for prior in priors
        )
        return QualityModel(*fallback_classes, trained=False)

    def compute_mean_and_cov(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    means, covariances = zip(*map(compute_mean_and_cov, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    # The shrinkage target is spherical after standardising each feature by its overall variance.
    variances = np.diag(compute_mean_and_cov(moments.sum(axis=0))[1]) + 1e-4
    classes = []
    for mean, class_cov, prior in zip(means, covariances, priors):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        target_cov = np.diag(variances) * max(
            np.mean(np.diag(blended_cov) / variances), 1e-3
        )
        classes.append(
            Gaussian.of(
                mean, (1 - shrinkage) * blended_cov + shrinkage * target_cov, prior
            )
        )
    return QualityModel(*classes)
