"""Toxicity detection by multiple-instance learning: sentence scores from document labels.

A logistic model over words, word stems and bigrams gives the probability that a sentence is toxic.
A document is toxic if any of its sentences is, or with a small leak probability that accounts for
unmodelled causes (noisy-or; Viola, Platt and Zhang, "Multiple Instance Boosting", 2005). Weights
are sparse and non-negative, so adding benign text cannot mask a toxic sentence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import (
    distinct,
    from_list_array,
    splitmix64,
    bounds_to_row_indices,
    find_run_bounds,
    sliding_uint64,
    to_list_array,
)
from knotwork.llm.tasks import checkpoint, map_batches, map_texts, iter_text_blocks
from knotwork.llm.text import ALPHANUMERIC, Texts, to_span_lists
from knotwork.runtime import Snapshot

_SENTENCE_TERMINATORS = bytes(byte in b".!?\n" for byte in range(256))
_STEM_BYTES = range(4, 9)
# Log odds of a sentence with no features: a million of them raise a text's score by about 2%.
_NON_TOXIC_LOG_ODDS = -18.0
# Prior: about one term in a thousand is expected to be toxic.
_CHANCE_LOG_ODDS = 7.0
# Bigrams far outnumber single words, so they produce more spurious correlations.
_PAIR_LOG_ODDS = 7.0
_SCORE_FIELDS = (
    "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class Sentences:
    """A block's sentences as byte spans, and each ``term`` with the index of its ``sentence``.

    A term is a fingerprint whose lowest bit is set for bigrams.
    """

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    term: np.ndarray
    sentence: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Sentences:
        words = texts.words(ALPHANUMERIC)
        terminators = np.flatnonzero(texts.translated(_SENTENCE_TERMINATORS).view(bool))
        sentence_bounds = distinct(
            np.concatenate((words.bounds, np.searchsorted(words.starts, terminators)))
        )
        sentence_idx = bounds_to_row_indices(sentence_bounds)
        prefixes = sliding_uint64(texts.data.lower())[words.starts]
        terms, term_sentence_idx = [words.hashes], [sentence_idx]
        for stem_length in _STEM_BYTES:
            long_word_idx = np.flatnonzero(words.ends - words.starts > stem_length)
            terms.append(
                splitmix64(
                    prefixes[long_word_idx] & np.uint64(2 ** (8 * stem_length) - 1)
                )
            )
            term_sentence_idx.append(sentence_idx[long_word_idx])
        second_word_idx = np.flatnonzero(sentence_idx[1:] == sentence_idx[:-1]) + 1
        bigrams = (
            splitmix64(words.hashes[second_word_idx - 1])
            + words.hashes[second_word_idx]
        )
        terms = [
            *(unigrams & ~np.uint64(1) for unigrams in terms),
            bigrams | np.uint64(1),
        ]
        term_sentence_idx.append(sentence_idx[second_word_idx])
        spans = words.starts[sentence_bounds[:-1]], words.ends[sentence_bounds[1:] - 1]
        doc_idx = bounds_to_row_indices(np.searchsorted(sentence_bounds, words.bounds))
        return cls(
            *spans,
            doc_idx,
            np.concatenate(terms).view(np.int64),
            np.concatenate(term_sentence_idx),
        )

    def holding(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) pairs where a feature occurs."""
        feature_idx = pd.Index(features).get_indexer(self.term)
        matches = np.flatnonzero(feature_idx >= 0)
        stride = max(len(features), 1)
        return np.divmod(
            distinct(self.sentence[matches] * stride + feature_idx[matches]), stride
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fingerprints of the feature terms (``cues``), their weights, and the leak log odds."""

    cues: np.ndarray
    weights: np.ndarray
    leak_log_odds: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 2_000_000,
    max_occurrences: int = 1_000_000,
    l1_penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id, text``) and binary ``labels`` (``doc_id, label``).

    Training uses a hash-based sample of at most ``max_examples`` labels. Every term that occurs
    mostly in the sample's toxic documents becomes a feature; the sample is halved until there are
    at most ``max_features`` features. If they occur more than ``max_occurrences`` times, documents
    are downsampled to about that many occurrences before the weights are fitted. Null ids and
    labels other than 0 or 1 are ignored, and most near-duplicate texts are deduplicated. Without
    positive examples, the model classifies nothing as toxic.
    """
    valid_labels_df = (
        labels.where("label IN (0, 1)")
        .selectExpr("doc_id", "int(label) AS label")
        .distinct()
    )
    sample_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    labelled_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    minhash_df = map_texts(
        labelled_df, _near_duplicate_key, "family bigint", keep=["label", "text"]
    )
    deduplicated_df = minhash_df.groupBy("label", "family").agg(
        F.min("text").alias("text")
    )
    candidates_df = deduplicated_df.withColumn(
        "draw", F.xxhash64("text") / 2.0**64 + 0.5
    )
    examples, features, spurious_probs = _select_examples_and_features(
        candidates_df, max_features
    )
    bags = _build_feature_bags(examples.frame, features, max_occurrences)
    examples.release()
    weights, leak_log_odds = _maximise_likelihood(bags, l1_penalty * spurious_probs)
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak_log_odds)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep: Sequence[str] = ("doc_id",),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the ``keep`` columns, toxicity ``score`` and ``offending`` sentences for each row.

    ``offending`` lists the sentences that score at least ``threshold``, as UTF-8 byte spans with
    their scores. ``text`` is never truncated, and a null or empty text gets the leak probability.
    Duplicate rows and null ids are preserved. Output columns replace kept columns of the same name.
    """

    def score_texts(texts: Texts) -> Sequence:
        sentences = Sentences.of(texts)
        sentence_idx, feature_idx = sentences.holding(model.cues)
        log_odds = _NON_TOXIC_LOG_ODDS + np.bincount(
            sentence_idx, model.weights[feature_idx], len(sentences.doc)
        )
        hazard = np.bincount(sentences.doc, np.logaddexp(0, log_odds), len(texts))
        probs = _sigmoid(log_odds)
        flagged = np.flatnonzero(probs >= threshold)
        offending = to_span_lists(
            texts.bounds,
            sentences.starts[flagged],
            sentences.ends[flagged],
            score=probs[flagged],
        )
        return -np.expm1(-hazard - np.logaddexp(0, model.leak_log_odds)), offending

    return map_texts(docs, score_texts, _SCORE_FIELDS, keep)


def _near_duplicate_key(texts: Texts) -> Sequence:
    """Compute a MinHash key to group near duplicates, which would make any word look predictive."""
    words = texts.words(ALPHANUMERIC)
    keys = np.zeros(len(texts), np.uint64)
    for doc_idx, hashes in enumerate(np.split(words.hashes, words.bounds[1:-1])):
        shingles = (
            splitmix64(splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
            if len(hashes) > 2
            else hashes
        )
        keys[doc_idx] = distinct(shingles)[:2].sum()
    return [keys.view(np.int64)]


def _select_examples_and_features(
    candidates_df: DataFrame, limit: int
) -> tuple[Snapshot, np.ndarray, np.ndarray]:
    """Downsample the examples until they contain at most ``limit`` predictive terms.

    Returns the examples, those terms, and the probability that each term is spurious. The fit
    penalises a term only in proportion to that probability. Otherwise a toxic term that always
    co-occurs with others would be explained away.
    """
    toxic_count = F.count_if(F.col("label") == 1)
    fraction = 1.0
    examples = checkpoint(candidates_df, toxic=toxic_count)
    while (
        predictive_terms := checkpoint(_find_predictive_terms(examples))
    ).rows > limit:
        fraction, previous = fraction / 2, examples
        examples = checkpoint(
            previous.frame.where(F.col("draw") < fraction), toxic=toxic_count
        )
        previous.release()
        predictive_terms.release()
    terms, evidence = (
        column.to_numpy()
        for column in predictive_terms.frame.toArrow().sort_by("term").columns
    )
    predictive_terms.release()
    # Passages shared between examples cause stronger spurious correlations as the sample grows.
    threshold = max(_CHANCE_LOG_ODDS, 0.4 * examples.metrics["toxic"] ** 0.5)
    return (
        examples,
        terms,
        _sigmoid(threshold + _PAIR_LOG_ODDS * (terms & 1) - evidence),
    )


def _find_predictive_terms(examples: Snapshot) -> DataFrame:
    """Return ``term, evidence`` for the terms that occur mostly in toxic documents."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows, texts in iter_text_blocks(batches):
            sentences = Sentences.of(texts)
            codes, terms = pd.factorize(sentences.term)
            term_doc_pairs = distinct(
                codes * len(texts) + sentences.doc[sentences.sentence]
            )
            term_idx, doc_idx = np.divmod(term_doc_pairs, len(texts))
            toxic_term_idx = term_idx[rows["label"].to_numpy()[doc_idx] == 1]
            yield terms, np.bincount(term_idx), np.bincount(
                toxic_term_idx, minlength=len(terms)
            )

    counts_df = map_batches(
        examples.frame, count_doc_frequencies, "term bigint, docs bigint, toxic bigint"
    )
    totals_df = counts_df.groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")
    )
    base_rate = (examples.metrics["toxic"] + 1) / (examples.rows + 2)
    toxic_rate = F.col("toxic") / (F.col("docs") + 1e-6)
    kl_divergence = toxic_rate * F.log(toxic_rate / base_rate) + (
        1 - toxic_rate
    ) * F.log((1 - toxic_rate) / (1 - base_rate))
    predictive_df = totals_df.where(
        (F.col("toxic") > 1) & (toxic_rate > (1 + base_rate) / 2)
    )
    return predictive_df.select(
        "term", (F.col("docs") * kl_divergence).alias("evidence")
    )


def _build_feature_bags(
    examples_df: DataFrame, features: np.ndarray, max_occurrences: int
) -> pa.Table:
    """Collect each example's ``label`` and its feature occurrences as ``sentence, cue`` indices."""

    def extract_features(texts: Texts) -> Sequence:
        sentences = Sentences.of(texts)
        sentence_idx, feature_idx = sentences.holding(features)
        bounds = np.searchsorted(sentences.doc[sentence_idx], np.arange(len(texts) + 1))
        return to_list_array(bounds, sentence_idx), to_list_array(bounds, feature_idx)

    schema = "sentence array<bigint>, cue array<bigint>"
    features_df = map_texts(examples_df, extract_features, schema, ["label", "draw"])
    bags = checkpoint(features_df, size=F.sum(F.size("cue")), drawn=F.max("draw"))
    fraction = (
        (bags.metrics["drawn"] or 1) * max_occurrences / (bags.metrics["size"] or 1)
    )
    table = bags.frame.where(F.col("draw") <= fraction).toArrow()
    bags.release()
    return table.sort_by([("draw", "ascending"), ("label", "ascending")])


def _maximise_likelihood(
    bags: pa.Table, penalties: np.ndarray, num_steps: int = 600
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and leak log odds with Adam on the L1-penalised noisy-or likelihood.

    Each weight is initialised high enough to flag a sentence on its own, because the gradient
    vanishes for sentences with near-zero probability.
    """
    is_toxic = bags["label"].to_numpy() == 1
    bounds, sentence_idx = from_list_array(bags["sentence"].combine_chunks())
    feature_idx = from_list_array(bags["cue"].combine_chunks())[1].to_numpy()
    run_bounds = find_run_bounds(bounds_to_row_indices(bounds), sentence_idx.to_numpy())
    sentence_idx = bounds_to_row_indices(run_bounds)
    doc_idx = bounds_to_row_indices(bounds)[run_bounds[:-1]]

    params = np.append(np.full(len(penalties), 4 - _NON_TOXIC_LOG_ODDS), -3.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        log_odds = _NON_TOXIC_LOG_ODDS + np.bincount(
            sentence_idx, params[feature_idx], len(doc_idx)
        )
        leak_prob = _sigmoid(params[-1])
        hazard = np.bincount(
            doc_idx, np.logaddexp(0, log_odds), len(is_toxic)
        ) - np.log1p(-leak_prob)
        hazard_grad = np.where(is_toxic, -1 / np.expm1(np.minimum(hazard, 50)), 1.0)
        weight_grad = np.bincount(
            feature_idx,
            (hazard_grad[doc_idx] * _sigmoid(log_odds))[sentence_idx],
            len(penalties),
        )
        gradient = np.append(weight_grad + penalties, hazard_grad.sum() * leak_prob)
        first_moment += 0.3 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        params -= (
            0.3 * (1 - step / num_steps) * first_moment / np.sqrt(second_moment + 1e-4)
        )
        params[:-1], params[-1] = np.maximum(params[:-1], 0), np.clip(
            params[-1], -12, 12
        )
    return params[:-1], float(params[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
