"""Document scoring with a hashed maximum-entropy language model trained on the corpus.

Tokens are words split on ASCII whitespace, with A-Z lower-cased, plus one end token per text. They
are identified by 64-bit fingerprints. Every token is counted and predicted from its context (see
``maxent``). Each frequent token has its own leaf. Rare tokens are hashed into classes and split
their class's probability in proportion to their add-one counts, which stay in a DataFrame. This
keeps the model size fixed and avoids using frequent words as join keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import find_run_bounds, to_binary_array, to_list_array
from knotwork.llm.maxent import (
    FAN_OUT,
    FEATURES,
    ClassTree,
    Predictor,
    FeatureCounts,
    Tokens,
)
from knotwork.llm.tasks import (
    BLOCK_BYTES,
    checkpoint,
    map_batches,
    map_texts,
    broadcast_model,
    iter_text_blocks,
)
from knotwork.llm.text import Texts
from knotwork.operators.groups import skew_join

# Per-weight counts are shuffled in this many slices, each summed as a separate group.
_NUM_SLICES = 1_024
_MAX_WEIGHT = 12


@dataclass(frozen=True)
class LanguageModel:
    """The ``counts`` (``token, count``) of all training tokens and the fixed-size context model."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    classes: ClassTree
    leaf_masses: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    frequent_tokens: int = 2**18,
    hash_bits: int = 17,
    steps: int = 4,
    learning_rate: float = 0.6,
    damping: float = 4.0,
    rare_classes: int = 2**15,
) -> LanguageModel:
    """Count the tokens of every ``text`` and train for one epoch of ``steps`` mini-batches.

    Each step sums the exact gradient of its batch over the cluster, so partitioning affects the
    model only through rounding. A weight's update is ``learning_rate`` times its gradient, divided
    by its estimated curvature plus ``damping``. Each feature has ``2**hash_bits`` rows of weights.
    A null text is treated as empty, and duplicate rows are counted. With empty input, every token
    gets probability 1.
    """
    texts = docs.selectExpr("string(text) AS text")
    partial_counts = map_batches(texts, _count_tokens, "token bigint, count bigint")
    totals = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    counts = checkpoint(totals, tokens=F.sum("count"))
    train_tokens = counts.metrics["tokens"] or 0
    top_tokens = _get_most_frequent_tokens(counts.frame, frequent_tokens)
    n_classes = max(1, min(rare_classes, counts.rows - len(top_tokens)))
    leaf_counts = _compute_leaf_counts(counts.frame, top_tokens, n_classes)
    classes = ClassTree.of(top_tokens["token"].to_numpy(), leaf_counts)

    weights = np.zeros((len(FEATURES), 2**hash_bits, FAN_OUT), np.float32)
    # Every task emits a fixed-size gradient, so coalesce to about half an input split per task.
    n_tasks = max(1, math.ceil(2 * texts.rdd.getNumPartitions() / steps))
    for step in range(steps):
        batch = texts.filter(F.pmod(F.xxhash64("text"), F.lit(steps)) == step).coalesce(
            n_tasks
        )
        predictor_bc = broadcast_model(docs.sparkSession, Predictor(classes, weights))
        observed, expected = _compute_feature_counts(batch, predictor_bc, weights.shape)
        predictor_bc.destroy()
        update = (observed - expected) / ((observed + expected) / 2 + damping)
        weights += learning_rate / math.sqrt(1 + step) * update
        weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=weights)
    return LanguageModel(
        counts.frame, train_tokens, counts.rows, classes, leaf_counts, weights
    )


def score_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row's full ``text``.

    ``score`` is the text's log10 probability under the model, and ``base_score`` the same under an
    add-one unigram model. ``n_known`` counts the tokens seen in training. A null or empty text has
    only the end token. Duplicate rows and null ids each get a row; other columns are ignored.
    """
    model_state = Predictor(model.classes, model.weights), np.log10(model.leaf_masses)
    model_bc = broadcast_model(docs.sparkSession, model_state)

    def score_texts(texts: Texts) -> Sequence:
        predictor, log_masses = model_bc.value
        tokens = Tokens.of(texts)
        leaves = predictor.classes.leaves(tokens.keys)
        is_rare = leaves >= predictor.classes.rare
        masses = log_masses[leaves]
        rare_indices = np.flatnonzero(is_rare)
        return (
            np.diff(tokens.bounds),
            tokens.totals(masses * ~is_rare),
            tokens.totals(
                predictor.log10_probabilities(tokens, leaves) - masses * is_rare
            ),
            to_list_array(
                np.searchsorted(rare_indices, tokens.bounds), tokens.keys[rare_indices]
            ),
        )

    schema = "n_tokens bigint, log_mass double, leaf_score double, rare array<bigint>"
    leaf_scores = map_texts(docs, score_texts, schema, keep=["doc_id"])
    rows = checkpoint(leaf_scores, row_id="row").frame
    known_rare = skew_join(
        rows.selectExpr("row", "explode(rare) AS token"), model.counts, "token"
    )
    rare_totals = known_rare.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_mass"),
    )
    with_n_rare = rows.withColumn("n_rare", F.size("rare"))
    n_rare = F.col("n_rare")
    rare_mass = F.coalesce("rare_mass", F.lit(0.0))
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return with_n_rare.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - n_rare + F.coalesce("rare_known", F.lit(0))).alias(
            "n_known"
        ),
        (F.col("log_mass") - F.col("n_tokens") * log_total + rare_mass).alias(
            "base_score"
        ),
        (F.col("leaf_score") + rare_mass).alias("score"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for _, texts in iter_text_blocks(batches, limit=4 * BLOCK_BYTES):
        keys = np.sort(Tokens.of(texts).keys)
        run_bounds = find_run_bounds(keys)
        yield keys[run_bounds[:-1]], np.diff(run_bounds)


def _get_most_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` top tokens, using a histogram cutoff so no task collects them all."""
    bucket = F.floor(16 * F.log2("count"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    cutoff = next(
        (row[0] for row, total in zip(histogram, running_totals) if total > limit), -1
    )
    return counts.filter(bucket > cutoff).toArrow().sort_by("token")


def _compute_leaf_counts(
    counts: DataFrame, top_tokens: pa.Table, n_classes: int
) -> np.ndarray:
    """Return add-one counts of ``top_tokens``, then of each class (plus one for unseen tokens)."""
    tokens = top_tokens["token"].to_numpy()
    token_counts = top_tokens["count"].to_numpy() + 1
    by_class = counts.groupBy(F.pmod("token", F.lit(n_classes))).agg(
        F.sum(F.col("count") + 1)
    )
    class_ids, totals = (column.to_numpy() for column in by_class.toArrow().columns)
    class_counts = np.ones(n_classes, np.int64)
    class_counts[class_ids] += totals
    np.subtract.at(class_counts, tokens % n_classes, token_counts)
    return np.append(token_counts, class_counts)


def _compute_feature_counts(
    texts: DataFrame, model: Broadcast, shape: tuple[int, ...]
) -> np.ndarray:
    """Return the observed and expected counts of every weight's feature in ``texts``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        feature_counts = FeatureCounts(model.value)
        for _, block in iter_text_blocks(batches):
            feature_counts.add(Tokens.of(block))
        sliced = feature_counts.counts.reshape(_NUM_SLICES, -1)
        for ids in np.split(np.arange(_NUM_SLICES), 32):
            yield ids, to_binary_array(
                np.arange(len(ids) + 1) * sliced.shape[1], sliced[ids]
            )

    def sum_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (value.as_buffer() for batch in batches for value in batch["sums"])
        total = sum(
            np.frombuffer(buffer, np.float32).astype(np.float64) for buffer in buffers
        )
        yield pa.record_batch(
            {"slice": [key[0]], "sums": [total.astype(np.float32).tobytes()]}
        )

    schema = "slice bigint, sums binary"
    slices = map_batches(texts, count_partition, schema).groupBy("slice")
    summed = checkpoint(slices.applyInArrow(sum_slice, schema))
    totals = np.zeros((*shape[:-1], 2, FAN_OUT), np.float32)
    for slice_id, sums in summed.frame.collect():
        totals.reshape(_NUM_SLICES, -1)[slice_id] = np.frombuffer(sums, np.float32)
    summed.release()
    return np.moveaxis(totals, -2, 0)
