"""Numerical routines for a hashed maximum-entropy language model, one block of texts at a time.

A token's probability is factored through a class hierarchy (Goodman, "Classes for Fast Maximum
Entropy Training", 2001): each factor is an exact softmax over at most ``FAN_OUT`` children. A
child's logit is its unigram log prior plus one weight per context feature. Each feature and class
pair hashes to one row of weights (Mikolov et al., "Strategies for Training Large Scale Neural
Network Language Models", 2011), so the model size is independent of the number of n-grams.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from knotwork.llm.arrays import GOLDEN_GAMMA, splitmix64, bounds_to_row_indices
from knotwork.llm.text import NON_SPACE, Texts

FAN_OUT = 8
END_TOKEN = 0
# Lookback distances of each context feature: bigram, trigram and skip-bigram.
FEATURES = ((1,), (1, 2), (2,))

_BATCH_TOKENS = 16_384
_ONES = np.ones(FAN_OUT, np.float32)


@dataclass(frozen=True)
class Tokens:
    """Each text's word fingerprints followed by ``END_TOKEN``, with text offsets in ``bounds``."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        words = texts.words(NON_SPACE)
        keys = np.insert(words.hashes.view(np.int64), words.bounds[1:], END_TOKEN)
        return cls(keys, words.bounds + np.arange(len(words.bounds)))

    def contexts(self) -> np.ndarray:
        """Return a context hash per feature and token, left-padding texts with ``END_TOKEN``."""
        position = (
            np.arange(len(self.keys)) - self.bounds[bounds_to_row_indices(self.bounds)]
        )
        hashes = np.zeros((len(FEATURES), len(self.keys)), np.uint64)
        for row, distances in zip(hashes, FEATURES):
            for distance in distances:
                row *= GOLDEN_GAMMA
                row += np.where(
                    position < distance, END_TOKEN, np.roll(self.keys, distance)
                ).view(np.uint64)
        return splitmix64(hashes).astype(np.uint32)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.add.reduceat(values, self.bounds[:-1])


@dataclass(frozen=True)
class ClassTree:
    """A Huffman tree whose leaves are the frequent ``tokens``, then the hashed rare-token classes.

    Each node is child number ``choice`` of class ``parent``. Class ``c`` is node ``n_leaves + c``,
    and the last class is the root. Frequent tokens are near the root and need few softmaxes.
    """

    tokens: pd.Index
    parent: np.ndarray
    choice: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, leaf_counts: np.ndarray) -> ClassTree:
        heap = sorted(zip(leaf_counts.tolist(), range(len(leaf_counts))))
        n_classes = max(1, -(-(len(leaf_counts) - 1) // (FAN_OUT - 1)))
        parent, choice = np.full((2, len(leaf_counts) + n_classes), -1)
        priors = np.zeros((n_classes, FAN_OUT), np.float32)
        for class_id in range(n_classes):
            n_children = len(heap) - (n_classes - 1 - class_id) * (FAN_OUT - 1)
            weights, nodes = map(
                list, zip(*(heapq.heappop(heap) for _ in range(n_children)))
            )
            parent[nodes], choice[nodes] = class_id, range(n_children)
            priors[class_id, :n_children] = np.divide(weights, sum(weights))
            heapq.heappush(heap, (sum(weights), len(leaf_counts) + class_id))
        return cls(pd.Index(tokens), parent, choice, priors)

    @property
    def rare(self) -> int:
        """The index of the first leaf shared by rare tokens."""
        return len(self.tokens)

    @property
    def n_leaves(self) -> int:
        return len(self.parent) - len(self.shares)

    def leaves(self, keys: np.ndarray) -> np.ndarray:
        """Return the leaf index of every token."""
        leaf_ids = self.tokens.get_indexer(keys)
        rare_indices = np.flatnonzero(leaf_ids < 0)
        leaf_ids[rare_indices] = self.rare + keys[rare_indices] % (
            self.n_leaves - self.rare
        )
        return leaf_ids


@dataclass(frozen=True)
class SoftmaxFactors:
    """One softmax per token index in ``at``, with weight ``rows`` by feature and the ``chosen`` child.

    A child's probability is its entry in ``odds`` divided by that row's ``total``.
    """

    at: np.ndarray
    rows: np.ndarray
    chosen: np.ndarray
    odds: np.ndarray
    total: np.ndarray


class Predictor:
    """The model with fixed weights, exponentiated up front to avoid a per-token ``exp``."""

    def __init__(self, classes: ClassTree, weights: np.ndarray) -> None:
        self.classes = classes
        self.factors = np.exp(weights)
        self._salts = splitmix64(
            np.arange(1, len(classes.shares) + 1, dtype=np.uint64)
        ).astype(np.uint32)

    def softmaxes(self, tokens: Tokens, leaves: np.ndarray) -> Iterator[SoftmaxFactors]:
        """Yield every token's softmax factors from leaf to root, in batches that fit CPU cache."""
        classes = self.classes
        row_mask = self.factors.shape[1] - 1
        contexts = tokens.contexts()
        root = len(classes.shares) - 1
        for start in range(0, len(leaves), _BATCH_TOKENS):
            nodes = leaves[start : start + _BATCH_TOKENS]
            indices = start + np.arange(len(nodes))
            while len(indices):
                parent = classes.parent.take(nodes)
                hashes = contexts.take(indices, axis=1) ^ self._salts.take(parent)
                rows = (hashes & row_mask).astype(np.int64)
                odds = classes.shares.take(parent, axis=0)
                for table, row in zip(self.factors, rows):
                    odds *= table.take(row, axis=0)
                yield SoftmaxFactors(
                    indices, rows, classes.choice.take(nodes), odds, odds @ _ONES
                )
                non_root = np.flatnonzero(parent < root)
                indices = indices.take(non_root)
                nodes = parent.take(non_root) + classes.n_leaves

    def log10_probabilities(self, tokens: Tokens, leaves: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's leaf given the preceding tokens."""
        probs = np.ones(len(leaves))
        for level in self.softmaxes(tokens, leaves):
            targets = np.arange(0, level.odds.size, FAN_OUT) + level.chosen
            np.multiply.at(
                probs, level.at, (level.odds.take(targets) / level.total).astype(float)
            )
        return np.log10(probs)


class FeatureCounts:
    """Accumulates the observed and expected counts of each weight's feature.

    Their difference is the gradient of the log-likelihood. ``counts[feature, row]`` stores both
    contiguously so that they share a cache line.
    """

    def __init__(self, predictor: Predictor) -> None:
        self._predictor = predictor
        self.counts = np.zeros((*predictor.factors.shape[:2], 2, FAN_OUT), np.float32)

    def add(self, tokens: Tokens) -> None:
        leaves = self._predictor.classes.leaves(tokens.keys)
        for level in self._predictor.softmaxes(tokens, leaves):
            # View pairs of floats as complex numbers to halve the number of scatter-adds.
            prob_pairs = (level.odds / level.total[:, None]).view(np.complex64).T
            for table, rows in zip(
                self.counts.reshape(len(FEATURES), -1), level.rows * FAN_OUT
            ):
                np.add.at(table, 2 * rows + level.chosen, np.float32(1))
                for offset, pair in enumerate(prob_pairs, FAN_OUT // 2):
                    np.add.at(table.view(np.complex64)[offset:], rows, pair)
