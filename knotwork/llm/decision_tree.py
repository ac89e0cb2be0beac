"""A binary classification tree trained with Gini impurity (Breiman et al., 1984)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows with ``feature <= threshold`` to ``low``. Leaves are bools."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a decision tree to boolean labels.

    Ties are broken by lowest feature index, then lowest threshold. A leaf with equal class counts
    predicts False. A subtree is pruned unless it corrects more errors than it has splits.
    """
    n_samples, n_positive = len(labels), labels.sum()
    majority = bool(2 * n_positive > n_samples)
    if not max_depth or n_positive in (0, n_samples):
        return majority
    order = np.argsort(features.T, axis=1, kind="stable")
    values = np.take_along_axis(features.T, order, axis=1)
    n_low = np.arange(1, n_samples)
    n_low_positive = labels[order].cumsum(axis=1)[:, :-1]
    purity = n_low_positive**2 / n_low + (n_positive - n_low_positive) ** 2 / (
        n_samples - n_low
    )
    is_valid = (values[:, 1:] > values[:, :-1]) & (
        np.minimum(n_low, n_samples - n_low) >= min_leaf
    )
    if not is_valid.any():
        return majority
    feature, split_index = np.unravel_index(
        np.where(is_valid, purity, -1).argmax(), purity.shape
    )
    threshold = float(values[feature, split_index : split_index + 2].mean())
    low_mask = features[:, feature] <= threshold
    child_masks = (low_mask, ~low_mask)
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in child_masks
    )
    split = Split(int(feature), threshold, low, high)
    error_reduction = (labels != majority).sum() - (
        labels != predict(split, features)
    ).sum()
    return split if error_reduction > _count_splits(split) else majority


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the predicted label for each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    low_mask = features[:, tree.feature] <= tree.threshold
    return np.where(low_mask, predict(tree.low, features), predict(tree.high, features))


def _count_splits(tree: Tree) -> int:
    return (
        0
        if isinstance(tree, bool)
        else 1 + _count_splits(tree.low) + _count_splits(tree.high)
    )
