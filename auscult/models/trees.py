"""Symmetric (oblivious) decision trees, in which all nodes at a level share the same split."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from auscult.functions.arrays import expit


def compute_leaf_indices(
    feature_matrix: np.ndarray, features: Sequence[int], borders: Sequence[float]
) -> np.ndarray:
    """Compute each row's leaf index: one bit per level, root first, set if the feature exceeds the border."""
    leaf_indices = np.zeros(
        feature_matrix.shape[1], np.min_scalar_type(2 ** len(features) - 1)
    )
    for feature, border in zip(features, borders):
        leaf_indices += leaf_indices
        leaf_indices += (feature_matrix[feature] > border).view(np.uint8)
    return leaf_indices


class SymmetricTree(NamedTuple):
    """A tree with one split (feature index and border) per level, and a value and weight per leaf."""

    features: tuple[int, ...]
    borders: tuple[float, ...]
    leaf_values: np.ndarray
    leaf_weights: np.ndarray

    def leaves(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, given an (n_features, n_rows) matrix."""
        return compute_leaf_indices(feature_matrix, self.features, self.borders)

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's leaf value."""
        return self.leaf_values.take(self.leaves(feature_matrix))

    def expected_value(self) -> float:
        """Return the mean prediction over the training rows."""
        return float(np.average(self.leaf_values, weights=self.leaf_weights))

    def shapley_values(self) -> dict[int, np.ndarray]:
        """Compute the exact Shapley value of each split feature, per leaf.

        A row's leaf index encodes the outcome of every split, so it fully determines the row's contributions.
        """
        features = sorted(set(self.features))
        contributions = {
            feature: np.zeros((2,) * len(self.features)) for feature in features
        }
        for coalition, value in self._worths().items():
            for feature in features:
                weight = 1 / (
                    len(features)
                    * math.comb(len(features) - 1, len(coalition - {feature}))
                )
                contributions[feature] += (
                    weight * value if feature in coalition else -weight * value
                )
        return {feature: by_leaf.ravel() for feature, by_leaf in contributions.items()}

    def _worths(self) -> dict[frozenset[int], np.ndarray]:
        """Compute the expected leaf value for each feature coalition, marginalising out other features bottom-up."""
        shape = (2,) * len(self.features)
        weights = self.leaf_weights.reshape(shape)
        expectations = {frozenset(): self.leaf_values.reshape(shape)}
        for level, feature in reversed(list(enumerate(self.features))):
            if feature not in self.features[level + 1 :]:
                expectations |= {
                    coalition | {feature}: value
                    for coalition, value in expectations.items()
                }
            parent_weights = weights.sum(axis=level, keepdims=True)
            fractions, weights = weights / parent_weights, parent_weights
            expectations = {
                coalition: (
                    value
                    if feature in coalition
                    else (value * fractions).sum(axis=level, keepdims=True)
                )
                for coalition, value in expectations.items()
            }
        return expectations


class TreeEnsemble(NamedTuple):
    """A boosted tree ensemble. A row's margin (log odds of disease) is the bias plus the sum of its leaf values."""

    feature_names: tuple[str, ...]
    bias: float
    trees: tuple[SymmetricTree, ...]

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict each row's margin, given an (n_features, n_rows) matrix."""
        margins = np.full(feature_matrix.shape[1], self.bias)
        for tree in self.trees:
            margins += tree.predict(feature_matrix)
        return margins

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict each row's uncalibrated probability."""
        return expit(self.margins(feature_matrix))

    def expected_margin(self) -> float:
        """Return the expected margin when no features are known (the SHAP base value)."""
        return self.bias + sum(tree.expected_value() for tree in self.trees)
