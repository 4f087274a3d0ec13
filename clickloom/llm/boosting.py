"""Gradient-boosted trees that are fitted on a bounded sample and scored as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_THRESHOLDS = 32
_RIDGE = 1.0
_LEAST_GAIN = 0.5


@dataclass(frozen=True)
class TreeNode:
    """A decision tree split. Rows with feature value <= `threshold` go to `low`; a float child is a leaf."""

    feature: int
    threshold: float
    low: TreeNode | float
    high: TreeNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to log odds, with a slope and intercept for calibration."""

    trees: tuple[TreeNode | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def probability_sql(self, feature_exprs: Sequence[str]) -> str:
        """Return the SQL equivalent of `probabilities`, given a SQL expression for each feature."""
        margin = " + ".join(_tree_to_sql(tree, feature_exprs) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy Platt-scaled on held-out rows. Smoothed targets keep the slope finite for separable classes."""
        targets = np.where(
            labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        design = np.column_stack([self.margins(features), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(design @ coefficients)
            hessian = design.T @ (
                design * (probs * (1 - probs))[:, None]
            ) + 1e-6 * np.eye(2)
            coefficients -= np.linalg.solve(hessian, design.T @ (probs - targets))
        return BoostedTrees(self.trees, *coefficients.tolist())


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 40,
    max_depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit a tree ensemble using Newton boosting with logistic loss."""
    quantiles = np.linspace(0, 1, _MAX_THRESHOLDS)
    thresholds = [
        np.unique(np.quantile(np.unique(column), quantiles, method="lower"))
        for column in features.T
    ]
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, features.T)
        ]
    )
    histogram_indices = bins + _MAX_THRESHOLDS * np.arange(len(thresholds))

    def build_cumulative_histogram(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            histogram_indices[rows].ravel(),
            values[rows].repeat(len(thresholds)),
            _MAX_THRESHOLDS * len(thresholds),
        )
        return sums.reshape(-1, _MAX_THRESHOLDS).cumsum(axis=1)

    def grow_tree(
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> TreeNode | float:
        residual_sum = residuals[rows].sum()
        hessian_sum = hessians[rows].sum() + _RIDGE
        if remaining_depth:
            low_residual = build_cumulative_histogram(rows, residuals)
            low_hessian = build_cumulative_histogram(rows, hessians)
            gains = low_residual**2 / (low_hessian + _RIDGE) + (
                residual_sum - low_residual
            ) ** 2 / (hessian_sum - low_hessian)
            if gains.max() - residual_sum**2 / hessian_sum > _LEAST_GAIN:
                feature, split_bin = divmod(int(gains.argmax()), _MAX_THRESHOLDS)
                is_low = bins[rows, feature] <= split_bin
                low, high = (
                    grow_tree(rows[mask], residuals, hessians, remaining_depth - 1)
                    for mask in (is_low, ~is_low)
                )
                return TreeNode(
                    feature, float(thresholds[feature][split_bin]), low, high
                )
        return float(learning_rate * residual_sum / hessian_sum)

    ensemble, margins = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = _sigmoid(margins)
        ensemble.append(
            grow_tree(
                np.arange(len(labels)), labels - probs, probs * (1 - probs), max_depth
            )
        )
        margins += _predict_tree(ensemble[-1], features)
    return BoostedTrees(tuple(ensemble))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _predict_tree(tree: TreeNode | float, features: np.ndarray) -> np.ndarray | float:
    if isinstance(tree, float):
        return tree
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: TreeNode | float, feature_exprs: Sequence[str]) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    low = _tree_to_sql(tree.low, feature_exprs)
    high = _tree_to_sql(tree.high, feature_exprs)
    return f"CASE WHEN {feature_exprs[tree.feature]} <= {tree.threshold!r}D THEN {low} ELSE {high} END"
