"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays.

Trees are grown on histograms with second-order gains (Chen and Guestrin, "XGBoost", 2016). A split
on a constrained feature must have child values that satisfy the constraint. Their midpoint then
bounds both subtrees, so the whole ensemble is monotonic in that feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_BINS = 128
_L2_PENALTY = 1.0
_MIN_SAMPLES_LEAF = 3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with a row per tree and a column per node. Node i has children 2i and 2i + 1.

    A sample goes right if its ``feature`` exceeds the ``threshold``. An unsplit node has an
    infinite threshold and stores its ``value`` in its leftmost leaf, so all paths have equal depth.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row, vectorized over rows and trees."""
        trees = np.arange(len(self.value))
        rows = np.arange(len(features))[:, None]
        nodes = np.ones((len(features), len(trees)), np.int64)
        for _ in range(self.value.shape[1].bit_length() - 2):
            values = features[rows, self.feature[trees, nodes]]
            nodes = 2 * nodes + (values > self.threshold[trees, nodes])
        return _sigmoid(self.base + self.value[trees, nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.25,
) -> Forest:
    """Fit a classifier to 0/1 labels. Each feature's monotonic constraint is 1 (non-decreasing),
    -1 (non-increasing) or 0 (unconstrained). With no training rows, the model predicts 0.5.
    """
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (num_trees if len(labels) else 0, 2 ** (max_depth + 1))
    forest = Forest(
        base, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )
    bin_edges = [_cut_points(column) for column in features.T]
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)], axis=1
    )
    margins = np.full(len(labels), base)

    for tree in range(shape[0]):
        probs = _sigmoid(margins)
        grad_stats = np.stack(
            [labels - probs, probs * (1 - probs), np.ones(len(labels))]
        )
        stack = [(1, np.arange(len(labels)), (-np.inf, np.inf))]
        while stack:
            node, rows, bounds = stack.pop()
            if node >= 2**max_depth:
                forest.value[tree, node] = (
                    learning_rate
                    * _fit_leaf(grad_stats[:, rows].sum(axis=1), bounds)[0]
                )
                margins[rows] += forest.value[tree, node]
            elif split := _find_best_split(
                bins[rows], grad_stats[:, rows], np.array(constraints), bounds
            ):
                feature, goes_right, left_bounds, right_bounds = split
                left, right = rows[~goes_right], rows[goes_right]
                gap = features[left, feature].max(), features[right, feature].min()
                forest.feature[tree, node], forest.threshold[tree, node] = (
                    feature,
                    np.mean(gap),
                )
                stack += [
                    (2 * node, left, left_bounds),
                    (2 * node + 1, right, right_bounds),
                ]
            else:
                stack.append((2 * node, rows, bounds))
    return forest


def _cut_points(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return distinct[:: len(distinct) // (_MAX_BINS - 1) + 1]


def _fit_leaf(
    sums: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best bounded leaf value and its gain, given negative gradient and Hessian sums."""
    neg_gradient = sums[0]
    hessian = sums[1] + _L2_PENALTY
    value = np.clip(neg_gradient / hessian, *bounds)
    return value, neg_gradient * value - hessian * value**2 / 2


def _find_best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
) -> tuple | None:
    """Return the split feature, right-child mask and child bounds; None if the gain is too low."""
    num_features = bins.shape[1]
    flat_bins = (bins + np.arange(num_features) * _MAX_BINS).ravel()
    histograms = [
        np.bincount(flat_bins, np.repeat(stat, num_features), num_features * _MAX_BINS)
        for stat in grad_stats
    ]
    left = np.reshape(histograms, (-1, num_features, _MAX_BINS)).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    (left_value, left_gain), (right_value, right_gain) = _fit_leaf(
        left, bounds
    ), _fit_leaf(right, bounds)

    is_monotonic = constraints[:, None] * (right_value - left_value) >= 0
    is_valid = is_monotonic & (np.minimum(left[2], right[2]) >= _MIN_SAMPLES_LEAF)
    gains = np.where(is_valid, left_gain + right_gain - _fit_leaf(parent, bounds)[1], 0)
    feature, split_bin = best = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best] < 1e-3:
        return None
    midpoint = (left_value[best] + right_value[best]) / 2
    lower = (bounds[0], midpoint)
    upper = (midpoint, bounds[1])
    child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
        constraints[feature]
    ]
    return feature, bins[:, feature] > split_bin, *child_bounds


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
