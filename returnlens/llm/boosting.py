"""Small gradient-boosted classifiers with monotonic constraints, stored as flat node arrays.

Models are fitted on a bounded sample and score the full dataset in NumPy or as a Spark expression.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, sequence

from returnlens.llm.calibration import sigmoid

_BINS = 64
_L2_PENALTY = 1.0
_MIN_CHILD_WEIGHT = 0.25

# Sentinel threshold for nodes that do not split: every row goes to the left child.
_NO_SPLIT = np.finfo(float).max


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    ``feature`` and ``threshold`` define the internal nodes, where values above the threshold go right.
    ``value`` holds the log odds of each leaf.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        monotone_constraints: Sequence[int],
        n_trees: int = 80,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimizing log loss with Newton boosting.

        The score is non-decreasing in features with constraint 1 and non-increasing in those with -1.
        """
        bin_edges = np.array([_bin_thresholds(column) for column in features.T])
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margin, trees = np.full(len(labels), bias), []
        for _ in range(n_trees):
            prob = sigmoid(margin)
            feature, split_bin, value, leaf = _grow_tree(
                bins,
                labels - prob,
                prob * (1 - prob),
                np.array(monotone_constraints),
                depth,
            )
            margin += learning_rate * value[leaf]
            trees.append(
                (feature, bin_edges[feature, split_bin], learning_rate * value)
            )
        return cls(bias, *map(np.array, zip(*trees)))

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length()

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Predict log odds for each row. Traversal is level by level, vectorized across rows and trees."""
        n_trees, n_internal = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), int)
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                features, self.feature[tree, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.threshold[tree, node])
        return self.bias + self.value[tree, node - n_internal].sum(axis=1)

    def margin_column(self, features: Column) -> Column:
        """Predict log odds for an ``array<double>`` column, embedding the node arrays as a Spark literal."""
        nodes = zip(self.feature.tolist(), self.threshold.tolist(), self.value.tolist())
        trees = from_json(
            lit(
                json.dumps(
                    [
                        dict(zip(("feature", "threshold", "value"), tree))
                        for tree in nodes
                    ]
                )
            ),
            "array<struct<feature: array<int>, threshold: array<double>, value: array<double>>>",
        )

        def add_tree(margin: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree.feature[node]] > tree.threshold[node]).cast("int")
                )

            leaf = aggregate(sequence(lit(1), lit(self.depth)), lit(0), descend)
            return margin + tree.value[leaf - self.feature.shape[1]]

        return aggregate(trees, lit(self.bias), add_tree)


def _bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Compute bin thresholds at the midpoints between adjacent values, padded to ``_BINS``.

    Thresholds are spaced evenly over the distinct values, and the widest gaps are always included.
    """
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _BINS:
        n_quantiles = 3 * _BINS // 4
        quantile_indices = np.arange(1, n_quantiles) * len(midpoints) // n_quantiles
        gap_indices = np.argsort(np.diff(values))[n_quantiles - _BINS :]
        midpoints = midpoints[np.union1d(quantile_indices, gap_indices)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=_NO_SPLIT)


def _grow_tree(
    bins: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    monotone_constraints: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fit one tree and return its split features, split bins, leaf values and each row's leaf index.

    A split on a constrained feature bounds its subtrees' values to opposite sides of the midpoint of
    the two child values, so deeper splits cannot violate monotonicity.
    """
    rows = np.arange(len(bins))
    n_features = bins.shape[1]
    node = np.zeros(len(bins), int)
    split_features = []
    split_bins = []
    low = np.array([-np.inf])
    high = np.array([np.inf])
    for level in range(depth):
        nodes, shape = np.arange(2**level), (2**level, n_features, _BINS)
        hist_indices = (
            (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
        ).ravel()
        histograms = [
            np.bincount(hist_indices, stat.repeat(n_features), np.prod(shape))
            for stat in (residual, hessian)
        ]
        left_sums = np.reshape(histograms, (2, *shape)).cumsum(axis=-1)
        child_residual, child_hessian = np.stack(
            [left_sums, left_sums[..., -1:] - left_sums], axis=1
        )

        value = np.clip(
            child_residual / (child_hessian + _L2_PENALTY),
            low[:, None, None],
            high[:, None, None],
        )
        split_score = (
            2 * child_residual * value - (child_hessian + _L2_PENALTY) * value**2
        ).sum(axis=0)
        is_valid = (child_hessian.min(axis=0) >= _MIN_CHILD_WEIGHT) & (
            monotone_constraints[:, None] * (value[1] - value[0]) >= 0
        )
        gain = np.where(is_valid, split_score - split_score[..., -1:], 0).reshape(
            len(nodes), -1
        )
        should_split = gain.max(axis=1) > 1e-9
        feature, split_bin = np.divmod(
            np.where(should_split, gain.argmax(axis=1), _BINS - 1), _BINS
        )

        midpoint = value[:, nodes, feature, split_bin].mean(axis=0)
        direction = monotone_constraints[feature] * should_split
        low = np.column_stack(
            [
                np.where(direction < 0, midpoint, low),
                np.where(direction > 0, midpoint, low),
            ]
        ).ravel()
        high = np.column_stack(
            [
                np.where(direction > 0, midpoint, high),
                np.where(direction < 0, midpoint, high),
            ]
        ).ravel()
        node = 2 * node + (bins[rows, feature[node]] > split_bin[node])
        split_features.append(feature)
        split_bins.append(split_bin)
    value = np.bincount(node, residual, 2**depth) / (
        np.bincount(node, hessian, 2**depth) + _L2_PENALTY
    )
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        np.clip(value, low, high),
        node,
    )
