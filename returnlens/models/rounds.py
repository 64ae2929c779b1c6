"""Tree growing for boosting rounds. Produces the same trees as ``trees.grow`` in far fewer passes over the rows.

All nodes of a boosted tree consider the same features, which allows histogram subtraction: only the smaller
child's histogram is built from rows, and its sibling's is derived from the parent's. Subtraction rounds
differently from direct summation, so histograms are rebuilt wherever rounding error could change the best split.
"""

from collections.abc import Iterable

import numpy as np

from returnlens.models import trees
from returnlens.models.trees import BIN_BITS, BINS, Slots

_L2_PENALTY = 1.0
_MIN_CHILD_WEIGHT = 1.0

# Differences in weight or gain below these tolerances may be floating-point error.
_WEIGHT_TOLERANCE = 1e-8
_GAIN_TOLERANCE = 1e-7

# Minimum row count at which it is faster to aggregate two features per pass using a joint histogram.
_PAIRED_ROWS = 4096


class BoostingTreeGrower:
    """Grows successive trees on the same rows. ``bins`` has one row per feature; the feature count must be even."""

    def __init__(self, bins: np.ndarray) -> None:
        self._bins = bins
        self._cells = trees.pack_bins(bins)
        self._rows = np.arange(bins.shape[1])
        self._pairs = bins[1::2].astype(np.intp) * BINS + bins[0::2]

    def grow(
        self, grad_hess: np.ndarray, columns: np.ndarray, max_depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow a tree on the given columns and return it with each row's leaf index."""
        levels, node_rows, n_nodes, leaf_ids = (
            [],
            [self._rows],
            0,
            np.empty_like(self._rows),
        )
        histograms = _histogram(self._pairs, grad_hess)[None, columns]
        while node_rows:
            n_rows = np.array([len(rows) for rows in node_rows])
            level = trees.make_leaves(
                n_nodes, n_rows, np.zeros(len(node_rows)), _L2_PENALTY
            )
            levels.append(level)
            n_nodes += len(level)
            split_nodes = []
            if len(levels) <= max_depth:
                best_splits = self._best_cuts(histograms, node_rows, grad_hess, columns)
                split_nodes = trees.split(
                    level, n_nodes, columns[:, None], *best_splits
                )
            child_rows = []
            for rows, (feature, threshold, left, *_) in zip(node_rows, level.tolist()):
                if left < n_nodes:
                    leaf_ids[rows] = left
                else:
                    child_rows += self._halves(rows, feature, threshold)
            node_rows = child_rows
            if node_rows and len(levels) < max_depth:
                histograms = self._of_halves(
                    histograms[split_nodes], node_rows, grad_hess, columns
                )
        return (
            _assemble_tree(levels, trees.sum_by(leaf_ids, grad_hess, n_nodes)),
            leaf_ids,
        )

    def _halves(
        self, rows: np.ndarray, feature: int, threshold: int
    ) -> list[np.ndarray]:
        is_root = rows is self._rows
        is_right = (
            self._bins[feature] if is_root else self._bins[feature].take(rows)
        ) > threshold
        positions = [mask.nonzero()[0] for mask in (~is_right, is_right)]
        return positions if is_root else [rows.take(indices) for indices in positions]

    def _of_halves(
        self,
        parent_histograms: np.ndarray,
        child_rows: list[np.ndarray],
        grad_hess: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        sizes = np.array([len(rows) for rows in child_rows])
        smaller = np.arange(0, len(child_rows), 2) + (sizes[1::2] < sizes[0::2])
        histograms = np.empty((len(child_rows), len(columns), BINS), complex)
        for child in smaller[sizes[smaller] >= _PAIRED_ROWS]:
            cells = self._cells.take(child_rows[child])
            bin_pairs = (
                cells >> 2 * BIN_BITS * pair & BINS**2 - 1
                for pair in range(len(self._pairs))
            )
            histograms[child] = _histogram(
                bin_pairs, grad_hess.take(child_rows[child])
            )[columns]
        if (batched := smaller[sizes[smaller] < _PAIRED_ROWS]).size:
            rows = np.concatenate([child_rows[child] for child in batched])
            cells, values, starts = (
                self._cells.take(rows),
                grad_hess.take(rows),
                (batched * BINS).repeat(sizes[batched]),
            )
            for column_index, feature in enumerate(columns.tolist()):
                sums = trees.sum_by(
                    (cells >> BIN_BITS * feature & BINS - 1) + starts,
                    values,
                    len(child_rows) * BINS,
                )
                histograms[batched, column_index] = sums.reshape(-1, BINS)[batched]
        histograms[smaller ^ 1] = parent_histograms - histograms[smaller]
        return histograms

    def _best_cuts(
        self,
        histograms: np.ndarray,
        node_rows: list[np.ndarray],
        grad_hess: np.ndarray,
        columns: np.ndarray,
    ) -> tuple[Slots, np.ndarray]:
        best, best_gains, ambiguous_nodes = _find_best_splits(histograms)
        if not ambiguous_nodes.size:
            return best, best_gains
        # Gains use a cumulative sum over the level, so earlier nodes affect an ambiguous node's rounding error.
        n_nodes = ambiguous_nodes.max() + 1
        rows = np.concatenate(node_rows[:n_nodes])
        node = np.arange(n_nodes).repeat([len(ids) for ids in node_rows[:n_nodes]])
        grad_hess = grad_hess.take(rows)
        slots, sums = trees.occupied_slots(
            self._cells.take(rows), node, grad_hess, columns[:, None], n_nodes
        )
        slots, gains = trees.split_gains(
            slots,
            sums,
            trees.sum_by(node, grad_hess, n_nodes),
            _L2_PENALTY,
            _MIN_CHILD_WEIGHT,
        )
        slots, gains = trees.best_split_per_node(slots, gains, np.ones(n_nodes, bool))
        reused = best.owners() >= n_nodes
        return Slots(
            np.append(slots.numbers, best.numbers[reused]), best.per_node
        ), np.append(gains, best_gains[reused])


def _histogram(bin_pairs: Iterable[np.ndarray], grad_hess: np.ndarray) -> np.ndarray:
    joint_histograms = (
        trees.sum_by(pair, grad_hess, BINS**2).reshape(BINS, BINS) for pair in bin_pairs
    )
    return np.array(
        [histogram.sum(axis=axis) for histogram in joint_histograms for axis in (0, 1)]
    )


def _find_best_splits(histograms: np.ndarray) -> tuple[Slots, np.ndarray, np.ndarray]:
    """Return the best splits, their gains, and nodes whose split is nearly tied or near the minimum child weight."""
    occupied = Slots(
        np.flatnonzero(histograms.imag > _WEIGHT_TOLERANCE), histograms[0].size
    )
    sums = histograms.take(occupied.numbers)
    totals = histograms[:, 0].sum(axis=1)
    slots, gains = trees.split_gains(
        occupied, sums, totals, _L2_PENALTY, _MIN_CHILD_WEIGHT - _GAIN_TOLERANCE
    )
    best, best_gains = trees.best_split_per_node(
        slots, gains, np.ones(len(totals), bool)
    )

    tie_threshold = np.full(len(totals), np.inf)
    tie_threshold[best.owners()] = best_gains - _GAIN_TOLERANCE * (1 + best_gains)
    hist_row, split_bin = np.divmod(best.numbers, BINS)
    left_weight = histograms.imag.reshape(-1, BINS)[hist_row].sum(
        axis=1, where=np.arange(BINS) <= split_bin[:, None]
    )
    smaller_weight = np.minimum(left_weight, totals.imag[best.owners()] - left_weight)
    near_best = slots.owners()[gains >= tie_threshold.take(slots.owners())]
    tied_nodes = near_best[1:][near_best[1:] == near_best[:-1]]
    return (
        best,
        best_gains,
        np.append(
            tied_nodes,
            best.owners()[smaller_weight < _MIN_CHILD_WEIGHT + _GAIN_TOLERANCE],
        ),
    )


def _assemble_tree(levels: list[np.ndarray], totals: np.ndarray) -> np.ndarray:
    """Concatenate the levels into a tree and compute node values from the leaves' gradient and Hessian ``totals``."""
    tree = np.concatenate(levels)
    internal_nodes = np.flatnonzero(tree["left"] != np.arange(len(tree)))
    for _ in levels:
        totals[internal_nodes] = (
            totals[tree["left"][internal_nodes]]
            + totals[tree["left"][internal_nodes] + 1]
        )
    tree["value"] = totals.real / (totals.imag + _L2_PENALTY)
    return tree
