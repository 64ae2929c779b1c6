"""Histogram-based regression trees, the base learner for both the forest and the boosted model.

A full hyperparameter search grows about 15,000 trees. Spark ML would run one job per level of each tree and
sample by partition. Here each tree is grown within a single task, and Spark runs the fits in parallel.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

BIN_BITS = 6
BINS = 2**BIN_BITS

# Gains below this threshold are floating-point noise.
_MIN_GAIN = 1e-6

# Rows are processed in batches small enough to fit in the CPU cache.
_ROWS_AT_ONCE = 16_384

# A tree is an array of nodes. A row goes to node ``left`` if its bin is at most ``cut``, otherwise to
# ``left + 1``. A leaf's ``left`` points to itself, and its ``cut`` is the highest bin.
NODE = np.dtype(
    [
        ("feature", "u1"),
        ("cut", "u1"),
        ("left", "<i4"),
        ("n_rows", "<i4"),
        ("value", "<f4"),
        ("gain", "<f4"),
    ]
)


class Slots(NamedTuple):
    """Sorted flat indices into a level's histograms, which are laid out by node, candidate feature and bin."""

    numbers: np.ndarray
    per_node: int

    def owners(self) -> np.ndarray:
        return self.numbers // self.per_node

    def take(self, indices: np.ndarray) -> "Slots":
        return Slots(self.numbers.take(indices), self.per_node)


def grow(
    bins: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    select_features: Callable[[int], np.ndarray],
    max_depth: int,
    min_split: int = 2,
    penalty: float = 0.0,
    min_weight: float = 1e-6,
) -> np.ndarray:
    """Grow a tree level by level. ``bins`` has one row per feature.

    A node's value is ``sum(target) / (sum(weight) + penalty)``. For a level of n nodes,
    ``select_features(n)`` returns the candidate features: one column per node, or a single shared column.
    """
    amounts = pack_target_weight(target, weight)
    packed = pack_bins(bins)
    levels = []
    node = np.zeros(len(target), np.intp)
    offset = 0
    width = 1
    while width:
        totals = sum_by(node, amounts, width)
        level = make_leaves(offset, np.bincount(node, minlength=width), totals, penalty)
        levels.append(level)
        if len(levels) > max_depth:
            break

        features = select_features(width)
        slots, gains = split_gains(
            *occupied_slots(packed, node, amounts, features, width),
            totals,
            penalty,
            min_weight,
        )
        offset += width
        split_nodes = split(
            level,
            offset,
            features,
            *best_split_per_node(slots, gains, level["n_rows"] >= min_split),
        )
        width = 2 * len(split_nodes)

        node = _descend(_pack_nodes(level), node, packed) - offset
        if (node < 0).any():
            active_rows = np.flatnonzero(node >= 0)
            node = node.take(active_rows)
            packed = packed.take(active_rows)
            amounts = amounts.take(active_rows)
    return np.concatenate(levels)


def predict(
    tree: np.ndarray, bins: np.ndarray, max_depth: int, min_split: int = 2
) -> np.ndarray:
    """Predict each row. A lower ``max_depth`` or higher ``min_split`` than in training stops traversal early."""
    return predict_sum([tree], pack_bins(bins), max_depth, min_split)


def predict_sum(
    trees: Iterable[np.ndarray],
    packed_bins: np.ndarray,
    max_depth: int,
    min_split: int = 2,
) -> np.ndarray:
    """Sum the predictions of all ``trees`` for each row of ``packed_bins``."""
    total = np.zeros(len(packed_bins))
    for tree in trees:
        nodes = _pack_nodes(tree)
        values = tree["value"].astype(float)
        pruned = np.flatnonzero(tree["n_rows"] < min_split)
        nodes[pruned] = pruned << 2 * BIN_BITS
        for batch in runs(len(packed_bins)):
            node = 0
            for _ in range(max_depth):
                node = _descend(nodes, node, packed_bins[batch])
            total[batch] += values.take(node)
    return total


def pack_bins(bins: np.ndarray) -> np.ndarray:
    """Bit-pack each row's bins into one integer, with the first feature in the lowest bits."""
    return sum(
        feature_bins.astype(np.int64) << BIN_BITS * feature
        for feature, feature_bins in enumerate(bins)
    )


def runs(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_AT_ONCE) for start in range(0, n_rows, _ROWS_AT_ONCE)
    ]


def pack_target_weight(target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Pack target (real part) and weight (imaginary part) into complex ``amounts``, so one pass sums both."""
    amounts = np.empty(len(target), complex)
    amounts.real, amounts.imag = target, weight
    return amounts


def sum_by(keys: np.ndarray, amounts: np.ndarray, n_keys: int) -> np.ndarray:
    sums = np.zeros(n_keys, complex)
    np.add.at(sums, keys, amounts)
    return sums


def make_leaves(
    offset: int, n_rows: np.ndarray, totals: np.ndarray, penalty: float
) -> np.ndarray:
    """Create a level of unsplit leaf nodes, indexed from ``offset``."""
    level = np.zeros(len(totals), NODE)
    level["left"], level["cut"], level["n_rows"] = (
        offset + np.arange(len(totals)),
        BINS - 1,
        n_rows,
    )
    level["value"] = totals.real / (totals.imag + penalty)
    return level


def occupied_slots(
    packed_bins: np.ndarray,
    node: np.ndarray,
    amounts: np.ndarray,
    features: np.ndarray,
    width: int,
) -> tuple[Slots, np.ndarray]:
    """Return a level's histogram slots with nonzero weight, and their sums. Most slots are empty at deep levels."""
    per_node = len(features) * BINS
    shifts = features * BIN_BITS

    def compute_slots(batch: slice) -> np.ndarray:
        slots = packed_bins[batch] >> (
            shifts if features.shape[1] == 1 else shifts.take(node[batch], axis=1)
        )
        slots &= BINS - 1
        slots += node[batch] * per_node
        slots += np.arange(0, per_node, BINS)[:, None]
        return slots

    if width * BINS <= len(packed_bins):
        slot_ids = np.arange(width * per_node)
        sums = np.zeros(width * per_node, complex)
        for batch in runs(len(packed_bins)):
            for slots in compute_slots(batch):
                np.add.at(sums, slots, amounts[batch])
    else:
        slots, is_used = compute_slots(slice(None)), np.zeros(width * per_node, bool)
        is_used[slots] = True
        slot_ids = np.flatnonzero(is_used)
        slot_to_index = np.empty(len(is_used), np.int32)
        slot_to_index[slot_ids] = np.arange(len(slot_ids), dtype=np.int32)
        sums = np.zeros(len(slot_ids), complex)
        for feature_slots in slots:
            np.add.at(sums, slot_to_index.take(feature_slots), amounts)
    if not sums.imag.all():
        slot_ids = slot_ids[sums.imag > 0]
        sums = sums[sums.imag > 0]
    return Slots(slot_ids, per_node), sums


def split_gains(
    slots: Slots,
    sums: np.ndarray,
    totals: np.ndarray,
    penalty: float,
    min_weight: float,
) -> tuple[Slots, np.ndarray]:
    """Return the occupied slots that are valid split points, and their gains."""
    starts = np.flatnonzero(np.diff(slots.numbers >> BIN_BITS, prepend=-1) > 0)
    left_sums = sums.cumsum()
    left_sums -= (left_sums[starts] - sums[starts]).repeat(
        np.diff(starts, append=len(sums))
    )
    node_ids = slots.owners()
    right_sums = totals.take(node_ids) - left_sums
    valid = np.flatnonzero(np.minimum(left_sums.imag, right_sums.imag) >= min_weight)
    with np.errstate(divide="ignore", invalid="ignore"):
        left, right, parent = (
            stats.real**2 / (stats.imag + penalty)
            for stats in (left_sums, right_sums, totals)
        )
        gains = left + right - parent.take(node_ids)
    return slots.take(valid), gains.take(valid)


def best_split_per_node(
    slots: Slots, gains: np.ndarray, can_split: np.ndarray
) -> tuple[Slots, np.ndarray]:
    node_ids = slots.owners()
    max_gains = np.where(can_split, _MIN_GAIN, np.inf)
    np.maximum.at(max_gains, node_ids, gains)
    tied = np.flatnonzero(gains == max_gains.take(node_ids))
    best = tied[np.diff(node_ids[tied], prepend=-1) > 0]
    return slots.take(best), gains[best]


def split(
    level: np.ndarray,
    first_child: int,
    features: np.ndarray,
    best: Slots,
    gains: np.ndarray,
) -> np.ndarray:
    """Split a level's nodes in place at their ``best`` slots, and return those nodes' indices within the level."""
    split_nodes, feature_index, cut = np.unravel_index(
        best.numbers, (len(level), len(features), BINS)
    )
    level["feature"][split_nodes] = features[
        feature_index, split_nodes % features.shape[1]
    ]
    level["cut"][split_nodes], level["gain"][split_nodes] = cut, gains
    level["left"][split_nodes] = first_child + 2 * np.arange(len(split_nodes))
    return split_nodes


def _pack_nodes(nodes: np.ndarray) -> np.ndarray:
    """Bit-pack each node into one integer. High to low: ``left``, ``BINS - 1 - cut``, the feature's bit offset."""
    left = nodes["left"].astype(np.int64)
    return (left << BIN_BITS | BINS - 1 - nodes["cut"]) << BIN_BITS | nodes[
        "feature"
    ] * BIN_BITS


def _descend(
    packed_nodes: np.ndarray, node: np.ndarray | int, packed_bins: np.ndarray
) -> np.ndarray:
    """Return each row's next node. Adding a bin above the cut to ``BINS - 1 - cut`` carries 1 into ``left``."""
    packed_node = packed_nodes.take(node)
    next_node = packed_bins >> (packed_node & BINS - 1)
    next_node &= BINS - 1
    packed_node >>= BIN_BITS
    next_node += packed_node
    next_node >>= BIN_BITS
    return next_node
