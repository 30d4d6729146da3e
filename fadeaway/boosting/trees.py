"""Tree growth: route rows, and compute splits and leaf values from histograms aggregated across a model's shards."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fadeaway.boosting.fits import FitPlan
from fadeaway.boosting.grids import residual_quantiles
from fadeaway.boosting.settings import BoostSettings

LEAF = -1
# Number of hash buckets (lots) that rows are assigned to by key. Each tree samples a subset of the buckets.
LOTS = 20
# Number of nodes searched per batch. Larger batches would not fit in the CPU cache.
_SEARCH_BATCH = 8
# Number of (row, split) pairs compared per batch, also sized for the CPU cache.
_COMPARISON_BATCH_SIZE = 262_144


class Trees(NamedTuple):
    """A subset of one model's trees, stored as arrays indexed by tree and node.

    Node 1 is the root and node n has children 2n (left) and 2n + 1. A leaf routes all its rows to its left child.
    """

    number: np.ndarray
    drawn_lots: np.ndarray
    drawn_features: np.ndarray
    feature: np.ndarray
    last_left_bin: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray

    def numbered(self, tree_ids: Sequence[int]) -> "Trees":
        """Return a copy of the trees whose ``number`` is in ``tree_ids``."""
        indices = self.number.searchsorted(tree_ids)
        return Trees(*(field[indices] for field in self))


def level(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Return the columns of a `Trees` array for the nodes at ``depth``."""
    return nodes[:, 1 << depth : 2 << depth]


def decide_splits(
    columns: np.ndarray, looked_at: np.ndarray, highest_left: np.ndarray
) -> np.ndarray:
    """Return a packed bitmask of the rows that go right at each split.

    For each split, ``looked_at`` is the feature's index in ``columns`` and ``highest_left`` is the inclusive upper
    bound for the left child.
    """
    goes_right = np.empty((len(looked_at), -(-columns.shape[1] // 8)), np.uint8)
    batch_size = max(_COMPARISON_BATCH_SIZE // columns.shape[1], 1)
    for start in range(0, len(goes_right), batch_size):
        batch = slice(start, start + batch_size)
        goes_right[batch] = np.packbits(
            columns[looked_at[batch]] > highest_left[batch, None], axis=1
        )
    return goes_right


def traverse_trees(
    split_masks: np.ndarray, splits: np.ndarray, rows: int
) -> np.ndarray:
    """Return the node index for each tree and row, within the level below the deepest ``splits``.

    ``splits`` maps each tree and node to a row of ``split_masks``, the output of `decide_splits`.
    """
    path_masks = []
    node_idx = np.zeros((len(splits), rows), np.min_scalar_type(splits.shape[1] - 1))
    for depth in range(splits.shape[1].bit_length() - 1):
        # Load the masks of all nodes at this level, then select the bit for each row's current node.
        goes_right = split_masks.take(level(splits, depth).T, axis=0)
        for mask in path_masks:
            half = len(goes_right) // 2
            goes_right = goes_right[:half] ^ (
                (goes_right[:half] ^ goes_right[half:]) & mask
            )
        path_masks.append(goes_right[0])
        node_idx += node_idx
        node_idx += np.unpackbits(goes_right[0], axis=1, count=rows)
    return node_idx


def init_trees(fit: FitPlan) -> Trees:
    """Initialize all of a model's trees without splits. Tree 0 holds the base prediction."""
    shape = fit.settings.n_estimators + 1, fit.settings.tree_size
    value = np.zeros(shape)
    value[0] = fit.label_mean
    splits = (
        np.full(shape, LEAF, np.int16),
        np.zeros(shape, np.uint8),
        np.zeros(shape, bool),
    )
    return Trees(
        np.arange(shape[0]),
        *_draw_samples(fit.settings, len(fit.features)),
        *splits,
        value,
    )


def full_depth(fit: FitPlan, trees: Trees) -> int:
    """Return the maximum depth of ``trees``. Tree 0 is trained separately and remains a single leaf."""
    return fit.settings.max_depth if trees.number[0] else 0


def _draw_samples(
    settings: BoostSettings, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-tree masks of the sampled row buckets and features. Tree 0 uses every row."""
    draws = np.random.default_rng(settings.random_state).random(
        (settings.n_estimators + 1, 1 + LOTS + num_features)
    )
    rounding, buckets, features = np.split(draws, [1, 1 + LOTS], axis=1)
    sizes = np.maximum(np.floor(settings.subsample * LOTS + rounding), 1)
    sizes[0] = LOTS
    return buckets.argsort(axis=1) < sizes, features.argsort(axis=1) < max(
        int(settings.colsample_bytree * num_features), 1
    )


def _monotonic_feature_mask(fit: FitPlan) -> np.ndarray:
    """Return a mask of the features with an increasing monotonic constraint."""
    return np.array([name in fit.settings.increasing for name in fit.features])


def _find_best_splits(
    totals: np.ndarray,
    feature_mask: np.ndarray,
    increasing: np.ndarray,
    penalty: float,
    min_weight: float,
) -> np.ndarray:
    """Return each node's best split as a flat index into (missing-value direction, feature, bin), or -1 if none.

    ``totals`` holds cumulative sums over the bins, with missing values in the last bin. Each entry is therefore the
    left child's total when missing values go right, and adding the last bin's own contribution sends them left.
    The latter is only evaluated for features that have missing values.
    """
    num_nodes, num_features, num_bins = totals.shape
    missing = totals[..., -1:] - totals[..., -2:-1]
    missing_features = np.flatnonzero(missing.any(axis=0))
    candidates = np.concatenate(
        [np.arange(num_features), num_features + missing_features]
    )
    missing = missing[:, missing_features]
    child_totals = np.empty((2, 2, num_nodes, len(candidates), num_bins), np.float32)
    left = child_totals[:, 0]
    right = child_totals[:, 1]
    cumulative = left[:, :, :num_features]
    with_missing = left[:, :, num_features:]
    cumulative[0], cumulative[1] = totals.real, totals.imag
    parent = cumulative[:, :, :1, -1:].copy()
    np.add(
        cumulative.take(missing_features, axis=2),
        np.array([missing.real, missing.imag], np.float32),
        out=with_missing,
    )
    np.minimum(with_missing[1], parent[1], out=with_missing[1])
    left[..., -1] = 0
    np.subtract(parent, left, out=right)

    gradients, weights = child_totals
    meets_min_weight = weights >= np.float32(min_weight)
    valid = meets_min_weight[0] & meets_min_weight[1]
    valid[~feature_mask[:, candidates % num_features]] = False
    weights += np.float32(penalty)
    steps = np.divide(gradients, weights, out=weights)
    for candidate in np.flatnonzero(increasing[candidates % num_features]):
        valid[:, candidate] &= steps[0, :, candidate] <= steps[1, :, candidate]
    gradients *= steps
    scores = np.add(gradients[0], gradients[1], out=gradients[0]).reshape(num_nodes, -1)
    scores *= valid.reshape(num_nodes, -1)
    best = scores.argmax(axis=1)
    return np.where(
        scores[np.arange(num_nodes), best] > 0,
        candidates[best // num_bins] * num_bins + best % num_bins,
        -1,
    )


def _split_level(fit: FitPlan, trees: Trees, depth: int, totals: np.ndarray) -> None:
    """Split each node at ``depth`` to maximize the gain in gradient^2 / (weight + penalty) over its children."""
    num_nodes, num_features, num_bins = totals.shape
    penalty = max(fit.settings.l2_penalty / fit.weight_step, 1)
    min_weight = max(fit.settings.min_leaf_weight / fit.weight_step, 1)
    feature_mask = trees.drawn_features.repeat(1 << depth, axis=0)
    increasing = _monotonic_feature_mask(fit)
    batches = (
        slice(start, start + _SEARCH_BATCH)
        for start in range(0, num_nodes, _SEARCH_BATCH)
    )
    best = np.concatenate(
        [
            _find_best_splits(
                totals[batch], feature_mask[batch], increasing, penalty, min_weight
            )
            for batch in batches
        ]
    )
    missing_left, feature, last_bin = np.unravel_index(
        np.maximum(best, 0), (2, num_features, num_bins)
    )

    # The search uses single precision, so validate the chosen splits and compute their values from the exact totals.
    node = np.arange(num_nodes)
    parent = totals[:, 0, -1]
    left = totals[node, feature, last_bin] + missing_left * (
        parent - totals[node, feature, -2]
    )
    split_totals = np.stack([left, parent - left, parent])
    gradient = split_totals.real
    weight = split_totals.imag
    step = gradient / (weight + penalty)
    score = gradient * step
    should_split = (
        (best >= 0)
        & (np.minimum(weight[0], weight[1]) >= min_weight)
        & (score[0] + score[1] > score[2])
    )

    level(trees.feature, depth).flat = np.where(should_split, feature, LEAF)
    level(trees.last_left_bin, depth).flat = np.where(
        should_split, last_bin, num_bins - 1
    )
    level(trees.missing_left, depth).flat = should_split & (missing_left == 1)
    level(trees.value, depth).flat = step[2]
    level(trees.value, depth + 1).flat = np.where(should_split, step[:2], step[2]).T


def grow_trees(fit: FitPlan, trees: Trees, depth: int, totals: np.ndarray) -> Trees:
    """Update ``trees`` from the aggregated histograms at ``depth``, finalizing them on their last pass."""
    at_leaves = depth == full_depth(fit, trees)
    if at_leaves:
        for node_depth in range(depth + 1):
            subtree_totals = totals.reshape(
                -1, 1 << depth - node_depth, totals.shape[1]
            ).sum(axis=1)
            level(trees.value, node_depth).flat = residual_quantiles(
                subtree_totals, fit.settings.quantile
            )
    else:
        _split_level(fit, trees, depth, totals)
    if at_leaves or depth + 1 == fit.settings.passes_per_tree:
        _finalize_node_values(fit, trees)
    return trees


def _finalize_node_values(fit: FitPlan, trees: Trees) -> None:
    """Convert raw node values to forecast contributions, enforcing monotonic constraints.

    For a split on an increasing feature, the midpoint of the two children is an upper bound for the left subtree
    and a lower bound for the right subtree. This makes the whole tree monotonic in that feature.
    """
    constrained = _monotonic_feature_mask(fit)[trees.feature] & (trees.feature != LEAF)
    lower, upper = (
        np.full((len(trees.number), 1), limit) for limit in (-np.inf, np.inf)
    )
    for depth in range(full_depth(fit, trees)):
        lower = lower.repeat(2, axis=1)
        upper = upper.repeat(2, axis=1)
        children = np.minimum(np.maximum(level(trees.value, depth + 1), lower), upper)
        midpoint = (children[:, 0::2] + children[:, 1::2]) / 2
        np.copyto(upper[:, 0::2], midpoint, where=level(constrained, depth))
        np.copyto(lower[:, 1::2], midpoint, where=level(constrained, depth))
        np.minimum(
            np.maximum(children, lower), upper, out=level(trees.value, depth + 1)
        )
    trees.value[:] *= fit.label_scale
    if trees.number[0]:
        trees.value[:] *= fit.settings.learning_rate
    else:
        trees.value[:] = level(trees.value, 0) + fit.label_mean
