"""A decision tree trained on one task's rows, split by Gini impurity (Breiman et al., 1984).

All nodes of a level are split together, at exact thresholds: a single sort orders each node's rows
by each of its sampled features, and cumulative sums give the purity of every candidate split.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

LEAF = -1
# Width of both the row index and the feature rank in a packed sort key.
_ROW_INDEX_BITS = 20
MAX_ROWS = 2**_ROW_INDEX_BITS - 1
# Number of levels to traverse between checks for rows that have reached a leaf.
_STRIDE = 6


class Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node, with the root at index 0.

    A row moves to ``child`` if its ``feature`` is at most ``threshold``, else to ``child + 1``.
    Where the feature is ``LEAF``, ``child`` is the class code of a pure leaf. The few impure leaves
    are numbered after the classes, and their class probabilities are stored in ``mixed``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    mixed: np.ndarray

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row. Column-major features are fastest to read."""
        values = features.T.ravel()
        leaf_ids = np.zeros(len(features), np.int32)
        is_internal = self.feature != LEAF
        offsets = np.where(is_internal, self.feature, 0).astype(np.intp) * len(features)
        # Comparisons with NaN are always false, so rows that reach a leaf stay there.
        thresholds = np.where(is_internal, self.threshold, np.nan)
        right_children = np.where(
            is_internal, self.child + 1, np.arange(len(is_internal))
        )
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), np.intp)
        while len(rows):
            for _ in range(_STRIDE):
                goes_left = _take_clipped(
                    values, _take_clipped(offsets, nodes) + rows
                ) <= _take_clipped(thresholds, nodes)
                nodes = _take_clipped(right_children, nodes) - goes_left
            leaf_ids[rows] = nodes
            active = np.flatnonzero(_take_clipped(is_internal, nodes))
            rows = _take_clipped(rows, active)
            nodes = _take_clipped(nodes, active)
        return leaf_ids

    def shares(self, features: np.ndarray, n_classes: int) -> np.ndarray:
        """Return the class probabilities of each row's leaf."""
        leaf_probs = np.vstack([np.eye(n_classes), self.mixed.reshape(-1, n_classes)])
        return leaf_probs.take(_take_clipped(self.child, self.leaves(features)), axis=0)


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """At most ``MAX_ROWS`` labelled rows. Rows with equal features have equal ``keys``."""

    features: np.ndarray
    codes: np.ndarray
    keys: np.ndarray
    n_classes: int

    @cached_property
    def ranks(self) -> np.ndarray:
        """The zero-based dense rank of each value within its feature."""
        columns = [
            np.unique(column, return_inverse=True)[1] for column in self.features.T
        ]
        return np.stack(columns, axis=1).astype(np.min_scalar_type(len(self.features)))

    @cached_property
    def short_codes(self) -> np.ndarray:
        return self.codes.astype(np.min_scalar_type(self.n_classes))

    @cached_property
    def lowest(self) -> np.ndarray:
        return np.fmin.reduce(self.features, axis=0)


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters that control when a node is split and which splits are considered.

    Attributes:
        n_drawn: Number of features sampled per node. Resampled if all are constant in the node.
        max_leaf_rows: If set, nodes are split when they exceed this size, regardless of impurity.
        least_share: Splits that leave a smaller fraction on one side are only used as a fallback.
    """

    n_drawn: int
    max_depth: int | None = None
    min_leaf_rows: int = 1
    max_leaf_rows: float | None = None
    least_share: float = 0.0

    @property
    def seeks_purity_alone(self) -> bool:
        return (
            self.min_leaf_rows <= 1
            and self.max_leaf_rows is None
            and not self.least_share
        )

    def wants_split(self, totals: np.ndarray, depths: np.ndarray) -> np.ndarray:
        if self.max_leaf_rows is None:
            should_split = np.count_nonzero(totals, axis=1) > 1
        else:
            should_split = totals.sum(axis=1) > self.max_leaf_rows
        return (
            should_split
            if self.max_depth is None
            else should_split & (depths < self.max_depth)
        )


class _Splits(NamedTuple):
    """Splits in node order, each between the feature values of the ``high`` and ``low`` rows.

    ``low`` is -1 for the feature's minimum. ``rows_above`` holds the rows of all right children.
    """

    node: np.ndarray
    feature: np.ndarray
    high: np.ndarray
    low: np.ndarray
    rows_above: np.ndarray


def grow_tree(
    training_set: TrainingSet,
    weights: np.ndarray,
    params: TreeParams,
    rng: np.random.Generator,
) -> Tree:
    """Grow a tree, treating the integer sample weights as row counts."""
    rows = np.flatnonzero(weights)
    n_classes = training_set.n_classes
    max_nodes = 2 * len(rows) - 1
    feature = np.full(max_nodes, LEAF, np.int32)
    threshold = np.zeros(max_nodes, np.float32)
    child, depth = np.zeros((2, max_nodes), np.int32)
    totals = np.zeros((max_nodes, n_classes), np.int64)
    # One sum gives both a node's weight and, in the low bits, its number of distinct keys.
    packed_weights = weights * float(2**_ROW_INDEX_BITS)
    packed_weights[rows[np.unique(training_set.keys[rows], return_index=True)[1]]] += 1

    # ``frontier`` holds the nodes being processed; ``node_idx`` is each row's index into it.
    frontier = np.zeros(1, np.intp)
    node_idx = np.zeros(len(rows), np.intp)
    may_split = True
    n_nodes = 1
    while True:
        node_class_idx = node_idx * n_classes + _take_clipped(
            training_set.short_codes, rows
        )
        sums = np.bincount(
            node_class_idx,
            _take_clipped(packed_weights, rows),
            len(frontier) * n_classes,
        ).astype(np.int64)
        sums = sums.reshape(-1, n_classes)
        totals[frontier] = sums >> _ROW_INDEX_BITS
        has_multiple_keys = (sums & MAX_ROWS).sum(axis=1) > 1
        is_splittable = (
            may_split
            & has_multiple_keys
            & params.wants_split(totals[frontier], depth[frontier])
        )
        active = np.flatnonzero(_take_clipped(is_splittable, node_idx))
        if not len(active):
            break
        frontier = frontier[is_splittable]
        rows = _take_clipped(rows, active)
        node_idx = _take_clipped(
            np.cumsum(is_splittable) - 1, _take_clipped(node_idx, active)
        )

        sampled_features = _sample_features(
            len(frontier), training_set.features.shape[1], params.n_drawn, rng
        )
        sorted_keys = _build_sorted_keys(training_set, rows, node_idx, sampled_features)
        splits, has_candidate = _find_best_splits(
            training_set,
            weights,
            sorted_keys,
            totals[frontier],
            sampled_features,
            params,
        )
        parents = frontier[splits.node]
        feature[parents], threshold[parents] = splits.feature, _split_thresholds(
            training_set, splits
        )
        children = n_nodes + np.arange(2 * len(parents))
        child[parents], depth[children] = children[::2], np.repeat(
            depth[parents] + 1, 2
        )

        is_unsplit = feature[frontier] == LEAF
        left_idx = np.where(
            is_unsplit,
            np.cumsum(is_unsplit) - 1,
            child[frontier] - n_nodes + is_unsplit.sum(),
        )
        goes_right = np.zeros(len(weights), bool)
        goes_right[splits.rows_above] = True
        node_idx = _take_clipped(left_idx, node_idx) + _take_clipped(goes_right, rows)
        # A node with no candidate split resamples its features; one whose candidates were all too
        # unbalanced stays a leaf.
        may_split = np.append(~has_candidate[is_unsplit], np.ones(len(children), bool))
        frontier = np.append(frontier[is_unsplit], children)
        n_nodes = n_nodes + len(children)

    leaves = np.flatnonzero(feature[:n_nodes] == LEAF)
    impure_leaves = leaves[np.count_nonzero(totals[leaves], axis=1) > 1]
    child[leaves] = totals[leaves].argmax(axis=1)
    child[impure_leaves] = n_classes + np.arange(len(impure_leaves))
    class_probs = totals[impure_leaves] / totals[impure_leaves].sum(
        axis=1, keepdims=True
    )
    return Tree(
        feature[:n_nodes], threshold[:n_nodes], child[:n_nodes], class_probs.ravel()
    )


def _sample_features(
    n_nodes: int, n_features: int, n_drawn: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample distinct features per node, as a circular slice of one random permutation."""
    indices = rng.integers(n_features, size=(n_nodes, 1)) + np.arange(n_drawn)
    return rng.permutation(n_features)[indices % n_features]


def _build_sorted_keys(
    training_set: TrainingSet,
    rows: np.ndarray,
    nodes: np.ndarray,
    sampled_features: np.ndarray,
) -> np.ndarray:
    """Return packed keys sorted by *lane* (a node and sampled feature), descending rank, and row.

    Lanes are scanned in descending order, so rows at a feature's minimum can be omitted. For count
    data, these are the majority.
    """
    n_drawn = sampled_features.shape[1]
    flat_idx = sampled_features.take(nodes, axis=0)
    flat_idx += (rows * training_set.features.shape[1])[:, None]
    ranks = _take_clipped(training_set.ranks, flat_idx)
    nonzero_idx = np.flatnonzero(ranks > 0)
    # An entry's index plus its row's offset gives its lane + 1; subtracting the rank borrows the 1.
    lane_offsets = (nodes - np.arange(len(nodes))) * n_drawn + 1
    keys = _take_clipped(
        (lane_offsets << 2 * _ROW_INDEX_BITS) + rows, nonzero_idx // n_drawn
    )
    keys += (
        (nonzero_idx << _ROW_INDEX_BITS) - _take_clipped(ranks, nonzero_idx)
    ) << _ROW_INDEX_BITS
    keys.sort()
    return keys


def _find_best_splits(
    training_set: TrainingSet,
    weights: np.ndarray,
    keys: np.ndarray,
    totals: np.ndarray,
    sampled_features: np.ndarray,
    params: TreeParams,
) -> tuple[_Splits, np.ndarray]:
    """Return each node's best valid split, if any, and a mask of the nodes with any candidate."""
    rows = keys & MAX_ROWS
    codes = _take_clipped(training_set.short_codes, rows)
    is_value_end = _run_end_mask(keys >> _ROW_INDEX_BITS)
    boundaries = _find_boundary_points(keys, codes, is_value_end, params)
    lanes = _take_clipped(keys, boundaries) >> 2 * _ROW_INDEX_BITS
    nodes = lanes // sampled_features.shape[1]
    segment_weights = _take_clipped(np.cumsum(_take_clipped(weights, rows)), boundaries)
    segment_weights[1:] -= segment_weights[:-1].copy()
    weight_above, weight_below, scores = _purities(
        lanes, nodes, _take_clipped(codes, boundaries), segment_weights, totals
    )

    is_candidate = _take_clipped(is_value_end, boundaries) & (weight_below > 0)
    node_starts = _run_start_indices(_run_end_mask(nodes))
    has_candidate = np.zeros(len(totals), bool)
    best_scores = np.zeros(len(totals))
    has_candidate[nodes[node_starts]] = np.logical_or.reduceat(
        is_candidate, node_starts
    )
    if params.min_leaf_rows > 1:
        is_candidate &= np.minimum(weight_above, weight_below) >= params.min_leaf_rows
    if params.least_share:
        node_weight = weight_above + weight_below
        scores -= node_weight * np.ceil(
            params.least_share * node_weight - np.minimum(weight_above, weight_below)
        ).clip(0)
    scores[np.flatnonzero(~is_candidate)] = -np.inf
    best_scores[nodes[node_starts]] = np.maximum.reduceat(scores, node_starts)

    best = np.flatnonzero(
        scores == _take_clipped(np.maximum(best_scores, -np.finfo(float).max), nodes)
    )
    best = best[_run_end_mask(nodes[best])]
    is_lane_end = _run_end_mask(lanes)[best]
    lanes = lanes[best]
    best = boundaries[best]
    low = np.where(is_lane_end, -1, _take_clipped(rows, best + 1))
    n_above = best + 1 - np.searchsorted(keys, lanes << 2 * _ROW_INDEX_BITS)
    above_idx = np.repeat(best + 1 - np.cumsum(n_above), n_above) + np.arange(
        n_above.sum()
    )
    splits = _Splits(
        lanes // sampled_features.shape[1],
        _take_clipped(sampled_features, lanes),
        rows[best],
        low,
        rows[above_idx],
    )
    return splits, has_candidate


def _find_boundary_points(
    keys: np.ndarray, codes: np.ndarray, is_value_end: np.ndarray, params: TreeParams
) -> np.ndarray:
    """Return the last index of each *segment*: a run of one lane and class that needs no split.

    Purity is convex along rows of one class, so it peaks only where the class changes (Fayyad and
    Irani, 1992), or next to rows with tied values, which may belong to several classes.
    """
    is_boundary = _run_end_mask(codes) | _run_end_mask(keys >> 2 * _ROW_INDEX_BITS)
    if not params.seeks_purity_alone:
        return np.flatnonzero(is_boundary | is_value_end)
    is_boundary[1:] |= is_value_end[1:] > is_value_end[:-1]
    is_boundary[:-1] |= is_value_end[:-1] > is_value_end[1:]
    return np.flatnonzero(is_boundary)


def _purities(
    lanes: np.ndarray,
    nodes: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weight above, weight below and total purity for a split after each segment.

    A side's purity is the sum of its squared class weights divided by its total weight.
    """
    class_order = np.argsort(codes, kind="stable")
    class_ends = _run_end_mask(_take_clipped(lanes, class_order)) | _run_end_mask(
        _take_clipped(codes, class_order)
    )
    class_cumsum = np.empty_like(weights)
    class_cumsum[class_order] = _segmented_cumsum(
        _take_clipped(weights, class_order), _run_start_indices(class_ends)
    )

    # Change in each side's sum of squares when a segment moves from below the split to above it.
    delta_above = weights * (2 * class_cumsum - weights)
    delta_below = delta_above - weights * _take_clipped(
        2 * totals, nodes * totals.shape[1] + codes
    )
    lane_starts = _run_start_indices(_run_end_mask(lanes))
    delta_below[lane_starts] += _take_clipped(
        np.square(totals).sum(axis=1), _take_clipped(nodes, lane_starts)
    )
    weight_above, squares_above, squares_below = (
        _segmented_cumsum(v, lane_starts) for v in (weights, delta_above, delta_below)
    )
    weight_below = _take_clipped(totals.sum(axis=1), nodes) - weight_above
    return (
        weight_above,
        weight_below,
        squares_above / weight_above + squares_below / np.maximum(weight_below, 1),
    )


def _split_thresholds(training_set: TrainingSet, splits: _Splits) -> np.ndarray:
    """Return each split's midpoint, or its lower value if no float lies between the two sides."""
    high, low = (
        training_set.features[rows, splits.feature]
        for rows in (splits.high, splits.low)
    )
    low = np.where(splits.low < 0, training_set.lowest[splits.feature], low)
    midpoint = low / 2 + high / 2
    return np.where(midpoint < high, midpoint, low)


def _take_clipped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at the given flat indices. Clipping is faster than bounds checking."""
    return values.take(indices, mode="clip")


def _run_end_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the last element in each run of equal values."""
    is_end = np.ones(len(values), bool)
    np.not_equal(values[:-1], values[1:], out=is_end[:-1])
    return is_end


def _run_start_indices(run_ends: np.ndarray) -> np.ndarray:
    """Return the index of the first element in each run."""
    return np.flatnonzero(np.concatenate([run_ends[-1:], run_ends[:-1]]))


def _segmented_cumsum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a cumulative sum that resets at each start index. Modifies ``values`` in place."""
    values[starts[1:]] -= np.add.reduceat(values, starts)[:-1]
    return np.cumsum(values)
