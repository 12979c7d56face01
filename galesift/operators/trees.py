"""Vectorized numpy isolation forest for a single park (Liu, Ting and Zhou, "Isolation Forest", 2008).

All trees are grown and traversed together, level by level. Node 1 is a tree's root, and the children
of node k are 2k, for values at or below the split threshold, and 2k + 1.
"""

from __future__ import annotations

import itertools
import math
from functools import cache
from typing import NamedTuple

import numpy as np

LEAF = -1

# Path lengths are summed in fixed point with this unit, so that scores do not depend on summation order.
_PATH_UNIT = 2.0**-36

# Limits on the number of points, grid cells and trees per scoring batch.
_GRID_POINTS = 1 << 17
_CELLS_PER_POINT = 32
_BATCH_POINTS = 1024
_BATCH_TREES = 16

# Exceeds the combined size of a typical forest's working arrays.
_WORKING_BYTES = 16 << 20


class IsolationForest(NamedTuple):
    """A forest stored as arrays indexed by tree and node. A node exists where ``n_rows`` is positive."""

    feature: np.ndarray
    split: np.ndarray
    n_rows: np.ndarray

    @classmethod
    def blank(cls, count: int, n_sample: int) -> IsolationForest:
        shape = (count, 2 << math.ceil(math.log2(n_sample)))
        return cls(
            np.full(shape, LEAF, np.int8),
            np.full(shape, np.inf),
            np.zeros(shape, np.int32),
        )

    @property
    def n_sample(self) -> int:
        return int(self.n_rows[0, 1])

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length() - 2


class _Level(NamedTuple):
    """The inner ``nodes`` of one level, as indices into the flattened arrays of `IsolationForest`.

    ``among`` holds their indices into the previous level's children, ordered with all left children first. ``tree``
    lists the trees with inner nodes at this level, and ``starts`` holds each tree's offset into ``nodes``.
    """

    nodes: np.ndarray
    among: np.ndarray
    tree: np.ndarray
    starts: np.ndarray


def average_path_length(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the expected number of further random splits needed to isolate one of ``n_rows`` rows."""
    n = np.maximum(n_rows, 2)
    return np.where(
        n_rows > 2, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, n_rows == 2
    )


def draw_samples(n_points: int, count: int, sample_rows: int, seed: int) -> np.ndarray:
    """Return the sample indices of all trees, concatenated. Each tree samples without replacement from all points.

    This is Floyd's algorithm, vectorized across trees: each step draws an index up to an upper bound that increases
    by one, and uses the bound itself if the tree has already sampled that index.
    """
    rng = np.random.default_rng([seed, 0])
    steps = np.arange(min(sample_rows, n_points))
    if len(steps) == n_points:
        return np.tile(steps, count)
    upper_bounds = steps + n_points - len(steps)
    tree_offsets = np.arange(count)[:, None] * len(steps)
    draws = rng.integers(upper_bounds, size=(count, len(steps)), endpoint=True)

    # A draw collides if the tree already drew that index, or used it as the upper bound of an earlier step.
    step_bits = len(steps).bit_length()
    is_collision = np.zeros(draws.size, bool)
    sorted_keys = np.sort(draws << step_bits | steps)
    is_collision[
        ((sorted_keys[:, 1:] & (1 << step_bits) - 1) + tree_offsets)[
            np.diff(sorted_keys >> step_bits) == 0
        ]
    ] = True
    pending = np.flatnonzero((draws >= upper_bounds[0]).ravel() & ~is_collision)
    bound_step_idx = (draws - upper_bounds[0] + tree_offsets).ravel()
    while (new_collisions := is_collision[bound_step_idx[pending]]).any():
        is_collision[pending[new_collisions]], pending = True, pending[~new_collisions]
    return np.where(is_collision.reshape(draws.shape), upper_bounds, draws).ravel()


def grow_forest(
    points: np.ndarray, count: int, sample_rows: int, seed: int
) -> IsolationForest:
    """Grow ``count`` trees, each on its own sample of ``points``, which has shape ``(n_features, n_points)``."""
    return grow_forest_from_samples(
        _take_unchecked(
            points, draw_samples(points.shape[1], count, sample_rows, seed), 1
        ),
        count,
        seed,
    )


def grow_forest_from_samples(
    samples: np.ndarray, count: int, seed: int
) -> IsolationForest:
    """Grow the same forest as `grow_forest` from only the points selected by `draw_samples`, in sampling order."""
    _raise_malloc_trim_threshold()
    rng = np.random.default_rng([seed, 1])
    points = np.ascontiguousarray(samples)
    row_idx = np.arange(points.shape[1])
    n_sample = points.shape[1] // count
    trees = IsolationForest.blank(count, n_sample)

    # Each sampled row's node index within the current level, across all trees.
    node_idx = np.repeat(np.arange(count), n_sample)
    node_exists = np.ones(count, bool)
    for level in range(trees.depth + 1):
        node_sizes = np.bincount(node_idx, minlength=count << level) * node_exists
        trees.n_rows[_level_slice(level)] = node_sizes.reshape(count, -1)
        if level < trees.depth:
            feature, split, values = _choose_splits(
                points, row_idx, node_idx, node_sizes > 1, rng
            )
            trees.feature[_level_slice(level)], trees.split[_level_slice(level)] = (
                feature.reshape(count, -1),
                split.reshape(count, -1),
            )
            goes_right = values > _take_unchecked(split, node_idx)
            node_idx += node_idx
            node_idx += goes_right
            node_exists = np.repeat(feature != LEAF, 2)
    return trees


def compute_anomaly_scores(trees: IsolationForest, points: np.ndarray) -> np.ndarray:
    """Return each point's anomaly score, between 0 and 1. Shorter path lengths give higher scores."""
    _raise_malloc_trim_threshold()
    leaves = np.flatnonzero((trees.feature == LEAF) & (trees.n_rows > 0))
    nodes_per_tree = trees.feature.shape[1]
    node_depths = np.floor(np.log2(np.arange(nodes_per_tree).clip(1)))
    avg_path_lengths = average_path_length(np.arange(trees.n_sample + 1))
    path_lengths = node_depths[leaves & nodes_per_tree - 1] + _take_unchecked(
        avg_path_lengths, _take_unchecked(trees.n_rows, leaves)
    )
    leaf_paths = np.zeros(trees.feature.shape, np.int64)
    leaf_paths.reshape(-1)[leaves] = np.rint(path_lengths / _PATH_UNIT)

    # Grid scoring visits every node regardless of the number of points, so traversal is faster for a single batch.
    if points.shape[1] <= _BATCH_POINTS:
        return _path_lengths_to_scores(
            _sum_paths_by_traversal(trees, leaf_paths, points), trees
        )
    path_sums = np.zeros(points.shape[1], np.int64)
    for start in range(0, len(path_sums), _GRID_POINTS):
        batch = slice(start, start + _GRID_POINTS)
        axes = [np.unique(values, return_inverse=True) for values in points[:, batch]]
        use_grid = math.prod(
            len(distinct) for distinct, _ in axes
        ) <= _CELLS_PER_POINT * len(path_sums[batch])
        path_sums[batch] = (
            _paint(trees, leaf_paths, axes)
            if use_grid
            else _sum_paths_by_traversal(trees, leaf_paths, points[:, batch])
        )
    return _path_lengths_to_scores(path_sums, trees)


def _path_lengths_to_scores(
    path_sums: np.ndarray, trees: IsolationForest
) -> np.ndarray:
    """Convert path lengths summed over all trees to anomaly scores."""
    return np.exp2(
        -path_sums
        * _PATH_UNIT
        / len(trees.feature)
        / average_path_length(trees.n_sample)
    )


@cache
def _raise_malloc_trim_threshold() -> None:
    """Raise glibc's trim threshold to avoid page faults when each forest reallocates its working arrays.

    glibc retains freed memory up to twice the largest block it has freed. The block allocated here is never accessed.
    """
    np.empty(_WORKING_BYTES, np.uint8)


def _level_slice(level: int) -> tuple[slice, slice]:
    """Return the slice that selects one level's nodes in all trees."""
    return np.s_[:, 1 << level : 2 << level]


def _take_unchecked(
    values: np.ndarray, positions: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Take values at indices known to be valid. Bounds checking would cost more than the copy."""
    return values.take(positions, axis, mode="clip")


def _choose_splits(
    points: np.ndarray,
    row_idx: np.ndarray,
    node_idx: np.ndarray,
    is_splittable: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split feature and threshold, and each sampled row's value for its node's feature.

    Each node tries the features in random order and uses the first that is not constant across its rows.
    """
    n_features, n_points = points.shape
    feature = np.full(len(is_splittable), LEAF, np.int8)
    split = np.full(len(is_splittable), np.inf)
    active_rows = slice(None)
    nodes = np.flatnonzero(is_splittable)
    feature_priorities = rng.random((len(nodes), n_features))
    for attempt in range(n_features):
        candidate_features = feature_priorities.argmin(axis=1)
        offset = np.zeros(len(split), int)
        low = np.full(len(split), np.inf)
        high = np.full(len(split), -np.inf)
        offset[nodes], active_node_idx = (
            candidate_features * n_points,
            node_idx[active_rows],
        )
        flat_idx = _take_unchecked(offset, active_node_idx)
        flat_idx += row_idx[active_rows]
        candidate_values = _take_unchecked(points, flat_idx)
        np.minimum.at(low, active_node_idx, candidate_values)
        np.maximum.at(high, active_node_idx, candidate_values)
        if attempt == 0:
            values = candidate_values
        else:
            values[active_rows] = candidate_values

        has_variance = low[nodes] < high[nodes]
        split_nodes = nodes[has_variance]
        fraction = rng.random(np.count_nonzero(has_variance))
        low, high = low[split_nodes], high[split_nodes]
        feature[split_nodes] = candidate_features[has_variance]
        split[split_nodes] = np.clip(
            low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
        )
        if len(split_nodes) == len(nodes):
            break
        retry_idx = np.flatnonzero(~has_variance)
        nodes = nodes[retry_idx]
        feature_priorities = feature_priorities[retry_idx]
        feature_priorities[np.arange(len(retry_idx)), candidate_features[retry_idx]] = (
            np.inf
        )
        active_rows = np.flatnonzero(
            _take_unchecked(is_splittable & (feature == LEAF), node_idx)
        )
    return feature, split, values


def _sum_paths_by_traversal(
    trees: IsolationForest, leaf_paths: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Sum each point's path lengths by traversing every tree, in cache-sized batches.

    The points at a node are stored as a bitset, so one operation applies the split to 64 points.
    """
    n_trees = len(leaf_paths)
    levels = _inner_levels(trees)
    if not levels:
        return np.full(points.shape[1], leaf_paths.sum())
    inner_nodes = np.concatenate([level.nodes for level in levels])
    feature = _take_unchecked(trees.feature, inner_nodes)
    split = _take_unchecked(trees.split, inner_nodes)
    nodes_by_feature = [np.flatnonzero(feature == axis) for axis in range(len(points))]
    nodes_by_feature = [nodes[split[nodes].argsort()] for nodes in nodes_by_feature]

    # Points that reach a leaf early keep branching left, so propagate its path length down to the last level.
    path_lengths = leaf_paths[_level_slice(0)]
    for level in range(1, len(levels) + 1):
        path_lengths, parent_lengths = (
            leaf_paths[_level_slice(level)].copy(),
            path_lengths,
        )
        path_lengths[:, ::2] += parent_lengths
    tree_offsets = np.arange(n_trees)[:, None] << len(levels)

    path_sums = np.zeros(points.shape[1], np.int64)
    bitset_idx = np.empty(len(inner_nodes), int)
    for start in range(0, len(path_sums), _BATCH_POINTS):
        batch = points[:, start : start + _BATCH_POINTS]
        batch_size = batch.shape[1]
        rank_bitsets = _build_rank_bitsets(batch)
        for axis, nodes in enumerate(nodes_by_feature):
            bitset_idx[nodes] = axis * (batch_size + 1) + np.sort(
                batch[axis]
            ).searchsorted(split[nodes], "right")
        child_bitsets = np.tile(rank_bitsets[0], (n_trees, 1))
        node_offset = 0
        node_idx = np.zeros(
            (n_trees, batch_size), np.min_scalar_type(path_lengths.shape[1] - 1)
        )
        for nodes, child_idx, tree_idx, tree_starts in levels:
            node_bitsets = _take_unchecked(child_bitsets, child_idx, 0)
            child_bitsets = np.empty((2 * len(nodes), rank_bitsets.shape[1]), np.uint64)
            left = child_bitsets[: len(nodes)]
            right = child_bitsets[len(nodes) :]
            np.bitwise_and(
                node_bitsets,
                _take_unchecked(
                    rank_bitsets, bitset_idx[node_offset : node_offset + len(nodes)], 0
                ),
                out=right,
            )
            np.bitwise_xor(node_bitsets, right, out=left)
            goes_right = np.zeros((n_trees, rank_bitsets.shape[1]), np.uint64)
            goes_right[tree_idx] = np.bitwise_or.reduceat(right, tree_starts)
            node_idx += node_idx
            node_idx += np.unpackbits(
                goes_right.view(np.uint8), axis=1, count=batch_size
            )
            node_offset += len(nodes)
        for first_tree in range(0, n_trees, _BATCH_TREES):
            tree_batch = slice(first_tree, first_tree + _BATCH_TREES)
            path_sums[start : start + batch_size] += _take_unchecked(
                path_lengths, node_idx[tree_batch] + tree_offsets[tree_batch]
            ).sum(axis=0)
    return path_sums


def _inner_levels(trees: IsolationForest) -> list[_Level]:
    node_bits = trees.depth + 1
    levels = []
    nodes = (np.arange(len(trees.feature)) << node_bits) + 1
    while len(
        inner_idx := np.flatnonzero(_take_unchecked(trees.feature, nodes) != LEAF)
    ):
        inner_nodes = nodes[inner_idx]
        tree_starts = np.flatnonzero(np.diff(inner_nodes >> node_bits, prepend=-1))
        child_idx = (
            (inner_idx >> 1) + (inner_idx & 1) * (len(nodes) // 2)
            if levels
            else inner_idx
        )
        levels.append(
            _Level(
                inner_nodes,
                child_idx,
                inner_nodes[tree_starts] >> node_bits,
                tree_starts,
            )
        )
        nodes = np.repeat(inner_nodes + (inner_nodes & (1 << node_bits) - 1), 2)
        nodes[1::2] += 1
    return levels


def _build_rank_bitsets(points: np.ndarray) -> np.ndarray:
    """Build a bitset of all but the k smallest points, one row for each feature and each k from 0 to ``n_points``."""
    n_features, n_points = points.shape
    order = points.argsort(axis=1)
    one_hot = np.zeros(
        (n_features, n_points + 1, 8 * math.ceil(n_points / 64)), np.uint8
    )
    one_hot[np.arange(n_features)[:, None], np.arange(1, n_points + 1), order >> 3] = (
        128 >> (order & 7)
    )
    prefix_bitsets = np.bitwise_or.accumulate(one_hot.view(np.uint64), axis=1)
    return ~prefix_bitsets.reshape(n_features * (n_points + 1), -1)


def _paint(
    trees: IsolationForest,
    leaf_paths: np.ndarray,
    axes: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Sum path lengths by adding each leaf's length to its bounding box in a grid of the distinct feature values.

    With power and hour of day as the features, the grid is small and this is many times faster than traversal.
    """
    grid = np.zeros([len(distinct) + 1 for distinct, _ in axes], np.int64)
    tree = np.arange(len(leaf_paths))
    node = np.ones(len(leaf_paths), int)
    boxes = np.tile([[0, len(distinct)] for distinct, _ in axes], (len(tree), 1, 1))
    while len(tree):
        # Difference array: update each box's corners with alternating signs; the prefix sums below fill the box.
        for corner in itertools.product((0, 1), repeat=len(axes)):
            cells = np.ravel_multi_index(
                boxes[:, range(len(axes)), corner].T, grid.shape
            )
            np.add.at(
                grid.reshape(-1), cells, (-1) ** sum(corner) * leaf_paths[tree, node]
            )
        is_inner = trees.feature[tree, node] != LEAF
        tree = tree[is_inner]
        node = node[is_inner]
        left = boxes[is_inner]
        right = boxes[is_inner]
        for axis, (distinct, _) in enumerate(axes):
            splits_on_axis = trees.feature[tree, node] == axis
            left[splits_on_axis, axis, 1] = right[splits_on_axis, axis, 0] = (
                distinct.searchsorted(trees.split[tree, node][splits_on_axis], "right")
            )
        tree = np.tile(tree, 2)
        node = np.concatenate([2 * node, 2 * node + 1])
        boxes = np.concatenate([left, right])
    for axis in range(len(axes)):
        np.cumsum(grid, axis=axis, out=grid)
    return grid[tuple(inverse_idx for _, inverse_idx in axes)]
