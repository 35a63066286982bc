"""Build and traverse isolation trees within one task (Liu, Ting and Zhou, "Isolation Forest", 2008).

All trees of a forest are processed together, one level at a time, so the work is vectorized in
numpy. Points are arrays with one row per feature.
"""

from typing import NamedTuple

import numpy as np

LEAF = -1

# Points are scored in batches small enough for their traversal state to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 128


class SplitProvenance(NamedTuple):
    """The inputs needed to reconstruct a forest's node values.

    ``bounds`` holds the lower and upper bound of each node's split value; a leaf's lower bound is its value.
    ``generator`` is the state of numpy's default generator before the first split was sampled.
    """

    bounds: np.ndarray
    n_features: int
    generator: dict[str, int]


class Forest(NamedTuple):
    """The nodes of all trees in level order. The first ``trees`` nodes are the roots.

    The j-th internal node has its children at ``trees + 2j`` and ``trees + 2j + 1``. A point goes
    to the second child if its ``feature`` is greater than ``value``. At a ``LEAF``, ``value``
    is the path length divided by the expected path length.
    """

    trees: int
    feature: np.ndarray
    value: np.ndarray
    origin: SplitProvenance | None = None


class _TreeTraverser:
    """Moves points down one level. Leaves point to themselves, so all paths can advance in lockstep."""

    def __init__(self, forest: Forest, n_features: int) -> None:
        split_nodes = np.flatnonzero(forest.feature != LEAF)
        self._first_child = np.arange(len(forest.feature))
        self._first_child[split_nodes] = forest.trees + 2 * np.arange(len(split_nodes))
        self._cuts = np.full((n_features, len(forest.feature)), np.inf)
        self._cuts[forest.feature[split_nodes], split_nodes] = forest.value[split_nodes]

    def descend(self, node_ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        # Node IDs are always in range; "wrap" only avoids numpy's slower bounds check.
        goes_right = np.zeros(node_ids.shape, bool)
        for feature_values, split_values in zip(points, self._cuts):
            goes_right |= feature_values > split_values.take(node_ids, mode="wrap")
        child_ids = self._first_child.take(node_ids, mode="wrap")
        child_ids += goes_right
        return child_ids


def expected_path_lengths(max_size: int) -> np.ndarray:
    """Return the mean number of splits needed to isolate a point, for sample sizes 0 to ``max_size``."""
    sizes = np.arange(3, max_size + 1)
    harmonic = np.log(sizes - 1) + np.euler_gamma
    return np.concatenate([[0.0, 0.0, 1.0], 2 * harmonic - 2 * (sizes - 1) / sizes])


def draw_sample_indices(
    n_points: int, n_trees: int, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample point indices without replacement for each tree, concatenated in tree order."""
    if n_points <= sample_size:
        return np.tile(np.arange(n_points), n_trees)
    tree_samples = [
        rng.choice(n_points, sample_size, replace=False, shuffle=False)
        for _ in range(n_trees)
    ]
    return np.concatenate(tree_samples)


def build_forest(
    points: np.ndarray, n_trees: int, sample_size: int, rng: np.random.Generator
) -> Forest:
    """Build each tree on its own random sample of the points."""
    indices = draw_sample_indices(points.shape[1], n_trees, sample_size, rng)
    return build_forest_from_samples(points.take(indices, axis=1), n_trees, rng)


def build_forest_from_samples(
    sample: np.ndarray, n_trees: int, rng: np.random.Generator
) -> Forest:
    """Build each tree on an equal slice of ``sample``, up to the depth of a balanced tree."""
    sample_size = sample.shape[1] // n_trees
    if sample_size < 2:
        return Forest(n_trees, np.full(n_trees, LEAF, np.int8), np.ones(n_trees))

    node_ids = np.repeat(np.arange(n_trees), sample_size)
    feature = np.full(n_trees, LEAF, np.int8)
    split_value = np.zeros(n_trees)
    depth = np.zeros(n_trees)
    level = slice(0, n_trees)
    bounds = []
    rng_state = rng.bit_generator.state["state"]
    for next_depth in range(1, (sample_size - 1).bit_length() + 1):
        feature[level], split_value[level], level_bounds = _choose_splits(
            sample, node_ids, level, rng
        )
        bounds.append(level_bounds)
        node_ids = _TreeTraverser(
            Forest(n_trees, feature, split_value), len(sample)
        ).descend(node_ids, sample)
        n_children = 2 * np.count_nonzero(feature[level] != LEAF)
        feature = np.append(feature, np.full(n_children, LEAF, np.int8))
        split_value = np.append(split_value, np.zeros(n_children))
        depth = np.append(depth, np.full(n_children, next_depth))
        level = slice(level.stop, len(feature))

    expected_lengths = expected_path_lengths(sample_size)
    path_length = depth + expected_lengths[np.bincount(node_ids, minlength=len(depth))]
    value = np.where(
        feature == LEAF, path_length / expected_lengths[sample_size], split_value
    )
    bounds = np.hstack([*bounds, np.zeros((2, level.stop - level.start))])
    bounds[0] = np.where(feature == LEAF, value, bounds[0])
    return Forest(
        n_trees, feature, value, SplitProvenance(bounds, len(sample), rng_state)
    )


def _choose_splits(
    sample: np.ndarray, node_ids: np.ndarray, level: slice, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a random non-constant feature (or ``LEAF``), a split value and its bounds for each node in a level."""
    n_nodes = level.stop - level.start
    feature = np.full(n_nodes, LEAF)
    bounds = np.zeros((2, n_nodes))
    best_priority = np.zeros(n_nodes)
    fractions = rng.random(n_nodes)
    for feature_index, feature_values in enumerate(sample):
        low = np.full(level.stop, np.inf)
        high = np.full(level.stop, -np.inf)
        np.minimum.at(low, node_ids, feature_values)
        np.maximum.at(high, node_ids, feature_values)
        low, high = low[level], high[level]
        priority = (1 - rng.random(n_nodes)) * (low < high)
        selected = np.flatnonzero(priority > best_priority)
        bounds[0][selected], bounds[1][selected] = low[selected], high[selected]
        feature[selected], best_priority[selected] = feature_index, priority[selected]
    return feature, interpolate_split_values(*bounds, fractions), bounds


def interpolate_split_values(
    low: np.ndarray, high: np.ndarray, fractions: np.ndarray
) -> np.ndarray:
    """Linearly interpolate split values between ``low`` and ``high``."""
    split_values = low + fractions * (high - low)
    # A split value can round up to the maximum, which would leave one child empty.
    return np.where(split_values < high, split_values, low)


def replay_split_fractions(
    n_trees: int, feature: np.ndarray, n_features: int, rng_state: dict[str, int]
) -> np.ndarray:
    """Regenerate each node's split fraction. Each level draws its fractions, then priorities per feature."""
    # numpy guarantees a stable raw bit stream across versions, but not stable ``Generator`` methods.
    bit_generator = np.random.PCG64(0)
    bit_generator.state = {**bit_generator.state, "state": rng_state}
    level, raw_draws = slice(0, n_trees), []
    while n_nodes := level.stop - level.start:
        raw_draws.append(bit_generator.random_raw(n_nodes))
        bit_generator.advance(int(n_nodes) * n_features)
        level = slice(
            level.stop, level.stop + 2 * np.count_nonzero(feature[level] != LEAF)
        )
    return (np.concatenate(raw_draws) >> 11) * 2.0**-53


def score(forest: Forest, points: np.ndarray) -> np.ndarray:
    """Return each point's anomaly score in (0, 1]. Shorter paths give higher scores."""
    traverser = _TreeTraverser(forest, len(points))
    height, level_end = 0, forest.trees
    while level_end < len(forest.feature):
        height += 1
        level_end = forest.trees + 2 * np.count_nonzero(
            forest.feature[:level_end] != LEAF
        )

    path_lengths = np.empty(points.shape[1])
    for start in range(0, len(path_lengths), _TRAVERSAL_BATCH_SIZE):
        batch = slice(start, start + _TRAVERSAL_BATCH_SIZE)
        repeated_points = np.repeat(points[:, batch], forest.trees, axis=1)
        node_ids = np.tile(np.arange(forest.trees), len(path_lengths[batch]))
        for _ in range(height):
            node_ids = traverser.descend(node_ids, repeated_points)
        path_lengths[batch] = (
            forest.value[node_ids].reshape(-1, forest.trees).mean(axis=1)
        )
    return np.exp2(-path_lengths)
