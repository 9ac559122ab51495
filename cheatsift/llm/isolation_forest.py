"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies take few random splits to isolate."""

import math

import numpy as np


def _mean_path_length(n_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_points``."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


class IsolationForest:
    """An ensemble of isolation trees. Node 1 is the root; node ``n`` has children 2n and 2n + 1.

    Each tree is fitted on a sample of ``max_samples`` points. Nodes are split on a random feature,
    at a random threshold within its range, until at most one point marked ``is_normal`` remains.
    Known anomalies therefore widen the ranges, but dense clusters of them cannot cause masking.
    """

    def __init__(
        self,
        points: np.ndarray,
        is_normal: np.ndarray,
        n_trees: int,
        max_samples: int,
        seed: int,
    ) -> None:
        sample_size = min(max_samples, len(points))
        self.depth = math.ceil(math.log2(max(sample_size, 2)))
        self.usual_length = max(_mean_path_length(sample_size), 1)
        self.features = np.zeros((n_trees, 2**self.depth), np.uint8)
        self.cuts = np.full((n_trees, 2**self.depth), np.inf)
        self.path_lengths = np.zeros((n_trees, 2**self.depth))

        rng = np.random.default_rng(seed)
        for tree in range(n_trees):
            stack = [(1, 0, rng.choice(len(points), sample_size, replace=False))]
            while stack:
                node, depth, point_ids = stack.pop()
                n_normal = np.count_nonzero(is_normal[point_ids])
                should_split = depth < self.depth and n_normal > 1
                candidate_features = (
                    np.flatnonzero(np.ptp(points[point_ids], axis=0))
                    if should_split
                    else []
                )
                if not len(candidate_features):
                    # Thresholds from a leaf down stay infinite, so traversal always goes left.
                    leftmost = (node << self.depth - depth) - 2**self.depth
                    self.path_lengths[tree, leftmost] = depth + _mean_path_length(
                        n_normal
                    )
                    continue
                feature = candidate_features[rng.integers(len(candidate_features))]
                values = points[point_ids, feature]
                threshold = rng.uniform(values.min(), values.max())
                self.features[tree, node], self.cuts[tree, node] = feature, threshold
                stack.append((2 * node, depth + 1, point_ids[values <= threshold]))
                stack.append((2 * node + 1, depth + 1, point_ids[values > threshold]))

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: below 0.5 for typical points, near 1 for very short paths."""
        trees = np.arange(len(self.cuts))
        rows = np.arange(len(points))[:, None]
        nodes = np.ones((len(points), len(trees)), np.int64)
        for _ in range(self.depth):
            goes_right = (
                points[rows, self.features[trees, nodes]] > self.cuts[trees, nodes]
            )
            nodes = 2 * nodes + goes_right
        lengths = self.path_lengths[trees, nodes - 2**self.depth]
        return 2 ** (-lengths.mean(axis=1) / self.usual_length)
