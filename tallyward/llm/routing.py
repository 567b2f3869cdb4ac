"""Learn a partitioning of a vector space from a bounded sample of its points.

Based on Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020): split the
sample's k-NN graph into balanced partitions, then train a classifier to assign any vector to them.
"""

from __future__ import annotations

import numpy as np

from tallyward.llm.learning import optimize_with_adam, random_weights, softmax

GRAPH_DEGREE = 10
DIFFUSION_STEPS = 30
REFINEMENT_PASSES = 5
HIDDEN_UNITS = 128
TRAINING_STEPS = 600
POINTS_PER_BATCH = 256


class Router:
    """An MLP with one hidden layer that predicts which partitions contain a vector's neighbours."""

    def __init__(self, sample: np.ndarray, partitions: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._centre = np.median(sample, axis=0)
        deviations = np.abs(sample - self._centre).mean(axis=1)
        self._scale = np.median(deviations[deviations > 0]) if deviations.any() else 1.0
        self._weights = [
            random_weights(rng, sample.shape[1], HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS, np.float32),
            random_weights(rng, HIDDEN_UNITS, partitions),
            np.zeros(partitions, np.float32),
        ]
        if partitions > 1:
            self._fit(self._standardized(sample).astype(np.float32), partitions, rng)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -self._layers(self._standardized(vectors))[1], axis=1, kind="stable"
        )

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._layers(self._standardized(vectors))[1].argmax(axis=1)

    def _standardized(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self._centre) / self._scale, -1000, 1000)

    def _layers(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self._weights
        hidden = np.maximum(points @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _fit(
        self, points: np.ndarray, partitions: int, rng: np.random.Generator
    ) -> None:
        graph = build_knn_graph(points, GRAPH_DEGREE)
        assignments = balanced_partition(points, graph, partitions)
        # Soft labels: each point's target averages its own partition and those of its neighbours.
        labels = np.column_stack([assignments, assignments[graph]])

        def compute_batch_gradients() -> list[np.ndarray]:
            batch_idx = rng.integers(len(points), size=POINTS_PER_BATCH)
            hidden, logits = self._layers(points[batch_idx])
            d_logits = softmax(logits)
            for label in labels[batch_idx].T:
                d_logits[np.arange(len(batch_idx)), label] -= 1 / labels.shape[1]
            d_hidden = (d_logits @ self._weights[2].T) * (hidden > 0)
            d_hidden_weights = points[batch_idx].T @ d_hidden
            return [
                d_hidden_weights,
                d_hidden.sum(0),
                hidden.T @ d_logits,
                d_logits.sum(0),
            ]

        optimize_with_adam(
            self._weights, compute_batch_gradients, TRAINING_STEPS, rate=0.005
        )


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return each point's nearest neighbour indices, excluding itself. Needs two or more points."""
    degree = min(degree, len(points) - 1)
    sq_norms = (points * points).sum(axis=1)
    graph = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), POINTS_PER_BATCH):
        batch_idx = np.arange(start, min(start + POINTS_PER_BATCH, len(points)))
        distance_scores = sq_norms - 2 * points[batch_idx] @ points.T
        distance_scores[batch_idx - start, batch_idx] = np.inf
        graph[batch_idx] = np.argpartition(distance_scores, degree - 1, axis=1)[
            :, :degree
        ]
    return graph


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, partitions: int
) -> np.ndarray:
    """Assign points to balanced partitions with a small edge cut, using recursive bisection."""
    assignments = np.zeros(len(points), np.int64)

    def split(nodes: np.ndarray, edges: np.ndarray, partition_ids: range) -> None:
        if len(partition_ids) == 1:
            assignments[nodes] = partition_ids[0]
            return
        half = len(partition_ids) // 2
        is_left = _spectral_bisect(
            points[nodes], edges, len(nodes) * half // len(partition_ids)
        )
        for mask, child_ids in (
            (is_left, partition_ids[:half]),
            (~is_left, partition_ids[half:]),
        ):
            local_idx = np.cumsum(mask) - 1
            split(nodes[mask], local_idx[edges[:, mask[edges].all(axis=0)]], child_ids)

    nodes = np.arange(len(points))
    edges = np.stack([np.repeat(nodes, graph.shape[1]), graph.ravel()])
    split(nodes, np.hstack([edges, edges[::-1]]), range(partitions))
    return assignments


def _spectral_bisect(
    points: np.ndarray, edges: np.ndarray, left_size: int
) -> np.ndarray:
    """Bisect the graph by diffusing the highest-variance coordinate, then refine by node swaps."""
    source, target = edges

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(source, values[target], len(points))

    centred = points - points.mean(axis=0)
    position = centred[:, centred.var(axis=0).argmax()].astype(float)
    degrees = sum_neighbours(np.ones(len(points)))
    for _ in range(DIFFUSION_STEPS):
        position = (position + sum_neighbours(position)) / (1 + degrees)
    is_left = np.zeros(len(points), bool)
    is_left[np.argsort(position, kind="stable")[:left_size]] = True

    for _ in range(REFINEMENT_PASSES):
        sign = np.where(is_left, 1.0, -1.0)
        move_cost = sign * sum_neighbours(sign)
        order = np.argsort(move_cost, kind="stable")
        max_swaps = min(left_size, len(points) - left_size, len(points) // 20 + 1)
        left = order[is_left[order]][:max_swaps]
        right = order[~is_left[order]][:max_swaps]
        should_swap = move_cost[left] + move_cost[right] < 0
        is_left[left[should_swap]], is_left[right[should_swap]] = False, True
    return is_left
